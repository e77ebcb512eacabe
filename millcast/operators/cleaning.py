"""Deduplication, cleaning and schema conformance for raw input data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millcast.columns import UNKNOWN_GROUP
from millcast.functions.parsing import parse_date, parse_quantity
from millcast.functions.predicates import all_null
from millcast.operators.joins import join_lookup
from millcast.session import repartition_by_size
from millcast.sources.schemas import conform_to_schema


def deduplicate(
    df: DataFrame,
    observation: Observation | None = None,
    together: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Drop exact duplicate rows.

    ``observation`` collects ``rows_in`` and ``rows_distinct`` without an extra pass. ``together`` maps names to
    expressions to repartition by before deduplicating. Scan tasks then buffer no rows regardless of split size,
    the task count scales with table size, and a later aggregation on these keys is complete within each task.
    """
    input_columns = df.columns
    if together:
        df = repartition_by_size(df.withColumns(dict(together)), *together)
    if observation is None:
        deduplicated = df.distinct()
    else:
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        rows_in = F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in")
        deduplicated = row_counts.observe(
            observation, rows_in, F.count("*").alias("rows_distinct")
        ).drop("_copies")
    return deduplicated.drop(
        *(name for name in df.columns if name not in input_columns)
    )


def clean_rows(
    df: DataFrame,
    observation: Observation | None = None,
    together: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``deduplicate`` and drop rows in which every column is null."""
    return deduplicate(df, observation, together).filter(~all_null(df.columns))


def conform_delivery(delivery: DataFrame, master_sku: DataFrame) -> DataFrame:
    """Conform a delivery of order lines to the orders schema, looking up product groups in the SKU master.

    No lines are dropped: unparseable dates and quantities become null.
    """
    parsed = delivery.drop("sku_group").withColumns(
        {
            "period_date": parse_date(F.col("period_date")),
            "tons": parse_quantity(F.col("tons")),
        }
    )
    enriched = join_lookup(
        parsed, master_sku.select("sku_id", "sku_group").distinct(), ["sku_id"]
    )
    return conform_to_schema(
        enriched.fillna({"sku_group": UNKNOWN_GROUP}), "demand_orders"
    )
