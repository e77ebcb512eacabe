"""Jobs that load source data through the landing and bronze tiers into the silver feature table."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.operators.cleaning import clean_rows, conform_delivery
from millcast.operators.features import feature_table, aggregate_demand
from millcast.operators.hierarchy import get_primary_markets
from millcast.session import run_concurrently, materialize
from millcast.workspace import DELIVERY_MERGED, Workspace

log = logging.getLogger(__name__)


def _load_tables_concurrently(
    ws: Workspace, tables: Sequence[str] | None, load_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Load the tables concurrently and union the single-row summaries returned by ``load_table``."""
    table_names = ws.settings.source_tables if tables is None else tables
    if not table_names:
        raise ValueError("the list of source tables is empty")
    summaries = run_concurrently(
        ws.spark, {name: partial(load_table, name) for name in table_names}
    )
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in summaries.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def ingest(ws: Workspace, tables: Sequence[str] | None = None) -> DataFrame:
    """Copy the source tables unchanged to the landing tier and return their row and column counts."""

    def ingest_table(name: str) -> DataFrame:
        if name == "demand_orders" and ws.order_store.is_loaded():
            origin = (
                "the merges, not the source"
                if ws.uses_merged_orders()
                else "the source, not earlier merges"
            )
            log.warning(
                "%s takes its orders from %s; see the setting sources.orders_by_delivery",
                ws.run_id,
                origin,
            )
        landing_df = ws.provide(ws.lake.landing(name), ws.source(name))
        return landing_df.agg(
            F.count("*").alias("n_rows"),
            F.lit(len(landing_df.columns)).alias("n_columns"),
        )

    return _load_tables_concurrently(ws, tables, ingest_table)


def build_bronze(ws: Workspace, tables: Sequence[str] | None = None) -> DataFrame:
    """Clean the landing tables, write them to the bronze tier and return the row counts after each step."""

    def clean_table(name: str) -> DataFrame:
        row_counts = Observation()
        df = clean_rows(ws.landed(name), row_counts, ws.cleaning_keys(name)).withColumn(
            "_ingested_at", F.lit(ws.clock)
        )
        # Sort by date so that date-range reads can use file statistics for data skipping.
        sorted_df = (
            df.sortWithinPartitions("period_date")
            if "period_date" in df.columns
            else df
        )
        bronze_df = ws.provide(ws.lake.bronze(name), sorted_df)
        count_cols = (
            F.lit(value).cast("long").alias(label)
            for label, value in row_counts.get.items()
        )
        return bronze_df.agg(*count_cols, F.count("*").alias("rows_clean"))

    return _load_tables_concurrently(ws, tables, clean_table)


def build_features(ws: Workspace) -> DataFrame:
    """Write the silver feature table at the configured frequency and grain."""
    settings = ws.settings
    features_df = feature_table(
        ws.table("demand_orders"), settings.frequency, settings.grain, settings.drivers
    )
    return ws.provide(ws.feature_table, features_df)


def build_sku_markets(ws: Workspace) -> DataFrame:
    """Write each SKU's primary market so that downstream jobs don't have to rescan the orders."""
    return ws.provide(ws.market_table, get_primary_markets(ws.table("demand_orders")))


def build_actuals(ws: Workspace) -> DataFrame:
    """Write actual tons per series and period, for runs that don't need features."""
    return ws.provide(
        ws.actuals_table,
        aggregate_demand(ws.table("demand_orders"), ws.settings.frequency),
    )


def summarise_orders(ws: Workspace) -> None:
    """Write actuals and SKU markets for runs without a bronze tier, cleaning the orders only once."""
    frequency = ws.settings.frequency
    period = frequency.period_of(F.col("period_date")).alias("period_date")
    sales_df = (
        ws.table("demand_orders")
        .groupBy(*SERIES_KEY, "market_id", period)
        .agg(F.sum("tons").alias("tons"))
    )
    sales_df = materialize(sales_df)
    ws.provide(ws.actuals_table, aggregate_demand(sales_df, frequency))
    ws.provide(ws.market_table, get_primary_markets(sales_df))


def receive_delivery(ws: Workspace) -> DataFrame:
    """Conform the incoming order lines to the orders schema and write them to the landing tier."""
    conformed_df = conform_delivery(
        ws.landed("incoming_orders"), ws.table("master_sku")
    )
    return ws.lake.table(
        "landing", "conformed_orders", declared="demand_orders"
    ).publish(conformed_df)


def merge_delivery(ws: Workspace) -> DataFrame:
    """Upsert the incoming orders into a copy of the source orders, or into the persisted result of earlier merges."""
    steps = {"delivery": partial(receive_delivery, ws)}
    if not ws.uses_merged_orders():
        steps["copy"] = partial(ws.order_store.load, ws.source("demand_orders"))
    ws.order_store.upsert(run_concurrently(ws.spark, steps)["delivery"])
    ws.mark_done(DELIVERY_MERGED)
    return ws.order_store.read()
