"""Global row numbers and running totals without moving the table into a single partition.

Rows are range-partitioned, and each partition is processed independently and then offset by the
totals of the preceding partitions. The offset table has one row per shuffle partition regardless of
input size, so it can be windowed in a single task and broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.session import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID and an increasing row ID.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _sum_preceding_partitions(column: str, within: Sequence[str] = ()) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting for each group of the low-cardinality ``within`` keys."""
    partitioned = _range_partition(df, [*within, *order_by])
    keys = ["_slice", *within]
    sizes = partitioned.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offsets = sizes.select(
        *keys,
        (_sum_preceding_partitions("_size", within) + 1 - F.col("_first")).alias(
            "_shift"
        )
    )
    row_number = F.col("_place") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), keys).select(
        *df.columns, row_number.alias(output_column)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_column: str
) -> DataFrame:
    """Add ``running_total``, the sum of ``value_column`` up to and including each row, and ``grand_total``."""
    partitioned = _range_partition(df, order_by)
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            "_slice",
            _sum_preceding_partitions("_sum").alias("_shift"),
            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_shift") + F.sum(value_column).over(cumulative_window)
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, running_total.alias("running_total"), "grand_total"
    )
