"""Stream order files into a deduplicated bronze table.

Duplicate or late rows can arrive years after their order week, so no watermark could safely evict streaming
state. Batches are deduplicated against the bronze table instead: it is partitioned by week and by a
hash bucket of the series key, and each batch reads only the partitions it affects. Every step is idempotent,
so replaying a batch has no effect.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from millcast.columns import SERIES_KEY
from millcast.functions.predicates import all_null
from millcast.session import get_cpu_bound_partition_count
from millcast.sources import storage
from millcast.sources.lakehouse import Lakehouse, Table, build_partition_path
from millcast.sources.order_store import (
    WEEKLY_ORDERS_SCHEMA,
    WEEK_COLUMN,
    with_order_week,
)
from millcast.sources.schemas import TIME, WHOLE, get_schema

BUCKET_COLUMN = "series_bucket"

# Partition key: (Monday of the week, bucket). The date is a string because values like 0001-01-01 can't be passed back to Spark.
type Cell = tuple[str | None, int]

_ORDER_COLUMNS = get_schema("demand_orders").names
_PARTITIONED_SCHEMA = StructType(
    [*WEEKLY_ORDERS_SCHEMA, StructField(BUCKET_COLUMN, WHOLE)]
)
_BRONZE_SCHEMA = StructType([*_PARTITIONED_SCHEMA, StructField("_ingested_at", TIME)])

# Maximum number of 8-byte row hashes to broadcast per batch.
_BROADCAST_ROWS = 2_000_000
# Shuffle partitions are sized for roughly this many weeks of orders, so one table partition is about one task's work.
_WEEKS_OF_HISTORY = 200


@dataclass(frozen=True)
class AffectedPartitions:
    """The dated partitions affected by a batch (``cells``), all of their ``orders`` and the table's bucket count."""

    orders: DataFrame
    cells: Sequence[Cell]
    buckets: int

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame keyed by series and weekly ``period`` to these partitions, adding the bucket column."""
        affected_weeks_df = df.filter(
            F.col("period").isin(sorted({week for week, _ in self.cells}))
        )
        return affected_weeks_df.withColumn(
            BUCKET_COLUMN, _series_bucket(self.buckets)
        ).filter(_in_partitions("period", self.cells))


type Follower = Callable[[AffectedPartitions], None]


def _series_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*SERIES_KEY), F.lit(buckets))


def _in_partitions(week: str, partitions: Iterable[Cell]) -> Column:
    return F.concat_ws("/", BUCKET_COLUMN, week).isin(
        [
            f"{bucket}/{week_start}" if week_start else str(bucket)
            for week_start, bucket in partitions
        ]
    )


def _get_bronze_table(lake: Lakehouse) -> Table:
    return lake.bronze("streamed_orders")


def _read_partitions(table: Table, partitions: Iterable[Cell]) -> DataFrame:
    return table.read_partitions(
        (
            build_partition_path(**{WEEK_COLUMN: week, BUCKET_COLUMN: str(bucket)})
            for week, bucket in partitions
        ),
        _PARTITIONED_SCHEMA,
    )


def _resolve_bucket_count(table: Table, requested: int | None) -> int:
    """Return the table's bucket count. The first batch fixes it, since lookups must use the same bucketing as writes."""
    metadata_path = f"{table.path}.buckets"
    if not storage.exists(table.spark, metadata_path):
        count = requested or math.ceil(
            get_cpu_bound_partition_count(table.spark) / _WEEKS_OF_HISTORY
        )
        storage.write_lines(table.spark, metadata_path, [str(count)])
    count = int(*storage.read_lines(table.spark, metadata_path))
    if requested not in (None, count):
        raise ValueError(f"{table.path} has {count} buckets, not {requested}")
    return count


def streamed_orders(lake: Lakehouse) -> DataFrame:
    """Return the distinct order lines ingested so far, with their ingestion timestamps."""
    return (
        _get_bronze_table(lake)
        .read_or_empty(_BRONZE_SCHEMA)
        .drop(WEEK_COLUMN, BUCKET_COLUMN)
    )


def _find_duplicate_candidates(
    table: Table, incoming_df: DataFrame, partition_row_counts: Mapping[Cell, int]
) -> DataFrame:
    """Return the stored rows that could match an incoming row, to avoid shuffling a whole partition for a late row.

    Partitions with the fewest incoming rows are prefiltered by row hash, as many as fit in a single broadcast.
    """
    partitions = sorted(partition_row_counts, key=partition_row_counts.get)
    n_prefiltered = bisect_right(
        list(accumulate(map(partition_row_counts.get, partitions))), _BROADCAST_ROWS
    )
    row_hash = F.xxhash64(*_ORDER_COLUMNS)
    hashes = F.broadcast(
        incoming_df.filter(
            _in_partitions(WEEK_COLUMN, partitions[:n_prefiltered])
        ).select(row_hash.alias("row_hash"))
    )
    prefiltered_df = _read_partitions(table, partitions[:n_prefiltered]).join(
        hashes, row_hash == F.col("row_hash"), "left_semi"
    )
    return prefiltered_df.union(_read_partitions(table, partitions[n_prefiltered:]))


def _append_new_rows(table: Table, incoming_df: DataFrame) -> list[Cell]:
    """Append the rows not already in the table, and return the partitions of all incoming rows, new or not."""
    counts = (
        incoming_df.groupBy(F.col(WEEK_COLUMN).cast("string"), BUCKET_COLUMN)
        .count()
        .collect()
    )
    partition_row_counts = {(week, bucket): n_rows for week, bucket, n_rows in counts}
    if partition_row_counts:
        new_rows_df = (
            incoming_df.withColumn("is_new", F.lit(True))
            .unionByName(
                _find_duplicate_candidates(
                    table, incoming_df, partition_row_counts
                ).withColumn("is_new", F.lit(False))
            )
            .groupBy(*incoming_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .select(*incoming_df.columns, F.current_timestamp().alias("_ingested_at"))
        )
        table.append(
            new_rows_df.hint("rebalance", WEEK_COLUMN, BUCKET_COLUMN),
            [WEEK_COLUMN, BUCKET_COLUMN],
        )
    return list(partition_row_counts)


def process_batch(
    batch_df: DataFrame,
    lake: Lakehouse,
    consumers: Sequence[Follower] = (),
    buckets: int | None = None,
) -> None:
    """Append the batch's new rows to bronze, then pass all orders in the affected partitions to each consumer."""
    table = _get_bronze_table(lake)
    buckets = _resolve_bucket_count(table, buckets)
    incoming_df = (
        with_order_week(batch_df.filter(~all_null(_ORDER_COLUMNS)))
        .withColumn(BUCKET_COLUMN, _series_bucket(buckets))
        .persist()
    )
    try:
        partitions = [
            (week, bucket)
            for week, bucket in _append_new_rows(table, incoming_df)
            if week is not None
        ]
    finally:
        incoming_df.unpersist()
    if partitions and consumers:
        affected = AffectedPartitions(
            _read_partitions(table, partitions), partitions, buckets
        )
        for consumer in consumers:
            consumer(affected)


def start_order_stream(
    lake: Lakehouse,
    inbox: str,
    consumers: Sequence[Follower] = (),
    *,
    files_per_batch: int = 1000,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start streaming the Parquet files in ``inbox``, resuming from this lakehouse's checkpoint.

    With an ``interval`` such as '5 minutes' the query keeps running; otherwise it stops once all available
    files are processed. A late row reprocesses only one of its week's ``buckets``. The bucket count is fixed
    by the first batch and defaults to one per 200 shuffle partitions.
    """
    reader = lake.spark.readStream.schema(get_schema("demand_orders")).option(
        "maxFilesPerTrigger", files_per_batch
    )
    writer = (
        reader.parquet(inbox)
        .writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df, lake, consumers, buckets)
        )
        .option("checkpointLocation", lake.table("progress", "streamed_orders").path)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
