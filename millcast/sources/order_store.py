"""Order line storage, with incremental deliveries upserted by date."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millcast.functions.periods import WEEKLY
from millcast.sources import storage
from millcast.sources.lakehouse import Lakehouse, build_partition_path
from millcast.sources.schemas import DATE, conform_to_schema, get_schema

WEEK_COLUMN = "order_week"
WEEKLY_ORDERS_SCHEMA = StructType(
    [*get_schema("demand_orders"), StructField(WEEK_COLUMN, DATE)]
)


def with_order_week(orders_df: DataFrame) -> DataFrame:
    """Conform orders to the declared schema and add the week partition column."""
    return conform_to_schema(orders_df, "demand_orders").withColumn(
        WEEK_COLUMN, WEEKLY.period_of(F.col("period_date"))
    )


class OrderStore:
    """Orders partitioned by week, so that a merge rewrites only the affected partitions.

    Partition overwrites are not atomic, so a merge first stages the complete new partitions and writes a
    pending marker. If it is interrupted after that, the next read or write completes it.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self._spark = lake.spark
        self._table = lake.table("orders", "demand_orders")
        self._staged = lake.table("orders", "staged_weeks")
        self._markers = lake.table("orders", "merges").path

    def is_loaded(self) -> bool:
        """Return whether the most recently started full load has completed."""
        return storage.exists(
            self._spark, f"{self._markers}/loads_done/{self._loads_begun()}"
        )

    def load(self, orders_df: DataFrame) -> None:
        """Run a full load, replacing the contents of the store with the given orders."""
        self._complete_pending_merge()
        load_number = self._loads_begun() + 1
        storage.touch(self._spark, f"{self._markers}/loads_begun/{load_number}")
        self._table.overwrite(
            with_order_week(orders_df).hint("rebalance", WEEK_COLUMN), [WEEK_COLUMN]
        )
        storage.touch(self._spark, f"{self._markers}/loads_done/{load_number}")

    def read(self) -> DataFrame:
        self._complete_pending_merge()
        return self._table.read(WEEKLY_ORDERS_SCHEMA).drop(WEEK_COLUMN)

    def upsert(self, delivery_df: DataFrame) -> None:
        """Replace all order lines for each date in the delivery. Incoming lines with a null date are dropped."""
        self._complete_pending_merge()
        batch_df = with_order_week(delivery_df).filter(F.col("period_date").isNotNull())
        # Collect weeks as strings, because a placeholder date such as 0001-01-01 can't be passed back to Spark.
        weeks = [
            week
            for (week,) in batch_df.select(F.col(WEEK_COLUMN).cast("string"))
            .distinct()
            .collect()
        ]
        if not weeks:
            return
        # Safe to broadcast: at most one row per calendar day, regardless of delivery size.
        dates_df = F.broadcast(batch_df.select("period_date").distinct())
        existing_df = self._table.read_partitions(
            (build_partition_path(**{WEEK_COLUMN: week}) for week in weeks),
            WEEKLY_ORDERS_SCHEMA,
        )
        merged_df = existing_df.join(dates_df, "period_date", "left_anti").unionByName(
            batch_df
        )
        self._staged.overwrite(merged_df.hint("rebalance", WEEK_COLUMN))
        storage.touch(self._spark, f"{self._markers}/pending/{uuid.uuid4().hex}")
        self._complete_pending_merge()

    def _loads_begun(self) -> int:
        return len(storage.list_dir(self._spark, f"{self._markers}/loads_begun"))

    def _complete_pending_merge(self) -> None:
        started_ids, completed_ids = (
            storage.list_dir(self._spark, f"{self._markers}/{state}")
            for state in ("pending", "done")
        )
        for merge_id in started_ids - completed_ids:
            self._table.replace_partitions(
                self._staged.read(WEEKLY_ORDERS_SCHEMA), [WEEK_COLUMN]
            )
            storage.touch(self._spark, f"{self._markers}/done/{merge_id}")
