"""Downstream tables maintained from the order stream.

Each is partitioned like the bronze table and recomputes every affected partition from all of its orders. Totals
are never incremented, so the result is the same regardless of late-arriving rows, batch boundaries or replays.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY, SYSTEM
from millcast.functions.numeric import safe_percent
from millcast.functions.periods import WEEKLY
from millcast.operators.accuracy import with_actuals
from millcast.operators.features import aggregate_demand, is_within_period_range
from millcast.sources.lakehouse import Lakehouse
from millcast.sources.order_store import WEEK_COLUMN
from millcast.sources.schemas import DATE, NUMBER, TEXT, WHOLE, build_schema
from millcast.streaming.orders import BUCKET_COLUMN, AffectedPartitions

_PARTITION_COLUMNS = ("period", BUCKET_COLUMN)
_DEMAND_SCHEMA = build_schema(
    plant_id=TEXT,
    sku_id=TEXT,
    period=DATE,
    tons=NUMBER,
    n_orders=WHOLE,
    price_per_ton=NUMBER,
)
_MONITOR_KEY_FIELDS = {"version_id": TEXT, "model_type": TEXT, "plant_id": TEXT}
_TOTAL_FIELDS = {"n_pairs": WHOLE, "forecast_tons": NUMBER, "actual_tons": NUMBER}
_WEEKLY_ERRORS_SCHEMA = build_schema(
    **_MONITOR_KEY_FIELDS, period=DATE, **_TOTAL_FIELDS, missed_tons=NUMBER
)
_MONITOR_SCHEMA = build_schema(
    **_MONITOR_KEY_FIELDS, **_TOTAL_FIELDS, wape_pct=NUMBER, bias_pct=NUMBER
)


@dataclass(frozen=True)
class WeeklyDemand:
    """Maintains total tons, order count and mean price per series and week."""

    lake: Lakehouse

    def __call__(self, affected: AffectedPartitions) -> None:
        extra_aggs = [F.count("*").alias("n_orders")]
        demand = aggregate_demand(
            affected.orders,
            WEEKLY,
            [*SERIES_KEY, BUCKET_COLUMN],
            ["price_per_ton"],
            extra=extra_aggs,
        )
        self.lake.silver("streamed_demand").replace_partitions(
            demand.hint("rebalance", *_PARTITION_COLUMNS), _PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        return self.lake.silver("streamed_demand").read_or_empty(_DEMAND_SCHEMA)


@dataclass(frozen=True)
class AccuracyMonitor:
    """Tracks the error of each baseline in ``versions`` per model and plant, against the demand ingested so far."""

    lake: Lakehouse
    versions: DataFrame

    def __call__(self, affected: AffectedPartitions) -> None:
        forecast = F.col("forecast_tons")
        actual = F.col("actual_tons")
        baselines = self.versions.filter(
            (F.col("version_type") == SYSTEM) & forecast.isNotNull()
        )
        orders = affected.orders.filter(
            is_within_period_range(F.col(WEEK_COLUMN), baselines, WEEKLY)
        )
        errors = (
            with_actuals(
                affected.restrict(baselines), aggregate_demand(orders, WEEKLY), "inner"
            )
            .groupBy(*_MONITOR_KEY_FIELDS, *_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n_pairs"),
                F.sum(forecast).alias("forecast_tons"),
                F.sum(actual).alias("actual_tons"),
                F.sum(F.abs(forecast - actual)).alias("missed_tons"),
            )
        )
        errors_table = self.lake.silver("streamed_errors")
        errors_table.replace_partitions(
            errors.hint("rebalance", *_PARTITION_COLUMNS), _PARTITION_COLUMNS
        )

        totals = (
            errors_table.read_or_empty(_WEEKLY_ERRORS_SCHEMA)
            .groupBy(*_MONITOR_KEY_FIELDS)
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in (*_TOTAL_FIELDS, "missed_tons")
                )
            )
            .withColumns(
                {
                    "wape_pct": safe_percent("missed_tons", actual),
                    "bias_pct": safe_percent(forecast - actual, actual),
                }
            )
        )
        self.lake.gold("accuracy_monitor").overwrite(
            totals.select(_MONITOR_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self.lake.gold("accuracy_monitor").read_or_empty(_MONITOR_SCHEMA)
