"""Demand aggregation by series and period, and feature engineering for the forecast models.

Order lines are aggregated before any window function runs. Each series then has one row per calendar
period regardless of its order count, so a hot SKU doesn't skew the window partitions.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import DRIVER_COLUMNS, SERIES_KEY
from millcast.functions.numeric import finite_or_null, snap_to_zero, total
from millcast.functions.periods import Frequency
from millcast.functions.predicates import all_not_null
from millcast.settings import CalendarBounds

log = logging.getLogger(__name__)


def get_available_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, logging a warning for any that are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        log.warning("going on without the missing columns %s", ", ".join(missing))
    return [column for column in columns if column not in missing]


def aggregate_demand(
    orders: DataFrame,
    frequency: Frequency,
    grain: Sequence[str] = SERIES_KEY,
    drivers: Sequence[str] = (),
    *,
    date_column: str = "period_date",
    quantity_column: str = "tons",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute total ``tons``, the mean of each driver and any ``extra`` aggregates per grain and period.

    Lines with a null date or grain column belong to no series and are dropped. NaN and infinite values
    are treated as null, so a single bad line can't corrupt a series or the pooled model.
    """
    period = frequency.period_of(F.col(date_column)).alias("period")
    driver_means = [
        F.avg(finite_or_null(F.col(column))).alias(column)
        for column in get_available_columns(orders, drivers)
    ]
    return (
        orders.filter(all_not_null([*grain, date_column]))
        .groupBy(*grain, period)
        .agg(
            total(finite_or_null(F.col(quantity_column))).alias("tons"),
            *extra,
            *driver_means,
        )
    )


def is_within_period_range(day: Column, df: DataFrame, frequency: Frequency) -> Column:
    """Return a predicate for whether ``day`` falls between the first and last period of ``df``, inclusive.

    The bounds are top-1 subqueries because Spark would merge ``min`` and ``max`` into one struct, whose fields
    it doesn't push down to Parquet. Both subqueries sort only the distinct periods and share a single scan.
    """
    distinct_dates = df.filter(all_not_null(["period"])).select("period").distinct()
    periods = distinct_dates.select(frequency.period_of(F.col("period")).alias("start"))
    lower_bound = periods.orderBy("start").limit(1)
    upper_bound = (
        periods.orderBy(F.desc("start"))
        .limit(1)
        .select(frequency.shift(F.col("start"), 1))
    )
    return (day >= lower_bound.scalar()) & (day < upper_bound.scalar())


def fill_gaps(
    demand: DataFrame,
    frequency: Frequency,
    calendar: CalendarBounds,
    grain: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Fill missing periods with 0 tons between each series' first and last period within the calendar.

    Periods outside the calendar are left as is, so a placeholder date adds one row rather than thousands of years.
    """
    period = F.col("period")
    next_period = F.lead(period).over(Window.partitionBy(*grain).orderBy(period))
    in_calendar = (period >= frequency.period_of(F.lit(calendar.first_day))) & (
        next_period <= calendar.last_day
    )
    periods_to_next = F.when(in_calendar, frequency.between(period, next_period))
    offset = F.col("_offset")
    other_columns = [
        column for column in demand.columns if column not in (*grain, "period", "tons")
    ]
    return (
        demand.withColumn("_gap", F.coalesce(periods_to_next - 1, F.lit(0)))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap")))
        .select(
            *grain,
            frequency.shift(period, offset).alias("period"),
            F.when(offset == 0, F.col("tons")).otherwise(0.0).alias("tons"),
            *(
                F.when(offset == 0, F.col(column)).alias(column)
                for column in other_columns
            ),
        )
    )


def build_lag_features(
    lags: Sequence[int], grain: Sequence[str] = SERIES_KEY
) -> dict[str, Column]:
    """Build a lagged ``tons`` column for each lag, measured in rows within the series."""
    series_window = Window.partitionBy(*grain).orderBy("period")
    return {f"tons_lag_{lag}": F.lag("tons", lag).over(series_window) for lag in lags}


def build_rolling_features(
    window_sizes: Sequence[int],
    grain: Sequence[str] = SERIES_KEY,
    *,
    include_current: bool = True,
) -> dict[str, Column]:
    """Build the rolling mean and sample standard deviation of ``tons`` for each window size.

    A model that predicts the current row must set ``include_current=False`` to avoid target leakage.
    """
    series_window = Window.partitionBy(*grain).orderBy("period")
    frame_end = 0 if include_current else -1
    features = {}
    for size in window_sizes:
        frame = series_window.rowsBetween(frame_end - size + 1, frame_end)
        features[f"tons_roll_mean_{size}"] = F.avg("tons").over(frame)
        features[f"tons_roll_std_{size}"] = F.stddev_samp("tons").over(frame)
    return features


def with_features(
    demand: DataFrame,
    frequency: Frequency,
    grain: Sequence[str] = SERIES_KEY,
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add lag, rolling and calendar features. All windows share one shuffle and one sort."""
    rolling_features = build_rolling_features(
        frequency.windows, grain, include_current=include_current
    )
    windowed = demand.withColumns(
        build_lag_features(frequency.lags, grain) | rolling_features
    )
    snapped_features = {name: snap_to_zero(F.col(name)) for name in rolling_features}
    return windowed.withColumns(
        snapped_features | frequency.calendar_features(F.col("period"))
    )


def feature_table(
    orders: DataFrame,
    frequency: Frequency,
    grain: Sequence[str] = SERIES_KEY,
    drivers: Sequence[str] = DRIVER_COLUMNS,
    *,
    dense_within: CalendarBounds | None = None,
) -> DataFrame:
    """Build the feature table from cleaned orders.

    Lags are measured in rows. Pass a calendar as ``dense_within`` to fill gaps so that they correspond to periods.
    """
    demand = aggregate_demand(orders, frequency, grain, drivers)
    if dense_within:
        demand = fill_gaps(demand, frequency, dense_within, grain)
    return with_features(demand, frequency, grain)
