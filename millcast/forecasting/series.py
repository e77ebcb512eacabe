"""Represent each demand series as one row: its grain columns and a ``history`` array sorted by period.

The array has one element per calendar period, regardless of the number of underlying orders. Holdouts
and folds are slices of it, so splitting, fitting and forecasting need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.functions.arrays import array_mean
from millcast.functions.periods import Frequency


def filter_known_periods(demand: DataFrame) -> DataFrame:
    """Keep the periods with non-null tons. Only these count towards a series' length."""
    return demand.filter(F.col("tons").isNotNull())


def collect_series_history(
    demand: DataFrame, extra_cols: Sequence[str] = (), grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate to one row per series. Each ``history`` element holds the period, its tons and ``extra_cols``."""
    history = F.sort_array(F.collect_list(F.struct("period", "tons", *extra_cols)))
    return filter_known_periods(demand).groupBy(*grain).agg(history.alias("history"))


def last_period(history: Column) -> Column:
    """Return the period of the history's last element."""
    return F.element_at(history, -1).period


def training_length(n_periods: Column, holdout_share: float) -> Column:
    """Return the number of leading periods used for training; the rest are held out."""
    return F.floor(F.round(n_periods * (1 - holdout_share), 9)).cast("int")


def forecast_cap(tons: Column) -> Column:
    """Return the upper bound on forecasts for a series with these historical tons."""
    return 5 * F.greatest(F.abs(F.array_max(tons)), F.abs(array_mean(tons)))


def is_driver_usable(n_non_null: Column, frequency: Frequency) -> Column:
    """Check whether a driver's non-null count exceeds half the minimum number of periods required for training."""
    return n_non_null > frequency.min_periods / 2


def compute_eligibility(
    demand: DataFrame,
    drivers: Sequence[str],
    frequency: Frequency,
    holdout_share: float,
    grain: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Report each series' training eligibility, train/holdout split, usable drivers and forecast cap."""
    history = F.col("history")
    n_periods = F.size(history)
    n_train = training_length(n_periods, holdout_share)
    usable = [
        F.when(
            is_driver_usable(F.size(F.array_compact(history[name])), frequency), name
        )
        for name in drivers
    ]
    return collect_series_history(demand, drivers, grain).select(
        *grain,
        n_periods.cast("long").alias("n_periods"),
        last_period(history).alias("last_period"),
        n_train.cast("long").alias("n_train"),
        F.get(history, n_train).period.alias("holdout_start"),
        (n_periods >= frequency.min_periods).alias("trainable"),
        (n_train >= 2 * frequency.periods_per_year).alias("smoothing_trainable"),
        F.concat_ws(",", *usable).alias("usable_drivers"),
        forecast_cap(history.tons).alias("forecast_cap"),
    )
