"""Join economic signals to demand and measure their correlation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.functions.metrics import safe_corr
from millcast.operators.features import get_available_columns
from millcast.operators.joins import join_lookup


def aggregate_signals_by_period(
    signals: DataFrame, signal_names: Sequence[str]
) -> DataFrame:
    """Aggregate signals to one row per period, averaging the values of duplicate periods."""
    avg_exprs = [
        F.avg(name).alias(name) for name in get_available_columns(signals, signal_names)
    ]
    if not avg_exprs:
        raise ValueError(
            f"the signal table has none of the columns {', '.join(signal_names)}"
        )
    return signals.groupBy("period").agg(*avg_exprs)


def with_signals(
    df: DataFrame, signals: DataFrame, signal_names: Sequence[str]
) -> DataFrame:
    """Join the signal columns on period. Missing values are not forward- or back-filled."""
    return join_lookup(
        df, aggregate_signals_by_period(signals, signal_names), ["period"]
    )


def signal_importance(
    enriched: DataFrame, signal_names: Sequence[str], min_pairs: int
) -> DataFrame:
    """Correlate each series' tons with each signal, requiring at least ``min_pairs`` overlapping periods."""
    correlation_structs = [
        F.struct(
            F.lit(name).alias("signal"),
            F.count(name).alias("n_obs"),
            safe_corr(F.col("tons"), F.col(name)).alias("correlation"),
        )
        for name in signal_names
        if name in enriched.columns
    ]
    return (
        enriched.groupBy(*SERIES_KEY)
        .agg(F.array(*correlation_structs).alias("links"))
        .select(*SERIES_KEY, F.inline("links"))
        .filter(F.col("n_obs") >= min_pairs)
        .withColumn("abs_correlation", F.abs("correlation"))
    )


def get_top_correlations(importance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` correlations by absolute value, ranked from 1."""
    sort_keys = [F.round("abs_correlation", 8).desc(), *SERIES_KEY, "signal"]
    top_rows = (
        importance.filter(F.col("correlation").isNotNull())
        .orderBy(*sort_keys)
        .limit(count)
    )
    position = F.row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return top_rows.select(position, *SERIES_KEY, "signal", "n_obs", "correlation")
