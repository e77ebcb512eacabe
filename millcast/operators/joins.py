"""Skew-tolerant many-to-one lookup joins used by most operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY, SERIES_PERIOD_KEY
from millcast.functions.predicates import all_not_null


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which must have one row per join key, onto ``df``, whose keys may be skewed.

    Spark broadcasts the lookup table if its measured size allows. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle. A table that was just
    aggregated on the join keys would reuse its partitioning, which prevents the split. Null-safe equality
    hashes the keys differently, forcing a separate shuffle of the lookup table.
    Null keys still never match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = lookup_df.filter(all_not_null(keys)).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def collect_period_maps(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Collapse one row per series and period into one row per series, with each value column a map keyed by period."""
    map_columns = (
        F.map_from_entries(F.collect_list(F.struct("period", name))).alias(name)
        for name in value_columns
    )
    return (
        df.filter(all_not_null(SERIES_PERIOD_KEY))
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(*map_columns)
    )


def lookup_periods(
    df: DataFrame, lookup_df: DataFrame, value_columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner ``join_lookup`` on series and period, keeping the rows of each series co-located.

    Shuffling by series alone improves compression and sort time, and lets partial aggregation do most of the
    per-series work before the next shuffle. Map size is bounded by the calendar, and skewed series are still split.
    """
    joined = join_lookup(
        df, collect_period_maps(lookup_df, value_columns), SERIES_KEY, how
    )
    period = F.col("period")
    if how == "inner":
        joined = joined.filter(F.array_contains(F.map_keys(value_columns[0]), period))
    return joined.withColumns(
        {name: F.try_element_at(name, period) for name in value_columns}
    )
