"""Per-series hyperparameter tuning by random search with expanding-window cross-validation.

Each series is exploded within its partition to one row per fold and candidate, so the copies of its history
are never shuffled. Only the fold errors are shuffled, once, to be averaged and ranked. Running dozens of fits
per series is CPU-heavy on little data, so the series are first repartitioned into a fixed number of tasks.
"""

import random
from collections.abc import Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.forecasting.kernels import limit_arrow_batch_size
from millcast.forecasting.models.base import SeriesModel, settings_to_struct
from millcast.forecasting.series import last_period, training_length
from millcast.functions.arrays import array_mean, array_sum
from millcast.functions.numeric import finite_or_null
from millcast.session import get_cpu_bound_partition_count
from millcast.settings import RANKING_METRICS, TuningConfig

# Fraction of periods used as the test set when a series is too short for multiple folds.
_SINGLE_FOLD_SHARE = 0.2


def split_folds(series: DataFrame, min_train: int, n_folds: int) -> DataFrame:
    """Return one row per series and fold, with its ``train`` and ``test`` slices of the history.

    Every fold trains on at least ``min_train`` periods, including the test periods of all earlier folds.
    A series too short for that gets a single train/test split.
    """
    history = F.col("history")
    n_periods = F.size(history)

    def fold_spec(fold: int, n_train: Column, n_test: Column) -> Column:
        return F.struct(
            F.lit(fold).alias("fold"), n_train.alias("n_train"), n_test.alias("n_test")
        )

    stride = F.greatest(
        F.floor((n_periods - min_train) / (n_folds + 1)).cast("int"), F.lit(1)
    )
    expanding_folds = F.array(
        *(fold_spec(fold, min_train + fold * stride, stride) for fold in range(n_folds))
    )
    single_n_train = training_length(n_periods, _SINGLE_FOLD_SHARE)
    single_fold = F.array(fold_spec(0, single_n_train, n_periods - single_n_train))
    return (
        series.filter(n_periods >= min_train)
        .select(
            "*",
            F.inline(
                F.when(n_periods < min_train + n_folds, single_fold).otherwise(
                    expanding_folds
                )
            ),
        )
        .withColumns(
            {
                "train": F.slice(history, 1, "n_train"),
                "test": F.slice(history, F.col("n_train") + 1, "n_test"),
            }
        )
        .drop("history")
    )


def describe_folds(folds: DataFrame, grain: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Summarise the size and date range of each fold, for inspecting the cross-validation splits."""
    test = F.col("test")
    return folds.select(
        *grain,
        "fold",
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        last_period(F.col("train")).alias("train_end"),
        test[0].period.alias("test_start"),
        last_period(test).alias("test_end"),
        array_sum(test.tons).alias("test_tons"),
    )


def sample_candidates(
    family: SeriesModel, tuning: TuningConfig
) -> list[dict[str, Any]]:
    """Return the candidate settings shared by all series: the full grid in order, or a seeded random sample."""
    grid = [
        family.settings | dict(zip(family.grid, values, strict=True))
        for values in product(*family.grid.values())
    ]
    n_candidates = min(tuning.candidates, family.max_candidates or tuning.candidates)
    return (
        grid
        if len(grid) <= n_candidates
        else random.Random(tuning.seed).sample(grid, n_candidates)
    )


def _fold_error(metric: str, forecast: Column, actual: Column) -> Column:
    if metric == "rmse":
        return F.sqrt(
            array_mean(F.zip_with(forecast, actual, lambda f, a: (f - a) * (f - a)))
        )
    if metric == "mae":
        return array_mean(F.zip_with(forecast, actual, lambda f, a: F.abs(f - a)))
    if metric == "mape":
        relative_errors = F.zip_with(
            forecast, actual, lambda f, a: F.abs(F.try_divide(f - a, a))
        )
        return 100 * array_mean(F.array_compact(relative_errors))
    raise ValueError(
        f"the tuning metric must be one of {', '.join(RANKING_METRICS)}, not {metric!r}"
    )


def score_candidates(
    family: SeriesModel,
    demand: DataFrame,
    tuning: TuningConfig,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per series, candidate and metric, scored by the mean of the finite fold errors.

    ``is_best`` flags the lowest score per series and metric; ties go to the earlier candidate.
    """
    limit_arrow_batch_size(demand.sparkSession)
    candidates = F.array(
        *(
            settings_to_struct(candidate)
            for candidate in sample_candidates(family, tuning)
        )
    )
    train = F.col("train")
    test = F.col("test")
    settings = F.col("settings")
    repartitioned = demand.repartition(
        get_cpu_bound_partition_count(demand.sparkSession), *family.grain
    )
    series = family.tunable(repartitioned).sortWithinPartitions(F.size("history"))
    trials = (
        split_folds(series, family.frequency.min_periods, tuning.folds)
        .select("*", F.posexplode(candidates).alias("candidate", "settings"))
        .withColumn("model", family.fit(train, settings))
        .withColumn("forecast", family.predict(F.col("model"), train, test.period))
    )
    errors = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.when(
                family.can_fit(train, settings),
                _fold_error(metric, F.col("forecast"), test.tons),
            ).alias("error"),
        )
        for metric in metrics or [tuning.metric]
    ]
    finite_error = finite_or_null(F.col("error"))
    scores = (
        trials.select(
            *family.grain, "candidate", "settings.*", F.inline(F.array(*errors))
        )
        .repartition(*family.grain)
        .groupBy(*family.grain, "metric", "candidate", *family.grid)
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.count(finite_error).cast("int").alias("n_scored"),
            F.avg(finite_error).alias("score"),
        )
    )
    rank_window = Window.partitionBy(*family.grain, "metric").orderBy(
        F.round("score", 8).asc_nulls_last(), "candidate"
    )
    return scores.withColumn(
        "is_best", (F.row_number().over(rank_window) == 1) & F.col("score").isNotNull()
    )


def select_best_settings(
    family: SeriesModel, scores: DataFrame, metric: str
) -> DataFrame:
    """Return each series' best settings, falling back to the configured ones if no candidate has a score."""

    def best_value(column: str) -> Column:
        return F.max(F.when(F.col("is_best"), F.col(column)))

    return (
        scores.filter(F.col("metric") == metric)
        .groupBy(*family.grain)
        .agg(
            F.count("*").cast("int").alias("n_candidates"),
            F.max("n_folds").alias("n_folds"),
            *(
                F.coalesce(best_value(name), F.lit(family.settings[name])).alias(name)
                for name in family.grid
            ),
            best_value("score").alias(f"cv_{metric}"),
        )
    )
