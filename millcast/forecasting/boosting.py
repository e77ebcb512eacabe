"""Gradient-boosted trees pooled across all series, trained and evaluated with MLlib.

Series differ in scale and noise by orders of magnitude. Each row's tons are therefore normalized by its trailing
mean, so one model can serve all series, and high-variance series are down-weighted so that lumpy demand does not
dominate the squared loss. Training, holdout evaluation and every forecast step share one feature vector
expression, built from the row's features and the periods known at the forecast origin.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.forecasting.kernels import to_float32_array
from millcast.forecasting.pooled import encode_series_ids
from millcast.forecasting.recursive import roll_forward
from millcast.forecasting.series import collect_series_history
from millcast.functions.arrays import array_mean, tail
from millcast.functions.periods import Frequency
from millcast.session import get_cpu_bound_partition_count
from millcast.settings import BoostingConfig

BOOSTED_TREES = "boosted_trees"

# Added to each series' relative variance so that even a constant series has a bounded weight.
_MIN_VARIANCE = 0.05
# Minimum row scale as a fraction of the series' RMS tons, so a sale after an idle year doesn't become an outlier.
_MIN_SCALE = 0.1
# Each task shuffles its histograms at every level of every tree, about 80 MB per fit regardless of row count.
# Another group of tasks is therefore added only when the existing ones reach their maximum series count.
_MIN_SERIES_PER_TASK = 250
_MAX_SERIES_PER_TASK = 16_000
_TASKS_PER_GROUP = 12


def series_scale(is_known: Column, grain: Sequence[str] = SERIES_KEY) -> Column:
    """Return a struct of each series' RMS tons (``usual``) and sample ``weight`` over its ``is_known`` periods."""
    tons = F.when(is_known, F.col("tons").cast("float").cast("double"))
    series_window = Window.partitionBy(*grain)
    mean_square = F.avg(tons * tons).over(series_window) + 1e-18
    weight = 1 / (_MIN_VARIANCE + F.var_pop(tons).over(series_window) / mean_square)
    return F.struct(
        F.sqrt(mean_square).cast("float").alias("usual"),
        weight.cast("float").alias("weight"),
    )


def repartition_deterministically(
    df: DataFrame, n_series: int, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Repartition and sort by series key and period for reproducible fits, since MLlib samples rows by position."""
    n_groups = math.ceil(n_series / (_TASKS_PER_GROUP * _MAX_SERIES_PER_TASK))
    target_partitions = min(
        n_groups * _TASKS_PER_GROUP, math.ceil(n_series / _MIN_SERIES_PER_TASK)
    )
    n_partitions = min(
        get_cpu_bound_partition_count(df.sparkSession), max(target_partitions, 1)
    )
    return df.repartition(n_partitions, *grain, "period").sortWithinPartitions(
        *grain, "period"
    )


def _row_scale(features: Sequence[str]) -> Column:
    """Return the magnitude of the row's longest-window rolling mean, bounded away from zero."""
    longest_mean_col = [
        name for name in features if name.startswith("tons_roll_mean_")
    ][-1]
    return F.hypot(longest_mean_col, _MIN_SCALE * F.col("scale.usual"))


def _feature_vector(features: Sequence[str]) -> Column:
    row_scale = _row_scale(features)
    scaled_features = (
        F.col(name) / row_scale if name.startswith("tons_") else F.col(name)
        for name in features
    )
    return array_to_vector(to_float32_array(F.array(*scaled_features)))


@dataclass(frozen=True)
class PooledTrees:
    """A fitted MLlib GBT model and its feature columns."""

    model: GBTRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], settings: BoostingConfig
    ) -> "PooledTrees":
        """Fit the model on pooled training rows. Requires a ``scale`` column."""
        row_scale = _row_scale(features)
        train_df = df.select(
            _feature_vector(features).alias("features"),
            (F.col("tons") / row_scale).cast("float").alias("label"),
            (F.col("scale.weight") * (row_scale / F.col("scale.usual")) ** 2)
            .cast("float")
            .alias("weight"),
        )
        regressor = GBTRegressor(
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=settings.min_rows_per_leaf,
            maxBins=settings.bins,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed,
            weightCol="weight",
        )
        return cls(regressor.fit(train_df), features)

    @classmethod
    def load(cls, path: str, features: Sequence[str]) -> "PooledTrees":
        return cls(GBTRegressionModel.load(path), features)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, in tons. Requires a ``scale`` column."""
        normalized_df = self.model.transform(df.withColumn("features", self._input))
        return normalized_df.withColumn(
            "prediction", F.col("prediction") * _row_scale(self.features)
        )

    @cached_property
    def _input(self) -> Column:
        return _feature_vector(self.features)


def predict_rows(
    trees: PooledTrees, df: DataFrame, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one-step-ahead predictions from each pooled row's own features, floored at 0."""
    return trees.predict(df).select(
        *grain,
        "period",
        F.lit(BOOSTED_TREES).alias("model_type"),
        F.col("tons").alias("actual"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted"),
    )


def forecast_pooled(
    trees: PooledTrees,
    id_codes: DataFrame,
    demand: DataFrame,
    frequency: Frequency,
    horizon: int,
    grain: Sequence[str] = SERIES_KEY,
    driver_periods: int = 1,
) -> DataFrame:
    """Forecast all series, even short or new ones, holding drivers at their mean over the last ``driver_periods``.

    Tons are cast to single precision so that rescoring the same orders gives identical results.
    """
    drivers = [name for name in trees.features if name in demand.columns]
    history = F.col("history")
    scaled_df = demand.withColumns(
        {"tons": F.col("tons").cast("float"), "scale": series_scale(F.lit(True), grain)}
    )
    series_df = (
        collect_series_history(scaled_df, drivers, [*grain, "scale"])
        .withColumns(
            {
                name: array_mean(F.array_compact(tail(history[name], driver_periods)))
                for name in drivers
            }
        )
        .join(
            encode_series_ids(demand.select(*grain).distinct(), id_codes, grain),
            list(grain),
        )
    )
    return roll_forward(series_df, trees, frequency, horizon, grain).select(
        *grain, "period", F.lit(BOOSTED_TREES).alias("model_type"), "forecast_tons"
    )
