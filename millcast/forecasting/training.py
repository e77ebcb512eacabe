"""Fit a model family to every series and evaluate it on the holdout periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.forecasting.kernels import limit_arrow_batch_size
from millcast.forecasting.models.base import SeriesModel, settings_to_struct
from millcast.forecasting.scoring import with_forecast
from millcast.forecasting.series import last_period, training_length
from millcast.functions.metrics import error_metrics
from millcast.session import get_cpu_bound_partition_count

LOGGED_METRICS = ("rmse", "mae", "mape", "r2", "bias")


def _configured_settings(family: SeriesModel, history: Column) -> Column:
    """Return the configured settings if they are valid for the history, otherwise the family's defaults."""
    configured = settings_to_struct(family.settings)
    if not family.overrides:
        return configured
    return F.when(family.can_fit(history, configured), configured).otherwise(
        settings_to_struct(family.defaults)
    )


def _with_tuned_settings(
    family: SeriesModel, series: DataFrame, tuned: DataFrame
) -> DataFrame:
    """Add ``own``, a struct of the series' tuned settings merged over the configured ones; null if untuned."""
    fields = [
        name if name in family.grid else F.lit(value).alias(name)
        for name, value in family.settings.items()
    ]
    return series.join(
        tuned.select(*family.grain, F.struct(*fields).alias("own")),
        list(family.grain),
        "left",
    )


def train(
    family: SeriesModel,
    demand: DataFrame,
    tuned: DataFrame | None = None,
    *,
    backtest: bool = True
) -> DataFrame:
    """Return one row per trainable series, with the ``model`` fitted to its full history.

    With ``backtest``, a second model fitted only on the training split predicts the ``holdout``. ``n_fallbacks``
    counts the null or non-finite predictions that were replaced by the historical mean. ``tuned`` provides
    per-series settings, which are used only if they are valid for both fits.
    """
    limit_arrow_batch_size(demand.sparkSession)
    # Fitting is CPU-heavy on little data, which adaptive query execution would coalesce into a single task.
    series = family.trainable(
        demand.repartition(
            get_cpu_bound_partition_count(demand.sparkSession), *family.grain
        )
    )
    history, train_split, test_split, tuned_settings = map(
        F.col, ("history", "seen", "unseen", "own")
    )
    n_train = training_length(F.size(history), family.holdout_share)
    is_tuned = F.lit(False)
    if tuned is not None:
        series = _with_tuned_settings(family, series, tuned)
        is_tuned = (
            tuned_settings.isNotNull()
            & family.can_fit(history, tuned_settings)
            & family.can_fit(train_split, tuned_settings)
        )

    def resolve_settings(periods: Column) -> Column:
        configured = _configured_settings(family, periods)
        return (
            configured
            if tuned is None
            else F.when(F.col("tuned"), tuned_settings).otherwise(configured)
        )

    series = (
        series.sortWithinPartitions(F.size(history))
        .withColumns(
            {
                "seen": F.slice(history, 1, n_train),
                "unseen": F.slice(history, n_train + 1, F.size(history)),
            }
        )
        .withColumn("tuned", is_tuned)
    )
    model_columns = {
        "n_periods": F.size(history),
        "trained_through": last_period(history),
        "tuned": F.col("tuned"),
        "settings": resolve_settings(history),
        "model": family.fit(history, resolve_settings(history)),
    }
    if not backtest:
        return series.withColumns(model_columns).select(*family.grain, *model_columns)

    fitted = series.withColumns(
        model_columns
        | {"trial": family.fit(train_split, resolve_settings(train_split))}
    )
    predicted = family.predict(F.col("trial"), train_split, test_split.period)
    holdout = F.arrays_zip(
        test_split.period.alias("period"),
        test_split.tons.alias("actual"),
        F.col("forecast").alias("predicted"),
    )
    n_fallbacks = F.size(F.array_remove("is_fallback", False))
    return with_forecast(
        fitted,
        predicted,
        train_split,
        capped=family.capped and not family.uncapped_holdout,
    ).select(
        *family.grain,
        *model_columns,
        holdout.alias("holdout"),
        n_fallbacks.alias("n_fallbacks"),
    )


def explode_holdout_predictions(family: SeriesModel, trained: DataFrame) -> DataFrame:
    """Explode the holdout predictions from ``train`` into one row per series and period."""
    return trained.select(*family.grain, F.inline("holdout")).select(
        *family.grain,
        "period",
        F.lit(family.name).alias("model_type"),
        "actual",
        "predicted",
    )


def compute_holdout_metrics(
    predictions: DataFrame, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute each model's error metrics, averaged across series ('series_mean') and over all rows ('pooled')."""
    scope = F.when(F.grouping_id() == 0, "series_mean").otherwise("pooled")
    group_metrics = predictions.groupingSets(
        [["model_type", *grain], ["model_type"]], "model_type", *grain
    ).agg(
        scope.alias("scope"),
        F.count("*").alias("n_rows"),
        *error_metrics(F.col("predicted"), F.col("actual")),
    )
    mean_metrics = group_metrics.groupBy("model_type", "scope").agg(
        F.count("*").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        *(F.avg(metric).alias(metric) for metric in LOGGED_METRICS),
    )
    return mean_metrics.withColumn(
        "n_series", F.max("n_series").over(Window.partitionBy("model_type"))
    )
