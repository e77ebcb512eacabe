"""Forecast accuracy metrics, and the prediction intervals, model selection and ensembles based on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import (
    CONSENSUS,
    FORECAST_KEY,
    SERIES_KEY,
    SERIES_PERIOD_KEY,
    SYSTEM,
)
from millcast.functions.metrics import error_metrics
from millcast.functions.numeric import null_to_zero, safe_percent, total
from millcast.functions.periods import Frequency
from millcast.functions.predicates import all_not_null
from millcast.operators.hierarchy import with_sku_attributes
from millcast.operators.joins import join_lookup, lookup_periods
from millcast.session import materialize
from millcast.settings import RANKING_METRICS

ACCURACY_LEVELS = ("plant_id", "market_id", "sku_group")
SERIES_MODEL_KEY = (*SERIES_KEY, "model_type")


def filter_due_forecasts(
    forecasts: DataFrame, known_through: Column | None
) -> DataFrame:
    """Return forecasts up to and including ``known_through``, the last period with actuals, or all if it is None."""
    return (
        forecasts
        if known_through is None
        else forecasts.filter(F.col("period") <= known_through)
    )


def with_actuals(
    forecasts: DataFrame,
    demand: DataFrame,
    how: str = "left",
    known_through: Column | None = None,
) -> DataFrame:
    """Add ``actual_tons`` by joining demand on series and period.

    Most forecasts are for future periods. Passing ``known_through``, the last period with any demand,
    lets those rows skip the shuffle and sort without changing the result.
    """
    actuals = demand.select(*SERIES_PERIOD_KEY, F.col("tons").alias("actual_tons"))
    joined = lookup_periods(
        filter_due_forecasts(forecasts, known_through), actuals, ["actual_tons"], how
    )
    if known_through is None or how == "inner":
        return joined
    future_forecasts = forecasts.filter(
        F.coalesce(F.col("period") > known_through, F.lit(True))
    )
    return joined.unionByName(future_forecasts, allowMissingColumns=True)


def _evaluated_forecast() -> Column:
    """Return the forecast to evaluate: the raw model output for baselines, the adjusted forecast otherwise."""
    return F.when(F.col("version_type") == SYSTEM, F.col("forecast_tons")).otherwise(
        F.col("final_forecast_tons")
    )


def track_accuracy(
    versions: DataFrame,
    demand: DataFrame,
    version_types: Sequence[str] = (SYSTEM, CONSENSUS),
    known_through: Column | None = None,
) -> DataFrame:
    """Compute error metrics per series, version and model over the periods that have actuals."""
    return (
        with_actuals(
            versions.filter(F.col("version_type").isin(*version_types)),
            demand,
            "inner",
            known_through,
        )
        .groupBy(
            *SERIES_KEY, "version_id", "snapshot_month", "model_type", "version_type"
        )
        .agg(
            F.count("*").alias("n_periods"),
            *error_metrics(_evaluated_forecast(), F.col("actual_tons")),
        )
    )


def summarize_version_accuracy(
    versions: DataFrame,
    demand: DataFrame,
    by: Sequence[str],
    known_through: Column | None = None,
) -> DataFrame:
    """Summarize forecast volume per group, with MAE and bias over any periods that have actuals."""
    actual = F.col("actual_tons")
    error = _evaluated_forecast() - actual
    return (
        with_actuals(versions, demand, "left", known_through)
        .groupBy(*by)
        .agg(
            F.min("period").alias("first_period"),
            F.count("*").alias("n_rows"),
            F.sum("forecast_tons").alias("forecast_tons"),
            F.count(actual).alias("n_evaluated"),
            total(actual).alias("actual_tons"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def compute_accuracy_by_lead(
    versions: DataFrame, demand: DataFrame, frequency: Frequency
) -> DataFrame:
    """Compute baseline WAPE and bias per model and ``lead``, the number of periods from snapshot to target."""
    forecast = F.col("forecast_tons")
    actual = F.col("actual_tons")
    baselines = versions.filter(
        (F.col("version_type") == SYSTEM) & forecast.isNotNull()
    )
    lead = frequency.between(
        frequency.period_of(F.col("snapshot_month")), F.col("period")
    )
    return (
        with_actuals(baselines, demand, "inner")
        .groupBy("model_type", lead.alias("lead"))
        .agg(
            F.count("*").alias("n_pairs"),
            safe_percent(F.sum(F.abs(forecast - actual)), F.sum(actual)).alias(
                "wape_pct"
            ),
            safe_percent(F.sum(forecast - actual), F.sum(actual)).alias("bias_pct"),
        )
    )


def compute_value_added(versions: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute forecast value added: parent baseline WAPE minus consensus WAPE, over the keys present in both."""

    def average_forecasts(version_type: str, *ids: str) -> DataFrame:
        df = versions.filter(
            (F.col("version_type") == version_type)
            & all_not_null(["final_forecast_tons"])
        )
        return df.groupBy(*ids, *FORECAST_KEY).agg(
            F.avg("final_forecast_tons").alias(version_type)
        )

    def wape(version_type: str) -> Column:
        return safe_percent(
            F.sum(F.abs(F.col(version_type) - F.col("actual_tons"))),
            F.sum("actual_tons"),
        )

    baselines = average_forecasts(SYSTEM, "version_id").withColumnRenamed(
        "version_id", "parent_version_id"
    )
    consensus = average_forecasts(CONSENSUS, "version_id", "parent_version_id")
    return (
        with_actuals(
            consensus.join(baselines, ["parent_version_id", *FORECAST_KEY]),
            demand,
            "inner",
        )
        .groupBy("version_id", "parent_version_id", "model_type")
        .agg(
            F.count("*").alias("n_pairs"),
            wape(SYSTEM).alias("baseline_wape_pct"),
            wape(CONSENSUS).alias("consensus_wape_pct"),
            (wape(SYSTEM) - wape(CONSENSUS)).alias("value_added_pct"),
        )
    )


def _average_forecasts_by_key(versions: DataFrame, *ids: str) -> DataFrame:
    """Average non-null ``forecast_tons`` per key, collapsing duplicate keys to one row."""
    non_null_forecasts = versions.filter(F.col("forecast_tons").isNotNull())
    return non_null_forecasts.groupBy(*ids, *FORECAST_KEY).agg(
        F.avg("forecast_tons").alias("forecast_tons")
    )


def _compute_pooled_error_quantiles(errors: DataFrame, coverage: float) -> DataFrame:
    """Compute ``pooled_miss``, the ``coverage`` quantile of each model's errors, rounded up to a whole percent."""
    error_pct = F.ceil(
        F.round(F.least(100 * F.col("miss"), F.lit(2.0**62)), 6)
    ).alias("percentage")
    model_window = Window.partitionBy("model_type")
    cumulative_share = F.sum("count").over(model_window.orderBy("percentage")) / F.sum(
        "count"
    ).over(model_window)
    histogram = (
        errors.groupBy("model_type", error_pct)
        .count()
        .withColumn("held", cumulative_share)
    )
    qualifying_bins = histogram.filter(F.col("held") >= coverage)
    return qualifying_bins.groupBy("model_type").agg(
        (F.min("percentage") / 100).alias("pooled_miss")
    )


def compute_prediction_intervals(
    baseline: DataFrame,
    past_versions: DataFrame,
    demand: DataFrame,
    coverage: float = 0.8,
    min_pairs: int = 10,
) -> DataFrame:
    """Compute prediction intervals from the ``coverage`` quantile of past errors per series and model.

    Errors are relative to the forecast, so the margin scales with seasonality and trend. ``n_pairs`` is the
    number of past errors. Below ``min_pairs``, the model's errors pooled over all series are used instead and
    ``basis`` is 'model' rather than 'series'. The interval is null only if the model has no past errors at all.
    ``low_tons`` is clipped at 0 unless the forecast is negative. An exact percentile is affordable because each
    series and model has at most one error per version and period.
    """
    forecast = F.col("forecast_tons")
    relative_error = F.abs(
        F.try_divide(F.col("actual_tons") - forecast, forecast)
    ).alias("miss")
    joined = with_actuals(
        _average_forecasts_by_key(past_versions, "version_id"), demand, "inner"
    )
    errors = materialize(joined.select(*SERIES_MODEL_KEY, relative_error).dropna())
    error_stats = errors.groupBy(*SERIES_MODEL_KEY).agg(
        F.count("*").alias("n_pairs"), F.percentile("miss", coverage).alias("own_miss")
    )
    with_stats = _average_forecasts_by_key(baseline).join(
        error_stats, list(SERIES_MODEL_KEY), "left"
    )
    has_min_pairs = F.col("n_pairs") >= min_pairs
    margin = F.abs(forecast) * F.when(has_min_pairs, F.col("own_miss")).otherwise(
        F.col("pooled_miss")
    )
    return join_lookup(
        with_stats, _compute_pooled_error_quantiles(errors, coverage), ["model_type"]
    ).select(
        *FORECAST_KEY,
        forecast,
        F.when((forecast >= 0) & (margin > forecast), 0.0)
        .otherwise(forecast - margin)
        .alias("low_tons"),
        (forecast + margin).alias("high_tons"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.when(has_min_pairs, "series")
        .when(margin.isNotNull(), "model")
        .alias("basis"),
    )


def accuracy_by_level(accuracy: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute unweighted mean accuracy per plant, per market and per product group."""
    metrics = ("mape", "bias", "rmse")
    return (
        with_sku_attributes(accuracy, attributes)
        .unpivot(
            ["version_type", "model_type", *metrics],
            list(ACCURACY_LEVELS),
            "level",
            "level_value",
        )
        .groupBy("level", "level_value", "version_type", "model_type")
        .agg(
            *(F.avg(metric).alias(f"avg_{metric}") for metric in metrics),
            F.count("*").alias("n_grains"),
        )
    )


def recommend_models(accuracy: DataFrame, metric: str = "mape") -> DataFrame:
    """Select the model with the single best baseline evaluation for each series, breaking ties by model name."""
    if metric not in RANKING_METRICS:
        raise ValueError(
            f"models are ranked by one of {', '.join(RANKING_METRICS)}, not {metric!r}"
        )
    sort_key = F.struct(
        F.isnull(metric).alias("unknown"),
        F.round(metric, 8).alias("rounded"),
        "model_type",
        F.col(metric).alias(f"best_{metric}"),
    )
    return (
        accuracy.filter(F.col("version_type") == SYSTEM)
        .groupBy(*SERIES_KEY)
        .agg(F.min(sort_key).alias("best"))
        .select(*SERIES_KEY, "best.model_type", f"best.best_{metric}")
    )


def select_recommended_forecasts(
    version: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one forecast per series and period, taken from the series' recommended model."""
    forecasts = version.groupBy(*FORECAST_KEY).agg(
        F.avg("final_forecast_tons").alias("final_forecast_tons")
    )
    metrics = [
        column for column in recommendations.columns if column not in SERIES_MODEL_KEY
    ]
    return forecasts.join(recommendations, list(SERIES_MODEL_KEY)).select(
        *FORECAST_KEY, *metrics, "final_forecast_tons"
    )


def blend_models(baseline: DataFrame, past_accuracy: DataFrame) -> DataFrame:
    """Ensemble a baseline's models, weighting each by the inverse square of its past MAPE on the series.

    This weighting minimizes variance for independent errors. One percentage point is added so that a MAPE of 0
    gives a finite weight. Models without accuracy history get zero weight; if none has any, weights are equal.
    """
    forecasts = _average_forecasts_by_key(baseline).withColumnRenamed(
        "forecast_tons", "model_tons"
    )
    past_mape = past_accuracy.groupBy(*SERIES_MODEL_KEY).agg(
        F.avg("mape").alias("past_mape")
    )
    window = Window.partitionBy(*SERIES_PERIOD_KEY)
    raw_weight = null_to_zero(F.pow(1 + F.col("past_mape"), -2))
    weight = F.coalesce(
        F.try_divide(raw_weight, F.sum(raw_weight).over(window)),
        1 / F.count("*").over(window),
    )
    return (
        forecasts.join(past_mape, list(SERIES_MODEL_KEY), "left")
        .select(*FORECAST_KEY, "model_tons", "past_mape", weight.alias("weight"))
        .withColumn(
            "ensemble_tons", F.sum(F.col("weight") * F.col("model_tons")).over(window)
        )
    )
