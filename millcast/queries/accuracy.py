"""Forecast accuracy and model selection queries."""

from pyspark.sql import DataFrame, SparkSession

from millcast.columns import CONSENSUS, SYSTEM
from millcast.jobs import gold
from millcast.operators import accuracy, versions
from millcast.reports.measures import ACCURACY_MEASURES
from millcast.workspace import Workspace


def accuracy_tracking(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Append and return accuracy metrics for every baseline and consensus version, per series and model."""
    return gold.append_accuracy(Workspace(spark, source_dir, **options)).drop(
        "evaluated_at"
    )


def accuracy_by_level(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each model's mean accuracy per plant, per market and per product group."""
    ws = Workspace(spark, source_dir, **options)
    return gold.publish_accuracy_by_level(ws, gold.tracked_accuracy(ws))


def accuracy_scorecard(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compare baseline and consensus accuracy per model to show whether manual adjustments help."""
    metrics = gold.tracked_accuracy(Workspace(spark, source_dir, **options))
    return metrics.groupBy("version_type", "model_type").agg(
        *ACCURACY_MEASURES.over_rows()
    )


def accuracy_by_lead(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each model's baseline error by forecast lead time."""
    ws = Workspace(spark, source_dir, **options)
    return accuracy.compute_accuracy_by_lead(
        ws.versions(), ws.actuals(during=ws.versions()), ws.settings.frequency
    )


def forecast_value_added(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the forecast value added (FVA) of each consensus version over its parent baseline."""
    ws = Workspace(spark, source_dir, **options)
    return accuracy.compute_value_added(ws.versions(), ws.actuals(during=ws.versions()))


def model_recommendations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the model with the lowest baseline error for each series."""
    ws = Workspace(spark, source_dir, **options)
    return gold.publish_recommendations(ws, gold.tracked_accuracy(ws))


def recommended_forecast(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the consensus forecast filtered to each series' recommended model."""
    ws = Workspace(spark, source_dir, **options)
    recommendations = accuracy.recommend_models(
        gold.tracked_accuracy(ws), ws.settings.recommendation_metric
    )
    return accuracy.select_recommended_forecasts(
        ws.latest(CONSENSUS, SYSTEM), recommendations
    )


def ensemble_forecast(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Blend the latest baseline's models, weighted by their accuracy in previous baselines."""
    ws = Workspace(spark, source_dir, **options)
    previous_baselines = versions.get_previous_versions(ws.versions(), SYSTEM)
    accuracy_history = accuracy.track_accuracy(
        previous_baselines, ws.actuals(during=ws.versions())
    )
    return accuracy.blend_models(ws.latest(SYSTEM), accuracy_history)


def forecast_ranges(
    spark: SparkSession,
    source_dir: str,
    coverage: float = 0.8,
    min_pairs: int = 10,
    **options
) -> DataFrame:
    """Return the latest baseline with prediction intervals based on past errors per series and model."""
    ws = Workspace(spark, source_dir, **options)
    previous_baselines = versions.get_previous_versions(ws.versions(), SYSTEM)
    return accuracy.compute_prediction_intervals(
        ws.latest(SYSTEM),
        previous_baselines,
        ws.actuals(during=ws.versions()),
        coverage,
        min_pairs,
    )
