"""Queries for the report's fact tables, measures and pages. See ``millcast.reports.filters`` for ``filters``."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.jobs import gold
from millcast.operators.reporting import join_actuals_and_forecasts
from millcast.reports import pages
from millcast.reports.filters import Filters
from millcast.reports.star import DIMENSION_KEYS, Star
from millcast.workspace import Workspace

DEFAULT_RUN_DATE = datetime(2024, 4, 1, tzinfo=UTC)


def _measures(
    ws: Workspace,
    fact_name: str,
    fact_df: DataFrame,
    group_by: Sequence[str],
    filters: Filters,
) -> DataFrame:
    star = Star({fact_name: fact_df}, {name: ws.table(name) for name in DIMENSION_KEYS})
    return star.evaluate(fact_name, by=group_by, filters=filters)


def reporting_actuals_vs_forecast(
    spark: SparkSession, source_dir: str, clock: datetime = DEFAULT_RUN_DATE, **options
) -> DataFrame:
    """Join every forecast version to actuals, adding errors, a future flag and a snapshot date from ``clock``."""
    return gold.publish_reporting_view(
        Workspace(spark, source_dir, clock=clock, **options)
    )


def forecast_waterfall(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the baseline, sales delta, market factor, consensus and actual for every current forecast row."""
    return gold.publish_waterfall(Workspace(spark, source_dir, **options))


def reporting_measures(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Compute the forecast-versus-actual measures by version type, model, region and product group."""
    ws = Workspace(spark, source_dir, **options)
    group_by = ["version_type", "model_type", "region", "sku_group"]
    return _measures(
        ws, "reporting_actuals_vs_forecast", gold.reporting_view(ws), group_by, filters
    )


def waterfall_measures(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Compute layer totals and the net adjustment to the baseline by model, region and product group."""
    ws = Workspace(spark, source_dir, **options)
    group_by = ["model_type", "region", "sku_group"]
    return _measures(
        ws, "forecast_waterfall", gold.build_layer_waterfall(ws), group_by, filters
    )


def capacity_measures(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Compute planned lineal feet and production hours by region, product group and period."""
    ws = Workspace(spark, source_dir, **options)
    group_by = ["region", "sku_group", "period"]
    return _measures(ws, "capacity_translation", gold.line_load(ws), group_by, filters)


def report_period_predictions(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Return chart data for the predictions page: baseline and consensus per model and period."""
    return pages.period_predictions(
        gold.build_layer_waterfall(Workspace(spark, source_dir, **options)), filters
    )


def report_layer_table(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Return table data for the predictions page: the layers of every current forecast, in display order."""
    return pages.layer_table(
        gold.build_layer_waterfall(Workspace(spark, source_dir, **options)), filters
    )


def report_model_evaluation(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Return chart data for the evaluation page: forecast versus actual tons by period and by model."""
    return pages.model_evaluation(
        gold.reporting_view(Workspace(spark, source_dir, **options)), filters
    )


def report_evaluation_detail(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Return table data for the evaluation page: error and bias per model, series and period."""
    return pages.evaluation_detail(
        gold.reporting_view(Workspace(spark, source_dir, **options)), filters
    )


def report_slicer_options(
    spark: SparkSession, source_dir: str, filters: Filters = None, **options
) -> DataFrame:
    """Return the distinct values of each report slicer with their row counts."""
    ws = Workspace(spark, source_dir, **options)
    actuals = ws.actuals()
    if set(filters or ()) <= set(pages.SLICERS):
        # Slicers only depend on whether demand exists, so a constant avoids deduplicating the order lines.
        actuals = actuals.withColumn("tons", F.lit(0.0))
    return pages.slicer_options(
        join_actuals_and_forecasts(ws.versions(), actuals, ws.clock.date()), filters
    )
