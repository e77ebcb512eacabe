"""Demand aggregation and feature table queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millcast.columns import EXTENDED_GRAIN
from millcast.functions.periods import DAILY, MONTHLY, WEEKLY, Frequency
from millcast.jobs.loading import build_features
from millcast.operators.coverage import estimate_demand_coverage
from millcast.operators.features import feature_table, aggregate_demand
from millcast.settings import DEFAULTS, Settings
from millcast.workspace import Workspace


def _build_features_at_frequency(
    frequency: Frequency,
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    **options
) -> DataFrame:
    settings = replace(settings, frequency=frequency)
    return build_features(Workspace(spark, source_dir, settings=settings, **options))


def feature_table_weekly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return demand, drivers, lags, rolling statistics and calendar features per series and week."""
    return _build_features_at_frequency(WEEKLY, spark, source_dir, **options)


def feature_table_monthly(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return demand, drivers, lags, rolling statistics and calendar features per series and month."""
    return _build_features_at_frequency(MONTHLY, spark, source_dir, **options)


def feature_table_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return demand, drivers, lags, rolling statistics and calendar features per series and day."""
    return _build_features_at_frequency(DAILY, spark, source_dir, **options)


def feature_table_dense(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the feature table with missing calendar periods zero-filled, so each lag is a fixed time offset."""
    ws = Workspace(spark, source_dir, **options)
    orders = ws.table("demand_orders")
    settings = ws.settings
    return feature_table(
        orders,
        settings.frequency,
        settings.grain,
        settings.drivers,
        dense_within=settings.calendar,
    )


def demand_by_extended_grain(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Aggregate demand and drivers by plant, product group, customer, market and period."""
    ws = Workspace(spark, source_dir, **options)
    return aggregate_demand(
        ws.table("demand_orders"),
        ws.settings.frequency,
        EXTENDED_GRAIN,
        ws.settings.drivers,
    )


def approx_demand_coverage(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return approximate distinct counts of SKUs, customers and active series-weeks per plant and year."""
    return estimate_demand_coverage(
        Workspace(spark, source_dir, **options).landed("demand_orders")
    )
