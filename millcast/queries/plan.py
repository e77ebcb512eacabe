"""Capacity, hierarchy rollup and budget variance queries for the current plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.columns import CONSENSUS, SYSTEM
from millcast.jobs import gold
from millcast.operators import budget, capacity, hierarchy
from millcast.workspace import Workspace


def production_line_averages(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the average width and speed per series and line over the latest production runs."""
    ws = Workspace(spark, source_dir, **options)
    return capacity.line_averages(
        ws.table("production_history"), ws.settings.capacity.recent_runs
    )


def capacity_translation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Convert planned tons to lineal feet and production hours per series, period and line."""
    return gold.publish_capacity(Workspace(spark, source_dir, **options))


def plant_capacity_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return total planned tons, lineal feet and production hours per plant."""
    return capacity.plant_totals(
        gold.line_load(Workspace(spark, source_dir, **options))
    )


def hierarchy_rollups(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Roll up the latest baseline, sales and consensus versions to every hierarchy level, per period."""
    return gold.publish_rollups(Workspace(spark, source_dir, **options)).drop(
        "aggregated_at"
    )


def grand_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return total tons per version type and model across the full version history."""
    return gold.publish_grand_totals(Workspace(spark, source_dir, **options)).drop(
        "aggregated_at"
    )


def budget_comparison(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compare the plan with the budget per hierarchy level and period, flagging large variances."""
    return gold.publish_budget_comparison(Workspace(spark, source_dir, **options))


def budget_flag_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count the rows that are over, under or on budget at each hierarchy level."""
    return budget.flag_counts(
        gold.budget_variance(Workspace(spark, source_dir, **options))
    )


def layer_drilldown(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return baseline, sales, consensus and budget tons as separate columns at every hierarchy level."""
    ws = Workspace(spark, source_dir, **options)
    layers = gold.get_latest_layers(ws, budget.COMPARED_LAYERS)
    budget_df = ws.table_or_empty("budget_volumes")
    return budget.layers_beside_budget(
        layers,
        budget_df,
        ws.sku_attributes(),
        ws.settings.hierarchy,
        ws.settings.budget,
    )


def customer_allocation(
    spark: SparkSession, source_dir: str, as_of: date | None = None, **options
) -> DataFrame:
    """Allocate each series' plan to its customers from the trailing year (the lowest drill-down level).

    The lookback window ends on ``as_of``, which defaults to the plan's snapshot date.
    """
    ws = Workspace(spark, source_dir, **options)
    end_date = (
        F.lit(as_of)
        if as_of
        else ws.latest(CONSENSUS, SYSTEM).select(F.max("snapshot_month")).scalar()
    )
    return hierarchy.allocate_to_customers(
        gold.get_current_plan(ws), ws.table("demand_orders"), end_date
    )


def plant_utilization(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compare planned tons with rated capacity per plant and period."""
    ws = Workspace(spark, source_dir, **options)
    return capacity.plant_utilization(
        gold.get_current_plan(ws), ws.table("master_plant"), ws.settings.frequency
    )
