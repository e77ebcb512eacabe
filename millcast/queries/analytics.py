"""Signal, scenario, SKU classification and inventory queries."""

from pyspark.sql import DataFrame, SparkSession

from millcast.columns import SERIES_KEY
from millcast.functions.predicates import all_not_null
from millcast.jobs import analytics, gold
from millcast.operators import classification, inventory, scenarios, signals
from millcast.workspace import Workspace


def signal_enriched_features(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the feature table enriched with each period's economic signals."""
    return analytics.publish_enriched_features(Workspace(spark, source_dir, **options))


def signal_importance(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the correlation between each series' demand and each signal."""
    ws = Workspace(spark, source_dir, **options)
    return analytics.publish_signal_importance(
        ws, analytics.join_signals(ws, ws.demand())
    )


def top_signal_correlations(
    spark: SparkSession, source_dir: str, count: int = 10, **options
) -> DataFrame:
    """Return the top ``count`` demand-signal correlations by absolute value."""
    ws = Workspace(spark, source_dir, **options)
    return signals.get_top_correlations(
        analytics.compute_signal_correlations(
            ws, analytics.join_signals(ws, ws.demand())
        ),
        count,
    )


def scenario_comparison(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the rows of the latest baseline that match each scenario's rules."""
    return analytics.publish_scenarios(Workspace(spark, source_dir, **options))


def scenario_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the total forecast per scenario."""
    ws = Workspace(spark, source_dir, **options)
    return scenarios.compute_scenario_totals(
        analytics.scenario_forecasts(ws), ws.table_or_empty("scenario_definitions")
    )


def sku_classification(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Classify each SKU by volume share (ABC) and demand variability (XYZ)."""
    return analytics.publish_sku_classes(Workspace(spark, source_dir, **options))


def sku_class_distribution(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Count the SKUs in each ABC, XYZ and combined class."""
    ws = Workspace(spark, source_dir, **options)
    return classification.compute_class_distribution(
        classification.classify_skus(ws.demand(), ws.settings.classes)
    )


def approx_abc_classes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Assign ABC classes from approximate cumulative shares, for catalogs too large to sort cheaply."""
    ws = Workspace(spark, source_dir, **options)
    order_lines = ws.table("demand_orders").filter(
        all_not_null([*SERIES_KEY, "period_date"])
    )
    return classification.approximate_abc(order_lines, ws.settings.classes)


def inventory_alignment(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compare on-hand inventory with near-term planned demand, flagging stock-out risk and overbuild."""
    return analytics.publish_stock_alignment(Workspace(spark, source_dir, **options))


def inventory_risk_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the item count, excess tons and shortfall tons per inventory risk flag."""
    return inventory.summarize_inventory_risk(
        analytics.compute_stock_alignment(Workspace(spark, source_dir, **options))
    )


def net_requirements(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the tons to produce per series and planned period, net of on-hand inventory."""
    ws = Workspace(spark, source_dir, **options)
    return inventory.compute_net_requirements(
        gold.get_current_plan(ws), ws.table_or_empty("inventory_finished_goods")
    )
