"""Four independent analytics jobs based on the plan or on demand history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import SYSTEM
from millcast.jobs.gold import get_current_plan
from millcast.operators import classification, inventory, scenarios, signals
from millcast.workspace import Workspace

log = logging.getLogger(__name__)


def join_signals(ws: Workspace, df: DataFrame) -> DataFrame:
    """Join the configured external signals to ``df`` by period."""
    return signals.with_signals(df, ws.table("external_signals"), ws.settings.signals)


def compute_signal_correlations(ws: Workspace, enriched_df: DataFrame) -> DataFrame:
    """Compute signal correlations, requiring at least one year of periods."""
    return signals.signal_importance(
        enriched_df, ws.settings.signals, ws.settings.frequency.periods_per_year
    )


def scenario_forecasts(ws: Workspace) -> DataFrame:
    """Apply each scenario to the latest baseline."""
    definitions_df = ws.table_or_empty("scenario_definitions")
    markets_df = ws.table("master_market") if ws.has("master_market") else None
    return scenarios.apply_scenarios(
        ws.latest(SYSTEM), definitions_df, ws.sku_attributes(), markets_df
    )


def compute_stock_alignment(ws: Workspace) -> DataFrame:
    """Compare inventory with the plan. Returns no rows if the inventory table is missing."""
    stock_df = ws.table_or_empty("inventory_finished_goods")
    aligned_df = inventory.align_inventory(
        get_current_plan(ws), stock_df, ws.settings.frequency, ws.settings.coverage
    )
    return aligned_df.filter(F.lit(ws.has("inventory_finished_goods")))


def publish_enriched_features(ws: Workspace) -> DataFrame:
    """Write the feature table enriched with each period's signals."""
    return ws.lake.silver("feature_table_enriched").publish(
        join_signals(ws, ws.features())
    )


def publish_signal_importance(ws: Workspace, enriched_df: DataFrame) -> DataFrame:
    """Write the correlation between each series and each signal."""
    return ws.lake.gold("signal_importance").publish(
        compute_signal_correlations(ws, enriched_df)
    )


def publish_scenarios(ws: Workspace) -> DataFrame:
    """Write the latest baseline adjusted for each scenario."""
    return ws.lake.gold("scenario_comparison").publish(scenario_forecasts(ws))


def publish_sku_classes(ws: Workspace) -> DataFrame:
    """Write the ABC and XYZ classification of each SKU."""
    classes_df = classification.classify_skus(ws.demand(), ws.settings.classes)
    return ws.lake.gold("sku_classifications").publish(classes_df)


def publish_stock_alignment(ws: Workspace) -> DataFrame:
    """Write the comparison of inventory with the plan. Skips the write if the inventory table is missing."""
    if not ws.has("inventory_finished_goods"):
        log.warning("there is no inventory to align")
        return compute_stock_alignment(ws)
    return ws.lake.gold("inventory_alignment").publish(compute_stock_alignment(ws))
