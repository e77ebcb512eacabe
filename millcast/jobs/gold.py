"""Jobs that build the gold tables derived from forecast versions."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millcast.columns import CONSENSUS, MARKET_ADJUSTED, SALES, SERIES_KEY, SYSTEM
from millcast.jobs.modelling import get_prediction_table, get_raw_forecast_table
from millcast.operators import (
    accuracy,
    budget,
    capacity,
    hierarchy,
    reporting,
    versions,
)
from millcast.session import run_concurrently
from millcast.workspace import Workspace

log = logging.getLogger(__name__)


def get_current_plan(ws: Workspace) -> DataFrame:
    """Return tons per series and period from the latest consensus, falling back to the latest baseline."""
    return versions.compute_planned_tons(ws.latest(CONSENSUS, SYSTEM))


def get_latest_layers(ws: Workspace, version_types: Sequence[str]) -> DataFrame:
    """Union the latest version of each given version type."""
    return reduce(DataFrame.union, map(ws.latest, version_types))


def line_load(ws: Workspace) -> DataFrame:
    """Convert the plan to tons, feet and hours per production line."""
    line_averages_df = capacity.line_averages(
        ws.table("production_history"), ws.settings.capacity.recent_runs
    )
    return capacity.translate_to_capacity(
        get_current_plan(ws), line_averages_df, ws.settings.capacity
    )


def budget_variance(ws: Workspace) -> DataFrame:
    """Compare the plan with the budget at each hierarchy level. Returns no rows if the budget table is missing."""
    settings = ws.settings
    comparison_df = budget.compare_with_budget(
        get_current_plan(ws),
        ws.table_or_empty("budget_volumes"),
        ws.sku_attributes(),
        settings.hierarchy,
        settings.budget,
    )
    return comparison_df.filter(F.lit(ws.has("budget_volumes")))


def tracked_accuracy(ws: Workspace) -> DataFrame:
    """Evaluate every baseline and consensus version against the actuals available to date."""
    versions_df = ws.versions()
    return accuracy.track_accuracy(
        versions_df, ws.actuals(during=versions_df), known_through=ws.known_through()
    )


def compute_cycle_outcomes(ws: Workspace, run_ids: Sequence[str]) -> DataFrame:
    """Evaluate the baseline and consensus versions from the given scoring runs against the actuals to date.

    Runs are numbered from 1 in the ``cycle`` column. Returns one row per cycle, version type, model and series.
    """
    store = ws.version_store

    def read_cycle_versions(cycle: int, run_id: str) -> DataFrame:
        run_versions = (
            store.made_by(run_id, version_type) for version_type in (SYSTEM, CONSENSUS)
        )
        return store.rows_of(*run_versions).withColumn("cycle", F.lit(cycle))

    cycles_df = reduce(
        DataFrame.union, starmap(read_cycle_versions, enumerate(run_ids, 1))
    )
    group_cols = ["cycle", "version_type", "model_type", *SERIES_KEY]
    return accuracy.summarize_version_accuracy(
        cycles_df, ws.actuals(during=cycles_df), group_cols, ws.known_through()
    )


def reporting_view(ws: Workspace) -> DataFrame:
    """Join all forecast versions with all actuals and add the run date."""
    return reporting.join_actuals_and_forecasts(
        ws.versions(), ws.actuals(), ws.clock.date(), ws.known_through()
    )


def build_layer_waterfall(ws: Workspace) -> DataFrame:
    """Build the waterfall from the latest baseline to its consensus, including actuals."""
    baseline_df, sales_df, market_df = (
        ws.latest(layer) for layer in (SYSTEM, SALES, MARKET_ADJUSTED)
    )
    return reporting.build_waterfall(
        baseline_df, sales_df, market_df, ws.actuals(during=baseline_df)
    )


def read_backtests(ws: Workspace) -> DataFrame:
    """Read the holdout predictions of the configured models, skipping missing tables."""
    tables = [
        get_prediction_table(ws, name) for name in dict.fromkeys(ws.settings.models)
    ]
    prediction_dfs = [table.read() for table in tables if table.exists()]
    return (
        reporting.union_backtests(prediction_dfs)
        if prediction_dfs
        else ws.lake.gold("backtest_predictions").empty()
    )


def publish_capacity(ws: Workspace) -> DataFrame:
    """Write the load on each production line under the current plan."""
    return ws.lake.gold("capacity_translation").publish(line_load(ws))


def publish_budget_comparison(ws: Workspace) -> DataFrame:
    """Write the budget variance, partitioned by hierarchy level. Skips the write if the budget table is missing."""
    if not ws.has("budget_volumes"):
        log.warning("there is no budget to compare with")
        return budget_variance(ws)
    return ws.lake.gold("budget_comparison").publish(
        budget_variance(ws), ["aggregation_level"]
    )


def publish_rollups(ws: Workspace) -> DataFrame:
    """Write rollups of the latest layers, partitioned by version type and hierarchy level."""
    layers_df = get_latest_layers(ws, ws.settings.rolled_up_layers)
    rollups_df = hierarchy.roll_up_forecasts(
        layers_df, ws.sku_attributes(), ws.settings.hierarchy
    )
    timestamped_df = rollups_df.withColumn("aggregated_at", F.lit(ws.clock))
    return ws.lake.gold("forecast_rollups").publish(
        timestamped_df, ["version_type", "aggregation_level"]
    )


def publish_grand_totals(ws: Workspace) -> DataFrame:
    """Write total tons per version type and model across the full version history."""
    totals_df = versions.grand_totals(ws.versions()).withColumn(
        "aggregated_at", F.lit(ws.clock)
    )
    return ws.lake.gold("agg_grand_total").publish(totals_df)


def append_accuracy(ws: Workspace) -> DataFrame:
    """Append this run's evaluation to the accuracy table and return it. A retry overwrites the run's batch."""
    evaluation_df = tracked_accuracy(ws).withColumn("evaluated_at", F.lit(ws.clock))
    return (
        ws.lake.gold("accuracy_tracking").batch(run_id=ws.run_id).publish(evaluation_df)
    )


def publish_accuracy_by_level(ws: Workspace, evaluation_df: DataFrame) -> DataFrame:
    """Write mean accuracy metrics per plant, market and product group, partitioned by level."""
    by_level_df = accuracy.accuracy_by_level(evaluation_df, ws.sku_attributes())
    return ws.lake.gold("accuracy_by_level").publish(by_level_df, ["level"])


def publish_recommendations(ws: Workspace, evaluation_df: DataFrame) -> DataFrame:
    """Write the best-performing model for each series in the evaluation."""
    recommendations_df = accuracy.recommend_models(
        evaluation_df, ws.settings.recommendation_metric
    )
    return ws.lake.gold("model_recommendations").publish(recommendations_df)


def evaluate_forecasts(ws: Workspace) -> None:
    """Append an accuracy evaluation and refresh its summary tables."""
    evaluation_df = append_accuracy(ws)
    summary_jobs = {
        "recommendations": publish_recommendations,
        "levels": publish_accuracy_by_level,
    }
    run_concurrently(
        ws.spark,
        {name: partial(job, ws, evaluation_df) for name, job in summary_jobs.items()},
    )


def publish_reporting_view(ws: Workspace) -> DataFrame:
    """Write the actuals vs. forecast view and log how many rows have no actuals yet."""
    observation = Observation()
    is_future = F.col("is_future")
    view_df = reporting_view(ws).observe(
        observation,
        F.count_if(is_future).alias("future"),
        F.count_if(~is_future).alias("other"),
    )
    published_df = ws.lake.gold("reporting_actuals_vs_forecast").publish(view_df)
    log.info("rows of the reporting view: %s", observation.get)
    return published_df


def publish_waterfall(ws: Workspace) -> DataFrame:
    """Write the layer breakdown of each current forecast row."""
    return ws.lake.gold("forecast_waterfall").publish(build_layer_waterfall(ws))


def publish_backtests(ws: Workspace) -> DataFrame:
    """Write the holdout predictions of all configured models to a single table."""
    return ws.lake.gold("backtest_predictions").publish(read_backtests(ws))


def publish_raw_forecasts(ws: Workspace) -> DataFrame:
    """Copy the unadjusted model forecasts to the gold tier for reporting."""
    return ws.lake.gold("raw_forecasts").publish(get_raw_forecast_table(ws).read())
