"""Compare every query that has a SQL equivalent against DuckDB, on both the provided and edge-case sources."""

import pytest
from pyspark.sql import functions as F
from millcast.operators.accuracy import compute_prediction_intervals, with_actuals
from millcast.operators.versions import get_previous_versions
from millcast.queries import (
    accuracy,
    accuracy_sql,
    analytics,
    analytics_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    loading,
    loading_sql,
    plan,
    plan_sql,
    reports,
    reports_sql,
)
from millcast.workspace import Workspace
from tests.comparison import assert_tables_equal, run_sql

EQUIVALENT_SQL = {
    loading.ingest_sources: loading_sql.LANDED_TABLE_SIZES,
    loading.bronze_tables: loading_sql.CLEANING_COUNTS,
    loading.order_audit: loading_sql.ORDER_AUDIT,
    loading.conform_incoming_orders: loading_sql.CONFORMED_DELIVERY,
    loading.upsert_orders_by_date: loading_sql.MERGED_ORDERS,
    loading.publish_dimensions: loading_sql.DIMENSION_MEMBERS,
    features.feature_table_weekly: features_sql.WEEKLY_FEATURES,
    features.feature_table_monthly: features_sql.MONTHLY_FEATURES,
    features.feature_table_daily: features_sql.DAILY_FEATURES,
    features.feature_table_dense: features_sql.DENSE_FEATURES,
    features.demand_by_extended_grain: features_sql.EXTENDED_GRAIN_DEMAND,
    forecasting.series_eligibility: forecasting_sql.SERIES_ELIGIBILITY,
    forecasting.pooled_training_rows: forecasting_sql.POOLED_ROWS,
    forecasting.cv_folds: forecasting_sql.FOLDS,
    forecasting.cv_candidate_scores: forecasting_sql.TRAILING_MEAN_SCORES,
    forecasting.recursive_feature_rollforward: forecasting_sql.RECURSIVE_BLEND_FORECAST,
    plan.production_line_averages: plan_sql.LINE_AVERAGES,
    plan.capacity_translation: plan_sql.LINE_LOAD,
    plan.plant_capacity_summary: plan_sql.PLANT_TOTALS,
    plan.hierarchy_rollups: plan_sql.FORECAST_ROLLUPS,
    plan.grand_totals: plan_sql.GRAND_TOTALS,
    plan.budget_comparison: plan_sql.BUDGET_VARIANCE,
    plan.budget_flag_summary: plan_sql.BUDGET_FLAG_COUNTS,
    plan.layer_drilldown: plan_sql.LAYERS_VS_BUDGET,
    plan.customer_allocation: plan_sql.CUSTOMER_ALLOCATION,
    plan.plant_utilization: plan_sql.PLANT_UTILIZATION,
    accuracy.accuracy_tracking: accuracy_sql.TRACKED_ACCURACY,
    accuracy.accuracy_by_lead: accuracy_sql.ERROR_BY_LEAD,
    accuracy.forecast_value_added: accuracy_sql.CONSENSUS_VALUE_ADDED,
    accuracy.accuracy_by_level: accuracy_sql.ACCURACY_BY_LEVEL,
    accuracy.accuracy_scorecard: accuracy_sql.ACCURACY_SCORECARD,
    accuracy.model_recommendations: accuracy_sql.RECOMMENDED_MODELS,
    accuracy.recommended_forecast: accuracy_sql.RECOMMENDED_FORECAST,
    accuracy.ensemble_forecast: accuracy_sql.BLENDED_FORECAST,
    accuracy.forecast_ranges: accuracy_sql.PREDICTION_INTERVALS,
    analytics.signal_enriched_features: analytics_sql.ENRICHED_FEATURES,
    analytics.signal_importance: analytics_sql.SIGNAL_CORRELATIONS,
    analytics.top_signal_correlations: analytics_sql.TOP_CORRELATIONS,
    analytics.scenario_comparison: analytics_sql.SCENARIO_FORECASTS,
    analytics.scenario_summary: analytics_sql.SCENARIO_TOTALS,
    analytics.sku_classification: analytics_sql.SKU_CLASSES,
    analytics.sku_class_distribution: analytics_sql.CLASS_DISTRIBUTION,
    analytics.inventory_alignment: analytics_sql.INVENTORY_ALIGNMENT,
    analytics.inventory_risk_summary: analytics_sql.INVENTORY_RISK_TOTALS,
    analytics.net_requirements: analytics_sql.NET_REQUIREMENTS,
    reports.reporting_actuals_vs_forecast: reports_sql.ACTUALS_VS_FORECAST,
    reports.forecast_waterfall: reports_sql.WATERFALL,
    reports.reporting_measures: reports_sql.REPORTING_MEASURES,
    reports.waterfall_measures: reports_sql.WATERFALL_MEASURES,
    reports.capacity_measures: reports_sql.CAPACITY_MEASURES,
    reports.report_period_predictions: reports_sql.PERIOD_PREDICTIONS,
    reports.report_layer_table: reports_sql.LAYER_TABLE,
    reports.report_model_evaluation: reports_sql.MODEL_EVALUATION,
    reports.report_evaluation_detail: reports_sql.EVALUATION_DETAIL,
    reports.report_slicer_options: reports_sql.SLICER_OPTIONS,
}


@pytest.fixture(params=["given_sources", "odd_sources"])
def sources(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_query_matches_reference_sql(spark, sources, query, tmp_path):
    expected = run_sql(EQUIVALENT_SQL[query], sources)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, sources, output_root=tmp_path), expected)


def test_approximate_volume_shares_are_close_to_exact_shares(spark, larger_sources):
    tie_adjusted_pct = (
        "max(cumulative_pct) OVER (PARTITION BY total_volume) AS cumulative_pct"
    )
    shares_sql = f"SELECT sku_id, total_volume, {tie_adjusted_pct} FROM ({analytics_sql.SKU_CLASSES})"
    exact = run_sql(shares_sql, larger_sources).sort_by("sku_id").to_pydict()
    estimated = (
        analytics.approx_abc_classes(spark, larger_sources)
        .toArrow()
        .sort_by("sku_id")
        .to_pydict()
    )
    assert (estimated["sku_id"], estimated["total_volume"]) == (
        exact["sku_id"],
        pytest.approx(exact["total_volume"]),
    )
    assert estimated["cumulative_pct"] == pytest.approx(
        exact["cumulative_pct"], abs=0.004
    )


def test_prediction_intervals_cover_about_80_percent_of_holdout_actuals(
    spark, larger_sources
):
    ws = Workspace(spark, larger_sources)
    baseline = ws.latest("system")
    previous = get_previous_versions(ws.versions(), "system")
    prior_actuals = ws.actuals().filter(
        F.col("period") < baseline.select(F.min("period")).scalar()
    )
    holdout = with_actuals(
        compute_prediction_intervals(baseline, previous, prior_actuals),
        ws.actuals(),
        "inner",
    )
    (coverage,) = holdout.selectExpr(
        "avg(int(actual_tons BETWEEN low_tons AND high_tons))"
    ).first()
    assert coverage == pytest.approx(0.8, abs=0.08)


def test_approximate_demand_coverage_is_close_to_exact_counts(spark, sources):
    estimates = features.approx_demand_coverage(spark, sources).collect()
    counts = run_sql(features_sql.EXACT_COVERAGE, sources).to_pylist()
    exact = {(row["plant_id"], row["year"]): row for row in counts}
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.plant_id, row.year]
        approx_counts = {
            name: pytest.approx(expected[name], rel=0.03)
            for name in ("n_skus", "n_customers", "n_series_weeks")
        }
        assert row.asDict() == expected | approx_counts
