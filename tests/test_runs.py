"""End-to-end pipeline run tests: ordering, failure handling and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.functions.periods import DAILY
from millcast.jobs import gold, modelling, report
from millcast.queries import forecasting
from millcast.queries.features_sql import build_demand_sql
from millcast.queries.loading_sql import MERGED_ORDERS
from millcast.session import materialize
from millcast.settings import DEFAULTS, MODEL_TYPES, BoostingConfig
from millcast.workspace import Workspace
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import FIRST_MONDAY, collect_tuples, week

SMALL_TREES = replace(DEFAULTS, boosting=BoostingConfig(trees=2, max_depth=2))


def test_raw_forecast_totals_handle_missing_and_duplicate_master_rows(
    spark, odd_sources, tmp_path
):
    options = {
        "output_root": tmp_path,
        "settings": replace(DEFAULTS, models=("exp_smoothing", "trailing_mean")),
    }
    totals_df = forecasting.raw_forecast_measures(spark, odd_sources, **options)
    expected_sql = f"""
        SELECT model_type, region, sku_group, period, count(*) AS n_series, sum(forecast_tons) AS raw_forecast_total
        FROM '{tmp_path}/silver/raw_forecasts/*.parquet'
        LEFT JOIN (SELECT DISTINCT plant_id, region FROM master_plant) USING (plant_id)
        LEFT JOIN (SELECT DISTINCT sku_id, sku_group FROM master_sku) USING (sku_id) GROUP BY ALL"""
    assert_tables_equal(totals_df, run_sql(expected_sql, odd_sources))


def test_forecasts_are_unaffected_by_floating_point_summation_error(
    spark, given_sources
):
    ws = Workspace(spark, given_sources, settings=SMALL_TREES)
    demand = materialize(ws.demand())
    for model_type in MODEL_TYPES:
        modelling.train_model(ws, model_type, demand, backtest=False)
    perturbed_demand = demand.withColumn("tons", F.col("tons") * (1 + 2**-52))
    assert collect_tuples(modelling.score_models(ws, demand)) == collect_tuples(
        modelling.score_models(ws, perturbed_demand)
    )


def test_single_model_forecast_matches_multi_model_run(spark, odd_sources):
    all_models_df = forecasting.score_all_models(
        spark, odd_sources, settings=SMALL_TREES
    )
    assert {
        model_type for (model_type,) in collect_tuples(all_models_df, "model_type")
    } == set(MODEL_TYPES)
    single_model_df = forecasting.forecast_boosted_recursive(
        spark, odd_sources, settings=SMALL_TREES
    )
    assert collect_tuples(single_model_df) == collect_tuples(
        all_models_df.filter("model_type = 'boosted_trees'")
    )


def test_daily_models_capture_weekly_seasonality(spark, odd_sources):
    model_settings = {"trend_season": {"weekly_harmonics": 3}}
    settings = replace(
        SMALL_TREES, frequency=DAILY, horizon=7, model_settings=model_settings
    )
    ws = Workspace(spark, odd_sources, settings=settings)
    demand = spark.range(1001, numPartitions=1).select(
        F.lit("P").alias("plant_id"),
        F.lit("S").alias("sku_id"),
        F.date_add(F.lit(FIRST_MONDAY), F.col("id").cast("int")).alias("period"),
        (50 + 10 * (F.col("id") % 7) + F.randn(1) / 4).alias("tons"),
        F.rand(2).alias("price_per_ton"),
    )
    for model_type in MODEL_TYPES:
        modelling.train_model(ws, model_type, demand, backtest=False)
    forecasts = collect_tuples(
        modelling.score_models(ws, demand), "model_type", "period", "forecast_tons"
    )
    assert len(forecasts) == 35
    for model_type in ("sarima", "trend_season", "var"):
        assert [
            tons for name, _, tons in forecasts if name == model_type
        ] == pytest.approx(range(50, 120, 10), abs=1)


def test_rescoring_starts_after_merged_orders_and_does_not_train_new_series(
    spark, odd_sources
):
    forecasts_df = forecasting.rescore_without_retraining(
        spark, odd_sources, settings=SMALL_TREES
    )
    horizons_df = forecasts_df.groupBy("model_type", *SERIES_KEY).agg(
        F.min("period").alias("start"), F.count("*").alias("n")
    )
    merged_demand_sql = build_demand_sql("week", orders=f"({MERGED_ORDERS})")
    expected_sql = f"SELECT plant_id, sku_id, max(period) + 7 AS start, 52::BIGINT AS n FROM ({merged_demand_sql}) GROUP BY ALL"
    assert_tables_equal(
        horizons_df.filter("model_type = 'boosted_trees'").drop("model_type"),
        run_sql(expected_sql, odd_sources),
    )
    trainable_df = forecasting.series_eligibility(spark, odd_sources).filter(
        "trainable"
    )
    assert collect_tuples(
        horizons_df.filter("model_type = 'var' AND n = 52"), *SERIES_KEY
    ) == collect_tuples(trainable_df, *SERIES_KEY)


def test_each_run_appends_one_accuracy_batch_and_report_reads_latest(
    spark, odd_sources, tmp_path
):
    first_ws, second_ws = (
        Workspace(spark, odd_sources, output_root=tmp_path) for _ in range(2)
    )
    for ws in (first_ws, second_ws, second_ws):
        n_rows = gold.append_accuracy(ws).count()
    assert second_ws.lake.gold("accuracy_tracking").read().count() == 2 * n_rows
    latest_df = report.get_latest_evaluation(first_ws)
    assert (
        latest_df.count()
        == latest_df.filter(F.col("evaluated_at") == second_ws.clock).count()
        == n_rows
    )
