"""Tests for the physical plan properties that jobs need in order to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_PERIOD_KEY
from millcast.forecasting import tuning
from millcast.forecasting.models.sarima import SeasonalArima
from millcast.jobs import analytics, gold
from millcast.operators.accuracy import with_actuals
from millcast.operators.joins import join_lookup
from millcast.operators.reporting import compute_delivery_impact
from millcast.queries import plan, reports
from millcast.settings import TuningConfig
from millcast.workspace import Workspace
from tests.rows import (
    make_df,
    table,
    collect_tuples,
    make_version_row,
    week,
    make_weekly_demand,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return plan_text.rpartition("\n+- == Initial Plan ==")[0]


def find_order_scans(plan_text: str) -> list[str]:
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "demand_orders" in line
    ]


def test_join_lookup_uses_skew_join_against_aggregated_table(large):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 5000)")
    )
    counts_df = session.range(10_000).groupBy(F.expr("id % 5000 AS key")).count()
    assert "skew=true" in get_executed_plan(join_lookup(skewed_df, counts_df, ["key"]))


def test_features_use_single_window_over_aggregated_demand(large, given_sources):
    plan_text = get_executed_plan(Workspace(large, given_sources).features())
    assert (
        plan_text.count("Exchange "),
        plan_text.count("Window ["),
        plan_text.count("Sort ["),
    ) == (3, 1, 1)


def test_reporting_view_scans_orders_once(spark, large, given_sources):
    for session in (spark, large):
        assert (
            len(
                find_order_scans(
                    get_executed_plan(
                        gold.reporting_view(Workspace(session, given_sources))
                    )
                )
            )
            == 1
        )


def test_slicer_options_prune_order_scan_to_key_columns(large, given_sources):
    scans = find_order_scans(
        get_executed_plan(reports.report_slicer_options(large, given_sources))
    )
    assert scans and not any("customer_id" in scan for scan in scans)


def test_waterfall_pushes_down_version_and_date_filters(large, given_sources):
    plan_text = get_executed_plan(
        gold.build_layer_waterfall(Workspace(large, given_sources))
    )
    assert "GreaterThanOrEqual(period_date" in find_order_scans(plan_text)[0]
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(version_id", plan_text)


def test_line_averages_apply_window_group_limit_before_shuffle(large, given_sources):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(plan.production_line_averages(large, given_sources)),
    )


def test_tuning_fits_once_then_shuffles_only_errors(large, given_sources):
    demand = Workspace(large, given_sources).demand()
    plan_text = get_executed_plan(
        tuning.score_candidates(SeasonalArima(), demand, TuningConfig(candidates=2))
    )
    after_forecast, between_fit_and_forecast, before_fit = plan_text.split(
        "ArrowEvalPython"
    )
    assert [
        part.count("Exchange ")
        for part in (before_fit, between_fit_and_forecast, after_forecast)
    ] == [3, 0, 1]


@pytest.mark.parametrize(
    "job",
    [
        gold.line_load,
        gold.budget_variance,
        gold.tracked_accuracy,
        analytics.scenario_forecasts,
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(large, given_sources, job):
    plan_text = get_executed_plan(job(Workspace(large, given_sources)))
    assert "SortMergeJoin" in plan_text
    assert not re.search("Cartesian|Broadcast|Python", plan_text)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_with_actuals_matches_plain_join_without_shuffling_by_period(large, how):
    keys = [
        ("P", sku, period)
        for sku in ("A", "B", None)
        for period in (week(0), week(1), week(2), None)
    ]
    key_schema = "plant_id string, sku_id string, period date"
    forecasts = make_df(large, key_schema, [*keys, *keys])
    tons_by_index = {0: 1.0, 1: None, 3: 2.0, 8: 3.0}
    demand = make_df(
        large,
        f"{key_schema}, tons double",
        [(*keys[i], tons) for i, tons in tons_by_index.items()],
    )
    joined = with_actuals(forecasts, demand, how)
    assert collect_tuples(joined) == collect_tuples(
        forecasts.join(demand, list(SERIES_PERIOD_KEY), how)
    )
    assert not re.search("Exchange .*period", get_executed_plan(joined))


def test_delivery_impact_does_not_shuffle_by_period(large):
    versions = table(
        large, "forecast_versions", [make_version_row(period=week(n)) for n in range(3)]
    )
    impact = compute_delivery_impact(
        versions,
        make_weekly_demand(large, {"S": [70]}),
        make_weekly_demand(large, {"S": [80, 120]}),
    )
    assert collect_tuples(impact) == [("v1", "system", "sarima", 3, 2, 1, 1, 20.0)]
    assert not re.search("Exchange .*period", get_executed_plan(impact))
