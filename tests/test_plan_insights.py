"""Tests for planning outputs derived from a plan and its history, using hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from millcast.functions.periods import WEEKLY
from millcast.operators import (
    accuracy,
    audits,
    features,
    hierarchy,
    inventory,
    versions,
)
from millcast.settings import CalendarBounds
from tests.rows import (
    NOON,
    make_df,
    table,
    collect_tuples,
    make_version_row,
    week,
    make_weekly_demand,
)

PLAN_SCHEMA = "plant_id string, sku_id string, period date, forecast_tons double"


def orders(spark, *lines):
    rows = [
        make_version_row(period_date=day, customer_id=customer, tons=tons)
        for day, customer, tons in lines
    ]
    return table(spark, "demand_orders", rows)


def test_net_requirements_consume_on_hand_stock_first(spark):
    plan = make_df(
        spark,
        PLAN_SCHEMA,
        [("P", "S", week(n), tons) for n, tons in enumerate([30, 40, -15, 20])],
    )
    stock = table(
        spark,
        "inventory_finished_goods",
        [make_version_row(on_hand_tons=tons) for tons in (20, 30)],
    )
    result = collect_tuples(
        inventory.compute_net_requirements(plan, stock),
        "period",
        "net_requirement_tons",
        "closing_stock_tons",
    )
    assert [row[1:] for row in result] == [(0, 20), (20, 0), (0, 15), (5, 0)]


def test_customer_allocation_uses_only_trailing_year_of_orders(spark):
    plan = make_df(
        spark, PLAN_SCHEMA, [("P", "S", week(60), 200), ("P", "unsold", week(60), 9)]
    )
    in_window = [
        (week(52), "a", 5),
        (week(0) + timedelta(1), "b", 3),
        (week(9), None, 2),
        (week(9), "returned", -4),
    ]
    out_of_window = [
        (day, "a", 999)
        for day in (date.min, week(0), week(52) + timedelta(1), date.max)
    ]
    allocated = hierarchy.allocate_to_customers(
        plan, orders(spark, *in_window, *out_of_window), F.lit(week(52))
    )
    assert collect_tuples(allocated, "basis", "customer_id", "forecast_tons") == [
        ("customer", "a", 100),
        ("customer", "b", 60),
        ("no_recent_buyer", None, 9),
        ("unnamed_customer", None, 40),
    ]


def test_fills_gaps_within_calendar_bounds_and_audits_placeholder_dates(spark):
    orders_df = orders(
        spark,
        (date.min, "a", 1),
        (week(0), "a", 5),
        (week(3), "a", 7),
        (date.max, "a", 2),
    )
    dense = features.feature_table(orders_df, WEEKLY, dense_within=CalendarBounds())
    lagged = [row[1:] for row in collect_tuples(dense, "period", "tons", "tons_lag_1")]
    assert lagged == [(1, None), (5, 1), (0, 5), (0, 0), (7, 0), (2, 7)]
    audit = audits.audit_order_lines(
        orders_df, table(spark, "master_sku", [{"sku_id": "S"}]), CalendarBounds()
    )
    assert collect_tuples(audit, "outcome", "n_lines", "tons") == [
        ("outside_calendar", 2, 3),
        ("sound", 2, 12),
    ]


def test_value_added_uses_only_periods_shared_by_consensus_and_baseline(spark):
    rows = [
        make_version_row("base", forecast_tons=130),
        make_version_row("base", period=week(1), forecast_tons=0),
    ]
    rows += [
        make_version_row(
            "agreed", "consensus", forecast_tons=90, parent_version_id="base"
        )
    ]
    value_added = accuracy.compute_value_added(
        table(spark, "forecast_versions", rows),
        make_weekly_demand(spark, {"S": [100, 100]}),
    )
    (result,) = collect_tuples(
        value_added,
        "n_pairs",
        "baseline_wape_pct",
        "consensus_wape_pct",
        "value_added_pct",
    )
    assert result == pytest.approx((1, 30, 10, 20))


def test_revisions_report_absolute_change_as_churn_and_net_change_as_drift(spark):
    rows = [
        make_version_row("old", period=week(n), created_at=NOON - timedelta(7))
        for n in (0, 1)
    ]
    rows += [
        make_version_row("new", period=week(n), forecast_tons=tons)
        for n, tons in enumerate([130, 90, 500])
    ]
    (result,) = collect_tuples(
        versions.compute_revisions(table(spark, "forecast_versions", rows))
    )
    assert result == ("new", "sarima", 2, pytest.approx(20), pytest.approx(10))


def test_lead_time_is_measured_from_snapshot_week(spark):
    snapshot_date = week(0) + timedelta(days=4)
    rows = [
        make_version_row(
            period=week(n), forecast_tons=tons, snapshot_month=snapshot_date
        )
        for n, tons in [(1, 110), (2, 150)]
    ]
    demand = make_weekly_demand(spark, {"S": [0, 100, 200]})
    by_lead = accuracy.compute_accuracy_by_lead(
        table(spark, "forecast_versions", rows), demand, WEEKLY
    )
    assert collect_tuples(by_lead, "lead", "wape_pct", "bias_pct") == [
        (1, 10, 10),
        (2, 25, -25),
    ]


def test_prediction_intervals_use_model_errors_for_short_history_and_clip_at_zero(
    spark,
):
    demand = make_weekly_demand(spark, {"steady": [100, 110, 120], "thin": [300]})
    previous = [
        make_version_row(sku_id=sku, period=week(n))
        for sku in ("steady", "thin")
        for n in range(3)
    ]
    baseline = [
        make_version_row(sku_id=sku, period=week(9), forecast_tons=50)
        for sku in ("new", "steady", "thin")
    ]
    baseline.append(make_version_row(sku_id="untried", model_type="var"))
    tables = (table(spark, "forecast_versions", rows) for rows in (baseline, previous))
    intervals = accuracy.compute_prediction_intervals(
        *tables, demand, coverage=1.0, min_pairs=3
    )
    assert collect_tuples(
        intervals, "sku_id", "n_pairs", "basis", "low_tons", "high_tons"
    ) == [
        ("new", 0, "model", 0, 150),
        ("steady", 3, "series", 40, 60),
        ("thin", 1, "model", 0, 150),
        ("untried", 0, None, None, None),
    ]
