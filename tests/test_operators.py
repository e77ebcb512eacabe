"""Example-based and invariant tests for the planning operators."""

import random
from itertools import accumulate

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from millcast.functions.periods import WEEKLY
from millcast.operators import accuracy, classification, inventory, scenarios
from millcast.operators.joins import join_lookup
from millcast.operators.ordering import with_row_number, with_running_total
from millcast.settings import ClassThresholds, CoverageConfig
from tests.rows import (
    FIRST_MONDAY,
    make_df,
    table,
    collect_tuples,
    make_version_row,
    week,
    make_weekly_demand,
)

PLAN_SCHEMA = "plant_id string, sku_id string, period date, forecast_tons double"
ATTRIBUTES_SCHEMA = "sku_id string, market_id string, sku_group string"
KEY = {"plant_id": "P", "sku_id": "S", "period": FIRST_MONDAY}


@pytest.fixture
def several_slices(spark):
    """Disable AQE partition coalescing so that small tables span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_join_lookup_preserves_rows_and_does_not_match_null_keys(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    lookup_df = make_df(
        spark, "key string, name string", [("a", "found"), (None, "null")]
    )
    assert collect_tuples(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", "found"),
        ("a", "found"),
    ]


def test_row_numbers_and_running_totals_span_partitions(spark, several_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice("xy"), rng.choice([0.0, 0.0, rng.randint(-9, 50)]), i)
        for i in range(500)
    ]
    df = make_df(spark, "part string, value double, id int", rows)
    order_by = [F.desc("value"), "id"]
    ranked = sorted(rows, key=lambda row: (-row[1], row[2]))

    numbered = with_row_number(df, order_by, "position", within=["part"])
    ids_by_part = {part: [row[2] for row in ranked if row[0] == part] for part in "xy"}
    expected = [
        (part, position, i)
        for part in "xy"
        for position, i in enumerate(ids_by_part[part], 1)
    ]
    assert collect_tuples(numbered, "part", "position", "id") == expected

    cumsums = list(accumulate(row[1] for row in ranked))
    totals = collect_tuples(
        with_running_total(df, order_by, "value"), "id", "running_total", "grand_total"
    )
    assert totals == sorted(
        (row[2], cumsum, cumsums[-1])
        for row, cumsum in zip(ranked, cumsums, strict=True)
    )


def test_class_thresholds_are_inclusive(spark):
    demand = make_weekly_demand(
        spark, {"big": [40, 40], "middle": [0, 5, 10], "single": [5]}
    )
    classes = classification.classify_skus(demand, ClassThresholds())
    assert collect_tuples(
        classes, "sku_id", "cumulative_pct", "cv", "combined_class", "rrs_class"
    ) == [
        ("big", 0.8, 0, "AX", "runner"),
        ("middle", 0.95, 1, "BY", "repeater"),
        ("single", 1, 999, "CZ", "stranger"),
    ]


@pytest.mark.parametrize(
    "shape", ["long tail", "one crowded band", "nearly cancelling"]
)
def test_approximate_abc_shares_are_within_tolerance(spark, several_slices, shape):
    rng = random.Random(2)
    volumes = {
        "long tail": [round(rng.lognormvariate(3, 1.5)) - 2 for _ in range(3000)],
        "one crowded band": [1000 + rng.random() for _ in range(1000)] + [5000] * 200,
        "nearly cancelling": [
            sign * (100 + i / 64) for i in range(300) for sign in (1, -1)
        ]
        + [3],
    }[shape]
    demand = make_weekly_demand(
        spark, {str(i): [volume] for i, volume in enumerate(volumes)}
    )
    shares_by_volume = {}
    ranked = sorted(volumes, reverse=True)
    for volume, cumsum in zip(ranked, accumulate(ranked), strict=True):
        shares_by_volume.setdefault(volume, []).append(cumsum / sum(volumes))

    rows = (
        classification.approximate_abc(demand, ClassThresholds())
        .orderBy(F.desc("total_volume"))
        .collect()
    )
    assert len(rows) == len(volumes)
    for row in rows:
        shares = shares_by_volume[row.total_volume]
        assert min(shares) - 0.004 <= row.cumulative_pct <= max(shares) + 0.004
    abc_classes = [row.abc_class for row in rows if row.total_volume > 0]
    assert abc_classes == sorted(abc_classes)


def test_inventory_coverage_edge_cases(spark):
    on_hand = {"a": 0, "b": 5, "c": 10, "d": 90}
    stock = [
        {"plant_id": "P", "sku_id": sku, "on_hand_tons": tons}
        for sku, tons in on_hand.items()
    ]
    stock = table(spark, "inventory_finished_goods", stock)
    plan = make_df(
        spark,
        PLAN_SCHEMA,
        [("P", sku, week(n), 10.0) for sku in "cde" for n in range(6)],
    )

    aligned = inventory.align_inventory(plan, stock, WEEKLY, CoverageConfig())
    assert collect_tuples(
        aligned,
        "sku_id",
        "coverage_months",
        "risk_flag",
        "excess_tons",
        "shortfall_tons",
    ) == [
        ("a", 0, "stock_out_risk", 0, 0),
        ("b", 99, "overbuild", 5, 0),
        ("c", 1, "healthy", 0, 20),
        ("d", 9, "overbuild", 60, 0),
        ("e", 0, "stock_out_risk", 0, 30),
    ]
    inclusive = inventory.align_inventory(
        plan, stock, WEEKLY, CoverageConfig(include_end=True)
    )
    assert max(collect_tuples(inclusive, "demand_3m")) == (40,)


def test_scenario_filters_use_or_within_column_and_and_across_columns(spark):
    rows = [
        make_version_row(plant_id=plant, sku_id=sku) for plant in "PQ" for sku in "ST"
    ]
    rules = make_df(
        spark,
        "scenario_name string, filter_type string, filter_value string, include boolean, "
        "volume_multiplier double",
        [
            ("either plant, one SKU", "plant_id", "P", True, None),
            ("either plant, one SKU", "plant_id", "Q", True, None),
            ("either plant, one SKU", "sku_id", "S", True, None),
            ("only excludes", "plant_id", "Q", None, 1.5),
            ("contradiction", "plant_id", "P", True, None),
            ("contradiction", "plant_id", "P", False, None),
        ],
    )
    forecast = table(spark, "forecast_versions", rows)
    result = scenarios.apply_scenarios(
        forecast, rules, make_df(spark, ATTRIBUTES_SCHEMA, [])
    )
    assert collect_tuples(
        result, "scenario_name", "plant_id", "sku_id", "forecast_tons"
    ) == [
        ("either plant, one SKU", "P", "S", 100),
        ("either plant, one SKU", "Q", "S", 100),
        ("only excludes", "P", "S", 150),
        ("only excludes", "P", "T", 150),
    ]


def test_blend_gives_higher_weight_to_models_with_lower_mape(spark):
    mape_by_model = {"a": 0.0, "b": 10.0, "c": 10.0, "d": 400.0, "e": None}
    rows = [
        make_version_row(sku_id=sku, model_type=model)
        for sku in ("S", "new")
        for model in mape_by_model
    ]
    accuracy_rows = [
        KEY | {"model_type": model, "mape": mape}
        for model, mape in mape_by_model.items()
    ]
    blended = accuracy.blend_models(
        table(spark, "forecast_versions", rows),
        table(spark, "accuracy_tracking", accuracy_rows),
    )
    a, b, c, d, e, *new_sku_weights = (
        row[2] for row in collect_tuples(blended, "sku_id", "model_type", "weight")
    )
    assert a > b == c > d > e >= 0
    assert a + b + c + d + e == pytest.approx(1)
    assert new_sku_weights == [0.2] * 5
