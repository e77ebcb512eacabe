"""Tests for the version store, order store and model registry, including recovery from interrupted writes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException

from millcast.functions.periods import MONTHLY
from millcast.sources.lakehouse import Table
from millcast.sources.model_registry import ModelNotTrainedError, ModelRegistry
from millcast.sources.order_store import OrderStore
from millcast.sources.version_store import VersionStore
from tests.rows import (
    NOON,
    get_file_mtimes,
    make_df,
    read_via_manifest,
    table,
    collect_tuples,
    make_version_row,
    week,
)


class SimulatedCrash(Exception):
    pass


def simulate_crash(*_):
    raise SimulatedCrash


def make_raw_forecast(spark, *tons):
    return table(
        spark,
        "raw_forecasts",
        [make_version_row(forecast_tons=value) for value in tons],
    )


def get_recent_version_query_plans(spark, lake):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    return [plan for plan in plans if f"{lake.root}/gold/forecast_versions" in plan]


def test_load_history_aggregates_version_metadata_before_sorting(spark, lake):
    VersionStore(lake).load_history(
        table(spark, "forecast_versions", [make_version_row(), make_version_row()])
    )
    metadata_plan = get_recent_version_query_plans(spark, lake)[-1]
    plan_above_scan = metadata_plan.partition("Scan parquet")[0]
    assert plan_above_scan.rfind("HashAggregate") > plan_above_scan.rfind("Sort")


def test_load_history_writes_without_shuffle(spark, lake, monkeypatch):
    written_dfs = []
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda self, df, partition_by: written_dfs.append(df)
        or original_overwrite(self, df, partition_by),
    )
    VersionStore(lake).load_history(
        table(
            spark,
            "forecast_versions",
            [make_version_row(version_id) for version_id in "abab"],
        )
    )
    assert collect_tuples(VersionStore(lake).read(), "version_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]
    assert (
        "Exchange" not in written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_purge_retains_latest_dates_and_is_idempotent(spark, lake):
    ages_in_days = {"old": 2, "also old": 2, "recent": 1, "new": 0}
    rows = [
        make_version_row(name.replace(" ", "-"), created_at=NOON - timedelta(age))
        for name, age in ages_in_days.items()
    ]
    store = VersionStore(lake)
    store.load_history(table(spark, "forecast_versions", rows))

    assert len(store.purge(2)) == 2
    assert collect_tuples(VersionStore(lake).read(), "version_id") == [
        ("new",),
        ("recent",),
    ]
    assert [Path(directory).is_dir() for directory in store.retired_folders()] == [
        True,
        True,
    ]
    mtimes_before = get_file_mtimes(lake.root)
    assert VersionStore(lake).purge(2) == []
    assert get_file_mtimes(lake.root) == mtimes_before


def test_gold_table_keeps_previous_snapshot_until_overwrite_succeeds(
    spark, lake, caplog
):
    gold_table = lake.gold("budget_comparison")
    first_df = gold_table.publish(
        make_df(spark, "tons int, level string", [(1, "plant"), (2, "sku")]), ["level"]
    )
    second_df = make_df(spark, "tons int, level string", [(3, "plant"), (0, "plant")])
    with pytest.raises(ArithmeticException):
        gold_table.overwrite(
            second_df.selectExpr("int(3 / tons) AS tons", "level"), ["level"]
        )
    assert "keeps the rows that it had" in caplog.text
    assert collect_tuples(read_via_manifest(spark, gold_table.path)) == [
        (1, "plant"),
        (2, "sku"),
    ]

    gold_table.overwrite(second_df, ["level"])
    assert (
        collect_tuples(gold_table.read())
        == collect_tuples(read_via_manifest(spark, gold_table.path))
        == [(0, "plant"), (3, "plant")]
    )
    assert first_df.count() == 2
    assert gold_table.publish(second_df.limit(0), ["level"]).isEmpty()


def test_load_history_preserves_ids_that_are_unsafe_as_partition_values(spark, lake):
    version_ids = ["", "007", "1e3", "2024-01-01", "a/b=c%20", "null", "{x,y}*"]
    store = VersionStore(lake)
    store.load_history(
        table(
            spark,
            "forecast_versions",
            [make_version_row(value, value) for value in version_ids],
        )
    )
    assert collect_tuples(VersionStore(lake).read(), "version_id", "version_type") == [
        (value, value) for value in version_ids
    ]


def make_order_lines(spark, *lines):
    return table(
        spark,
        "demand_orders",
        [{"period_date": day, "tons": tons} for day, tons in lines],
    )


def test_interrupted_upsert_is_recovered_and_idempotent(spark, lake, monkeypatch):
    monday = week(0)
    tuesday = week(0) + timedelta(days=1)
    store = OrderStore(lake)
    store.load(
        make_order_lines(
            spark, (None, None), (monday, 1), (monday, 1), (tuesday, 2), (week(1), 3)
        )
    )
    updates_df = make_order_lines(
        spark, (tuesday, 20), (tuesday, 20), (week(2), 40), (None, 50)
    )
    expected = [
        (None, None),
        (monday, 1),
        (monday, 1),
        (tuesday, 20),
        (tuesday, 20),
        (week(1), 3),
        (week(2), 40),
    ]
    other_week_mtimes = get_file_mtimes(
        f"{lake.root}/orders/demand_orders/order_week={week(1)}"
    )
    original_replace_partitions = Table.replace_partitions

    def write_partially_then_crash(self, df, partition_by):
        original_replace_partitions(self, df.filter("tons = 20"), partition_by)
        simulate_crash()

    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(Table, "replace_partitions", write_partially_then_crash)
        store.upsert(updates_df)
    assert collect_tuples(OrderStore(lake).read(), "period_date", "tons") == expected

    store.upsert(updates_df)
    store.upsert(make_order_lines(spark))
    assert collect_tuples(store.read(), "period_date", "tons") == expected
    assert (
        other_week_mtimes
        and get_file_mtimes(f"{lake.root}/orders/demand_orders/order_week={week(1)}")
        == other_week_mtimes
    )


def test_registry_loads_latest_run_with_stored_models(spark, lake):
    registry = ModelRegistry(lake)
    for run_id, levels in [
        ("z-first", [1, 2]),
        ("a-second", [3]),
        ("a-second", [3]),
        ("found-nothing", []),
    ]:
        registry.store(
            "mean", run_id, make_df(spark, "level int", [(level,) for level in levels])
        )
    registry.artifact("mean", "never-finished", "models").overwrite(
        make_df(spark, "level int", [(9,)])
    )

    assert [run.run_id for run in registry.runs("mean")] == [
        "z-first",
        "a-second",
        "found-nothing",
    ]
    assert collect_tuples(registry.load(registry.latest("mean"))) == [(3,)]
    assert collect_tuples(registry.load(registry.runs("mean")[0])) == [(1,), (2,)]
    with pytest.raises(ModelNotTrainedError):
        registry.latest("mean_13")
    with pytest.raises(ModelNotTrainedError, match="monthly"):
        ModelRegistry(lake, MONTHLY).latest("mean")


@pytest.mark.parametrize("name", ["", "..", "../gold", "a/b", "/etc"])
def test_rejects_path_traversal_in_table_name(lake, name):
    with pytest.raises(ValueError, match="must consist of"):
        lake.landing(name)
