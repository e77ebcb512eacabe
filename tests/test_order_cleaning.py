"""Tests that order lines are deduplicated in the partitions that aggregate them, not in the scan stage."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.functions.periods import DAILY
from millcast.jobs import loading
from millcast.operators.features import feature_table
from millcast.queries import accuracy, plan
from millcast.settings import Settings
from millcast.workspace import Workspace
from tests.rows import collect_tuples, make_version_row, week, write_sources
from tests.test_physical_plans import get_executed_plan

ORDER_LINES = [
    {
        "plant_id": "P",
        "sku_id": "S",
        "period_date": week(0) + timedelta(day),
        "customer_id": customer,
        "tons": 1.0,
    }
    for day in range(140)
    for customer in "ABC"
]


@pytest.fixture(scope="module")
def session(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    no_coalesce_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return no_coalesce_session


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    tables = {
        "demand_orders": [*ORDER_LINES, {}, *ORDER_LINES],
        "forecast_versions": [make_version_row()],
    }
    return write_sources(tmp_path_factory.mktemp("repeated"), tables)


def test_bronze_colocates_each_week_and_distributes_series_across_files(
    session, sources
):
    ws = Workspace(session, sources)
    assert collect_tuples(loading.build_bronze(ws, ["demand_orders"])) == [
        ("demand_orders", 841, 421, 420)
    ]
    week_files = set(
        collect_tuples(
            ws.table("demand_orders").select(
                F.weekofyear("period_date"), F.input_file_name()
            )
        )
    )
    assert len(week_files) == 20
    assert len({file for _, file in week_files}) > 1


def get_scan_stage_plan(df: DataFrame) -> str:
    """Return the physical plan operators between the orders scan and the shuffle that follows it."""
    plan_prefix, scan, _ = get_executed_plan(df).partition("demand_orders.parquet")
    assert scan
    ancestors = {}
    for line in plan_prefix.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: text for level, text in ancestors.items() if level < depth
        } | {depth: line}
    return "".join(ancestors.values()).rpartition("Exchange ")[2]


def test_accuracy_by_lead_has_no_aggregate_in_order_scan_stage(session, given_sources):
    assert "Aggregate" not in get_scan_stage_plan(
        accuracy.accuracy_by_lead(session, given_sources)
    )


def test_customer_allocation_has_no_aggregate_in_order_scan_stage(
    session, given_sources
):
    assert "Aggregate" not in get_scan_stage_plan(
        plan.customer_allocation(session, given_sources)
    )


def test_daily_aggregation_reuses_deduplication_shuffle(session, sources):
    orders = Workspace(session, sources, settings=Settings(frequency=DAILY)).table(
        "demand_orders"
    )
    features = feature_table(orders, DAILY)
    assert collect_tuples(features, "tons") == [(3.0,)] * 140
    assert get_executed_plan(features).count("Exchange ") == 2


def test_ensemble_forecast_has_no_aggregate_in_order_scan_stage(session, given_sources):
    assert "Aggregate" not in get_scan_stage_plan(
        accuracy.ensemble_forecast(session, given_sources)
    )


def test_cleaning_parallelism_scales_with_input_size_regardless_of_session_config(
    spark, tmp_path
):
    coarse_session = spark.newSession()
    coarse_session.conf.set("spark.sql.shuffle.partitions", "2")
    coarse_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    order_cols = {
        "plant_id": F.lit("P"),
        "sku_group": F.lit("G"),
        "market_id": F.lit("M"),
        "sku_id": (F.col("id") % 5000).cast("string"),
        "period_date": F.lit(week(0)),
        "customer_id": F.sha2(F.col("id").cast("string"), 512),
        "tons": F.lit(1.0),
    }

    def get_max_partition_size(n_rows: int) -> int:
        source_dir = tmp_path / str(n_rows)
        coarse_session.range(n_rows).withColumns(order_cols).drop("id").write.parquet(
            str(source_dir / "demand_orders.parquet")
        )
        partitions = (
            Workspace(coarse_session, source_dir)
            .table("demand_orders")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert sum(partition["count"] for partition in partitions) == n_rows
        return max(partition["count"] for partition in partitions)

    assert get_max_partition_size(450_000) < 1.5 * get_max_partition_size(150_000)
