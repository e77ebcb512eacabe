import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from millcast.streaming import orders, tables_sql
from millcast.streaming.followers import AccuracyMonitor, WeeklyDemand
from millcast.streaming.orders import start_order_stream, process_batch, streamed_orders
from millcast.workspace import Workspace
from tests.comparison import assert_tables_equal, run_sql
from tests.odd_tables import LAST_WEEK, odd_tables
from tests.rows import (
    get_file_mtimes,
    table,
    collect_tuples,
    make_version_row,
    week,
    write_parquet,
    write_sources,
)


def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, lake, tmp_path
):
    cutoff_date = week(LAST_WEEK - 8)
    order_lines = [
        line
        for line in odd_tables()["demand_orders"]
        if (line.get("period_date") or cutoff_date) >= cutoff_date
    ]
    order_lines += order_lines[:30]
    random.Random(3).shuffle(order_lines)
    sources = write_sources(
        tmp_path / "sources", odd_tables() | {"demand_orders": order_lines}
    )
    input_dir = tmp_path / "inbox"
    demand = WeeklyDemand(lake)
    monitor = AccuracyMonitor(lake, Workspace(spark, sources).versions())

    def write_input_files(*parts: int) -> None:
        for part in parts:
            write_parquet(
                input_dir / f"{part}.parquet", "demand_orders", order_lines[part::4]
            )

    def simulate_crash(*_) -> None:
        raise RuntimeError("lost between bronze and its followers")

    write_input_files(0)
    start_order_stream(lake, str(input_dir), [demand, monitor]).awaitTermination()
    write_input_files(1)
    with pytest.raises(StreamingQueryException, match="lost between"):
        start_order_stream(lake, str(input_dir), [simulate_crash]).awaitTermination()
    write_input_files(2, 3)
    restarted_query = start_order_stream(
        lake, str(input_dir), [demand, monitor], files_per_batch=1
    )
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [
        1,
        2,
        3,
    ]
    assert streamed_orders(lake).filter("_ingested_at IS NULL").isEmpty()
    assert_tables_equal(
        streamed_orders(lake).drop("_ingested_at"),
        run_sql(tables_sql.DISTINCT_ORDERS, sources),
    )
    assert_tables_equal(demand.read(), run_sql(tables_sql.WEEKLY_ORDER_TOTALS, sources))
    assert_tables_equal(
        monitor.read(), run_sql(tables_sql.BASELINE_ERROR_PER_PLANT, sources)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1, 100])
def test_late_row_updates_only_its_week_partition(
    spark, lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(orders, "_BROADCAST_ROWS", broadcast_rows)
    demand = WeeklyDemand(lake)

    def ingest_batch(*order_lines) -> None:
        rows = [
            {"period_date": day, "plant_id": "P", "sku_id": "S", "tons": tons}
            for day, tons in order_lines
        ]
        process_batch(table(spark, "demand_orders", rows), lake, [demand])

    ingest_batch((week(0), 1), (week(200), 5), (None, 7))
    other_week_mtimes = get_file_mtimes(
        f"{lake.root}/silver/streamed_demand/period={week(200)}"
    )
    ingest_batch((week(0), 1), (week(0), 2), (None, 7))

    assert streamed_orders(lake).count() == 4
    assert collect_tuples(demand.read(), "period", "tons", "n_orders") == [
        (week(0), 3, 2),
        (week(200), 5, 1),
    ]
    assert (
        other_week_mtimes
        and get_file_mtimes(f"{lake.root}/silver/streamed_demand/period={week(200)}")
        == other_week_mtimes
    )


def test_late_row_does_not_read_or_rewrite_other_buckets_in_its_week(spark, lake):
    skus = [f"S{i}" for i in range(40)]
    baseline_df = table(
        spark, "forecast_versions", [make_version_row(sku_id=sku) for sku in skus]
    )
    demand = WeeklyDemand(lake)
    monitor = AccuracyMonitor(lake, baseline_df)

    def ingest_batch(skus, tons: float, **options) -> None:
        rows = [
            make_version_row(period_date=week(0), sku_id=sku, tons=tons) for sku in skus
        ]
        process_batch(
            table(spark, "demand_orders", rows), lake, [demand, monitor], **options
        )

    ingest_batch(skus, 1, buckets=4)
    target_bucket = (
        lake.bronze("streamed_orders")
        .read()
        .filter("sku_id = 'S0'")
        .first()
        .series_bucket
    )

    def get_other_bucket_mtimes(tier: str) -> dict:
        mtimes = get_file_mtimes(f"{lake.root}/{tier}")
        return {
            path: mtimes[path]
            for path in mtimes
            if path.match(f"series_bucket=[!{target_bucket}]/*.parquet")
        }

    # Corrupt the other buckets' files so that reading any of them would fail the batch.
    for path in get_other_bucket_mtimes("bronze"):
        path.write_bytes(b"not Parquet")
    mtimes_before = get_other_bucket_mtimes("bronze") | get_other_bucket_mtimes(
        "silver"
    )
    ingest_batch(["S0"], 2)

    assert (
        len(mtimes_before) == 9
        and get_other_bucket_mtimes("bronze") | get_other_bucket_mtimes("silver")
        == mtimes_before
    )
    assert collect_tuples(demand.read(), "tons") == [(1,)] * 39 + [(3,)]
    assert collect_tuples(monitor.read(), "n_pairs", "actual_tons") == [(40, 42)]
    with pytest.raises(ValueError, match="has 4 buckets"):
        ingest_batch(["S0"], 3, buckets=8)


def test_sentinel_dates_are_processed_as_regular_weeks(spark, lake):
    demand = WeeklyDemand(lake)
    monitor = AccuracyMonitor(
        lake, table(spark, "forecast_versions", [make_version_row()])
    )
    days = (date.min, week(0), date.max)
    batch_df = table(
        spark,
        "demand_orders",
        [make_version_row(period_date=day, tons=2) for day in days],
    )
    for _ in range(2):
        process_batch(batch_df, lake, [demand, monitor])
    assert collect_tuples(streamed_orders(lake), "period_date") == [
        (day,) for day in days
    ]
    assert collect_tuples(demand.read(), "tons") == [(2,)] * 3
    assert collect_tuples(monitor.read(), "n_pairs") == [(1,)]
