"""Tests that forecast rows are shuffled as little as possible and each series stays co-located."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.jobs import gold, loading, modelling
from millcast.operators import accuracy
from millcast.operators.joins import lookup_periods
from millcast.settings import BoostingConfig, Settings
from millcast.workspace import Workspace
from tests.comparison import assert_tables_equal
from tests.rows import (
    table,
    collect_tuples,
    make_version_row,
    week,
    make_weekly_demand,
    write_sources,
)


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def count_nonempty_partitions(df: DataFrame) -> int:
    return len(
        {row.task for row in df.withColumn("task", F.spark_partition_id()).collect()}
    )


def test_all_raw_forecasts_of_a_series_are_written_to_one_file(spread, tmp_path):
    settings = Settings(
        models=("trailing_mean", "boosted_trees"),
        boosting=BoostingConfig(trees=1, max_depth=1),
        horizon=7,
    )
    ws = Workspace(spread, tmp_path, settings=settings)
    demand = make_weekly_demand(spread, dict.fromkeys("ABCDEF", range(110)))
    for model_type in settings.models:
        modelling.train_model(ws, model_type, demand, backtest=False)
    file_counts_df = (
        modelling.score_models(ws, demand)
        .withColumn("file", F.input_file_name())
        .groupBy("sku_id", "file")
        .count()
    )
    assert collect_tuples(file_counts_df, "sku_id", "count") == [
        (sku, 14) for sku in "ABCDEF"
    ]
    assert file_counts_df.select("file").distinct().count() > 1


@pytest.mark.parametrize("job", [gold.reporting_view, gold.tracked_accuracy])
@pytest.mark.parametrize(("weeks_ordered", "n_due"), [((-1, 1, 3), 8), ((), 0)])
def test_forecasts_beyond_stored_actuals_are_filtered_before_join(
    spread, tmp_path, monkeypatch, job, weeks_ordered, n_due
):
    orders = [
        {"plant_id": "P", "sku_id": "S", "period_date": week(offset), "tons": 90.0}
        for offset in weeks_ordered
    ]
    versions = [
        make_version_row(period=period) for period in (None, *map(week, range(20)))
    ]
    ws = Workspace(
        spread,
        write_sources(
            tmp_path, {"demand_orders": orders, "forecast_versions": 2 * versions}
        ),
    )
    expected = job(ws).toArrow()

    join_inputs = []
    monkeypatch.setattr(
        accuracy,
        "lookup_periods",
        lambda *args: join_inputs.append(args[0]) or lookup_periods(*args),
    )
    loading.build_actuals(ws)
    assert_tables_equal(job(ws), expected)
    assert [df.count() for df in join_inputs] == [n_due]
