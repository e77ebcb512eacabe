"""Tests that per-task memory usage stays bounded regardless of table size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millcast.forecasting import tuning
from millcast.forecasting.models.sarima import SeasonalArima
from millcast.settings import TuningConfig
from millcast.workspace import Workspace
from tests.rows import make_weekly_demand, write_parquet


def test_tuning_limits_arrow_batch_size_for_session(spark):
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values))

    session = spark.newSession()
    tuning.score_candidates(
        SeasonalArima(), make_weekly_demand(session, {}), TuningConfig(candidates=1)
    )
    history = F.array_repeat(F.col("id").cast("double"), 1000)
    batch_sizes_df = session.range(3000, numPartitions=1).select(
        F.arrow_udf(get_batch_bytes, "long")(history).alias("size")
    )
    assert batch_sizes_df.agg(F.max("size")).first()[0] < 5 << 20


@pytest.mark.parametrize(
    ("chosen", "n_tasks"), [({}, 4), ({"spark.sql.files.maxPartitionBytes": "128m"}, 1)]
)
def test_orders_are_read_in_small_splits_unless_max_partition_bytes_is_set(
    spark, tmp_path, chosen, n_tasks
):
    session = spark.newSession()
    simulated_large_input_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    for key, value in (simulated_large_input_conf | chosen).items():
        session.conf.set(key, value)
    for part in range(8):
        write_parquet(
            tmp_path / "demand_orders.parquet" / f"{part}.parquet",
            "demand_orders",
            [{"tons": 1.0}],
        )
    assert (
        Workspace(session, tmp_path).source("demand_orders").rdd.getNumPartitions()
        == n_tasks
    )
