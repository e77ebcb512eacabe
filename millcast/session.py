"""Spark session setup and helpers for checkpointing, partitioning and concurrent actions."""

import math
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run executes hundreds of short queries with common stages; these settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark sizes partitions by compressed bytes. Orders and forecasts expand 10 to 40 times in a hash table or a sort,
# so the default partition sizes would spill.
PARTITION_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# This much file input expands to a hash table of 100 to 200 MB.
_FILE_BYTES_PER_TASK = 4 << 20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. Sizing (memory, shuffle partitions) is left to the cluster."""
    builder = SparkSession.builder.appName("millcast").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default whose config key is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages with small inputs, which AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file-backed DataFrame by ``keys``, scaling the partition count with its estimated size.

    This keeps the data per task independent of the table size and the session's shuffle partition setting.
    DataFrames that are not file-backed or that fit in one task are left for AQE to size.
    """
    size_bytes = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        if df.inputFiles()
        else 0
    )
    num_partitions = math.ceil(size_bytes / _FILE_BYTES_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising any failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
