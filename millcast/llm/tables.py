"""Helpers for reading a corpus, persisting intermediate tables, and passing input columns through an operator."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.session import materialize, get_checkpoint_dir


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame as Parquet to the checkpoint directory and read it back.

    Iterative jobs use this instead of a checkpoint, which would carry its size estimate into the next iteration,
    where every join multiplies it. A Parquet table reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files without waiting for garbage collection."""
    materialized_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def pack_as_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``extra_columns`` to avoid name collisions. Unpack with ``row.*``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))
