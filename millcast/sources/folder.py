"""Read raw tables from the folder that source systems deliver to."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millcast.settings import SourceLayout
from millcast.sources import storage
from millcast.sources.schemas import build_read_schema


@dataclass(frozen=True)
class SourceFolder:
    """Read-only access to raw source tables, each stored as a file or a directory of files."""

    spark: SparkSession
    path: str
    layout: SourceLayout = SourceLayout()

    def path_of(self, table: str) -> str:
        table_path = self.layout.paths.get(table, f"{table}.{self.layout.format}")
        return (
            table_path
            if table_path.startswith("/") or ":/" in table_path
            else f"{self.path}/{table_path}"
        )

    def has(self, table: str) -> bool:
        return storage.exists(self.spark, self.path_of(table))

    def read(self, table: str) -> DataFrame:
        """Read a raw table, widening Parquet columns to their declared types and applying configured renames."""
        path = self.path_of(table)
        if not self.has(table):
            raise FileNotFoundError(f"source table {table!r} is missing: {path}")
        df = self.spark.read.load(path, self.layout.format)
        read_schema = build_read_schema(table, df.schema)
        if self.layout.format == "parquet" and read_schema != df.schema:
            df = self.spark.read.schema(read_schema).parquet(path)
        column_mapping = self.layout.columns.get(table)
        return df.withColumnsRenamed(dict(column_mapping)) if column_mapping else df


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which Spark can read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
