"""Read and write lakehouse tables, addressed by tier and name."""

import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millcast.columns import SERIES_KEY
from millcast.session import get_checkpoint_dir
from millcast.settings import GoldLayout
from millcast.sources import storage
from millcast.sources.folder import create_local_df
from millcast.sources.schemas import SCHEMAS, conform_to_schema, get_schema

log = logging.getLogger(__name__)

# Spark's placeholder for null partition values, and the characters it escapes in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Gold tables that are written incrementally. All others are fully refreshed.
_INCREMENTAL_GOLD_TABLES = (
    "forecast_versions",
    "forecast_version_ledger",
    "accuracy_tracking",
)


def validate_name(name: str) -> str:
    """Validate that the name is a single safe path segment, to prevent path traversal, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name


def build_partition_path(**values: str | None) -> str:
    """Build the Hive-style partition path for the given column values, relative to the table root."""
    escape = partial(
        _PARTITION_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}"
    )
    return "/".join(
        f"{column}={escape(value or _NULL_PARTITION)}"
        for column, value in values.items()
    )


@dataclass(frozen=True)
class Table:
    """A directory of files in one ``format``. If ``declared`` names a schema, every write is conformed to it."""

    spark: SparkSession
    path: str
    declared: str | None = None
    grain: Sequence[str] = SERIES_KEY
    format: str = "parquet"

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. A known schema avoids a footer read and also works when the table has no data files."""
        if schema is None and self.declared is None:
            return self.spark.read.load(self.path, self.format)
        schema = schema or get_schema(self.declared, self.grain)
        return self.spark.read.load(self.path, self.format, schema).select(schema.names)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return (
            self.read(schema)
            if self.exists()
            else create_local_df(self.spark, [], schema)
        )

    def read_partitions(
        self, partitions: Iterable[str], schema: StructType
    ) -> DataFrame:
        """Read the given partitions, skipping missing ones, without listing files in any other partition."""
        existing_paths = [
            path
            for partition in partitions
            if storage.exists(self.spark, path := f"{self.path}/{partition}")
        ]
        if not existing_paths:
            return create_local_df(self.spark, [], schema)
        glob_patterns = [path.replace("}", r"\}") for path in existing_paths]
        return self.spark.read.load(
            glob_patterns, self.format, schema, basePath=self.path
        ).select(schema.names)

    def live_folders(self) -> list[str]:
        """Return the active directories listed in ``<path>.manifest``, which external readers can also use."""
        return storage.read_lines(self.spark, f"{self.path}.manifest")

    def set_live_folders(self, folders: Sequence[str]) -> None:
        """Atomically replace the manifest, skipping the write if it is unchanged."""
        if list(folders) != self.live_folders():
            storage.write_lines(self.spark, f"{self.path}.manifest", folders)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table."""
        writer = (
            self._conformed(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*partition_by).save(self.path, self.format)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and read it back, so that downstream steps don't recompute it."""
        self.overwrite(df, partition_by)
        return self.read(None if self.declared else df.schema)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = (
            self._conformed(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_by).save(self.path, self.format)

    def replace_partition(self, df: DataFrame, **values: str) -> None:
        """Overwrite the single partition that all rows belong to. Writing to its path avoids a sort on constant columns."""
        partition = Table(
            self.spark,
            f"{self.path}/{build_partition_path(**values)}",
            format=self.format,
        )
        partition.overwrite(self._conformed(df).drop(*values))

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._conformed(df).write.mode("append").partitionBy(*partition_by).save(
            self.path, self.format
        )

    def batch(self, **batch_key: str) -> "Table":
        """Return one batch partition of an incremental table. Overwriting it acts as an idempotent append."""
        partition_path = "/".join(
            f"{column}={validate_name(value)}" for column, value in batch_key.items()
        )
        return Table(self.spark, f"{self.path}/{partition_path}", self.declared)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return create_local_df(self.spark, [], get_schema(self.declared, self.grain))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.declared, self.grain) if self.declared else df


class DoubleBufferedTable(Table):
    """A table that uses double buffering to stay readable during an overwrite.

    Writes go to the inactive one of two copies, and the manifest switches to it only on success. A failed
    write therefore doesn't affect readers, and a query that started before a refresh can finish after it.
    """

    def exists(self) -> bool:
        return bool(self.live_folders())

    def read(self, schema: StructType | None = None) -> DataFrame:
        if not (live_folders := self.live_folders()):
            raise FileNotFoundError(f"{self.path} hasn't been published")
        return self._copy(live_folders[0]).read(schema)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        inactive_copy = "copy-b" if self.live_folders() == ["copy-a"] else "copy-a"
        try:
            self._copy(inactive_copy).overwrite(df, partition_by)
        except Exception:
            log.error("refreshing %s failed; it keeps the rows that it had", self.path)
            raise
        self.set_live_folders([inactive_copy])

    def _copy(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", self.declared, self.grain, self.format
        )


class TransactionalTable(Table):
    """A table whose format supports atomic overwrites. Such formats store their schema and reject a user-specified one."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        df = self.spark.read.load(self.path, self.format)
        return df if schema is None else df.select(schema.names)


@dataclass(frozen=True)
class Lakehouse:
    """Tables stored under ``<root>/<tier>/<name>``, from raw copies (landing) to final outputs (gold)."""

    spark: SparkSession
    root: str
    gold_layout: GoldLayout = GoldLayout()

    @classmethod
    def new(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse under the session's checkpoint directory."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/millcast/{uuid.uuid4().hex}")

    def table(self, tier: str, name: str, declared: str | None = None) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{validate_name(tier)}/{validate_name(name)}",
            declared,
        )

    def landing(self, name: str) -> Table:
        return self.table("landing", name)

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(
        self, name: str, grain: Sequence[str] = SERIES_KEY, declared: str | None = None
    ) -> Table:
        """Return a silver table. Each grain is stored separately, so runs at different grains don't overwrite each other."""
        folder = name if tuple(grain) == SERIES_KEY else f"{name}_by_{'-'.join(grain)}"
        return replace(
            self.table("silver", folder, name if name in SCHEMAS else declared),
            grain=grain,
        )

    def gold(self, name: str) -> Table:
        table = self.table("gold", name, name if name in SCHEMAS else None)
        if name in _INCREMENTAL_GOLD_TABLES:
            return table
        table_cls = (
            TransactionalTable
            if self.gold_layout.transactional
            else DoubleBufferedTable
        )
        return table_cls(
            self.spark, table.path, table.declared, format=self.gold_layout.format
        )
