"""Test helpers for building small input tables and collecting results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millcast.sources.folder import create_local_df
from millcast.sources.schemas import get_schema

FIRST_MONDAY = date(2021, 1, 4)
NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)


def week(week_index: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week_index)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using the ``ddl`` string as its schema."""
    schema = StructType.fromDDL(ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return create_local_df(spark, rows, get_schema(table_name))


def make_version_row(
    version_id: str = "v1", version_type: str = "system", **overrides
) -> dict:
    """Build a forecast version row, using defaults for columns not in ``overrides``."""
    tons = overrides.get("forecast_tons", 100.0)
    created_at = overrides.get("created_at", NOON)
    return {
        "plant_id": "P",
        "sku_id": "S",
        "period": FIRST_MONDAY,
        "forecast_tons": tons,
        "model_type": "sarima",
        "version_type": version_type,
        "version_id": version_id,
        "snapshot_month": created_at.date(),
        "created_by": "system",
        "created_at": created_at,
        "parent_version_id": "",
        "override_delta_tons": 0.0,
        "market_scale_factor": 1.0,
        "final_forecast_tons": tons,
    } | overrides


def make_weekly_demand(
    spark: SparkSession, tons_by_sku: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Create a demand DataFrame with consecutive weekly tons for each SKU at a single plant."""
    rows = (
        ("P", sku, week(i), float(tons))
        for sku, values in tons_by_sku.items()
        for i, tons in enumerate(values)
    )
    return make_df(
        spark, "plant_id string, sku_id string, period date, tons double", rows
    )


def write_parquet(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(get_schema(table_name))), path
    )


def write_sources(directory: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for table_name, rows in tables.items():
        write_parquet(directory / f"{table_name}.parquet", table_name, rows)
    return str(directory)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_via_manifest(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the directories listed in a table's manifest, as an external reader without this library would."""
    active_dirs = Path(f"{table_path}.manifest").read_text().splitlines()
    return spark.read.option("basePath", table_path).parquet(
        *(f"{table_path}/{name}" for name in active_dirs)
    )
