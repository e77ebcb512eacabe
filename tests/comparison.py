"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with a view for each Parquet table in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, to minimize the effect of floating-point error on row order."""
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    sort_keys = [
        *non_float_columns,
        *(pc.round(pc.multiply(column, 1009.7)) for column in float_columns),
    ]
    key_names = [f"key_{position}" for position in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
        )
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"
