"""Predicates over multiple columns or values."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are no conditions."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return all_of(F.col(column).isNotNull() for column in columns)


def all_null(columns: Iterable[str]) -> Column:
    """Check that all columns are null."""
    return all_of(F.col(column).isNull() for column in columns)


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Check whether the column value is in ``values``. Unlike with ``isin``, a ``None`` entry matches null."""
    matches_value = column.isin([value for value in values if value is not None])
    return matches_value | column.isNull() if None in values else matches_value
