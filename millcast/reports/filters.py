"""User-selected report filters."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.functions.predicates import all_of, isin_null_safe

type Filters = Mapping[str, Any] | None


@dataclass(frozen=True)
class Between:
    """An inclusive range; a bound of ``None`` leaves that end unbounded."""

    first: Any = None
    last: Any = None


def restrict(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match all filters. Each filter maps a column to a value, a list of values or a range.

    Matching is null-safe: ``None`` selects the rows where the column is null.
    """
    if not filters:
        return df
    return df.filter(
        all_of(
            _build_predicate(F.col(column), value) for column, value in filters.items()
        )
    )


def _build_predicate(column: Column, value: Any) -> Column:
    if isinstance(value, Between):
        lower = [] if value.first is None else [column >= value.first]
        upper = [] if value.last is None else [column <= value.last]
        return all_of(lower + upper)
    return isin_null_safe(
        column, value if isinstance(value, list | tuple | set | frozenset) else [value]
    )
