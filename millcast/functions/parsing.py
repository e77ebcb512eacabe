"""Strict parsers for date and quantity strings. Malformed or ambiguous values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = (
    r"\A(?!0000)(\d{4}-\d{2}-\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DECIMAL_PATTERN = r"\A(-?\d+(?:\.\d+)?)\z"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(F.trim(text), pattern, 1), F.lit(""))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format, optionally followed by ``HH:mm:ss``."""
    return _extract_or_null(text, _DATE_PATTERN).try_cast("date")


def parse_quantity(text: Column) -> Column:
    """Parse a plain decimal number. Returns null for ``NaN`` and for values with commas, units or exponents."""
    return _extract_or_null(text, _DECIMAL_PATTERN).try_cast("double")
