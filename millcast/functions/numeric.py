"""Numeric column helpers that handle nulls, division by zero and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_DECIMALS = 9


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if either is null or ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error so that summation order cannot affect threshold comparisons."""
    return F.round(value, ROUNDING_DECIMALS)


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return F.when(F.abs(value) <= 10.0**-ROUNDING_DECIMALS, 0.0).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN (which Spark orders above every number) with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip the value to the range from ``lower`` to ``upper``."""
    return F.least(F.greatest(value, lower), upper)


def has_variation(value: Column) -> Column:
    """Return an aggregate that checks whether the values vary by more than the rounding error of a mean."""
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > 1e-14 * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )
