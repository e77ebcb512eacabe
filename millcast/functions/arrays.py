"""Statistics and slices of array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's elements, or null for an empty array."""
    return F.try_divide(array_sum(values), F.size(values))


def array_stddev(values: Column, mean: Column | None = None) -> Column:
    """Return the sample standard deviation of an array, or null for fewer than two elements.

    Passing a precomputed ``mean`` column saves one pass over the array.
    """

    def sum_squared_deviations(centre: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - centre) ** 2)

    sum_sq = (
        bind_once(array_mean(values), sum_squared_deviations)
        if mean is None
        else sum_squared_deviations(mean)
    )
    return F.when(F.size(values) > 1, F.sqrt(sum_sq / (F.size(values) - 1)))


def tail_slice(values: Column, count: Column | int) -> Column:
    """Return the ``tail`` of an array that is cheap to evaluate twice. Uses no lambda, so it supports codegen."""
    return F.slice(values, F.greatest(F.size(values) - count, F.lit(0)) + 1, count)


def tail(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return bind_once(values, lambda arr: tail_slice(arr, count))
