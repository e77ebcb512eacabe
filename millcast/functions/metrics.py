"""Row-level forecast errors and aggregate error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.functions.numeric import has_variation

METRICS = ("mape", "bias", "rmse", "mae", "r2")


def error_columns(
    forecast: Column, actual: Column, signed_name: str
) -> dict[str, Column]:
    """Return the signed, absolute and relative error of each row. ``pct_error`` is a fraction."""
    error = forecast - actual
    return {
        signed_name: error,
        "abs_error": F.abs(error),
        "pct_error": F.try_divide(F.abs(error), actual),
    }


def error_metrics(forecast: Column, actual: Column) -> list[Column]:
    """Return the aggregates named in ``METRICS``, computed over rows where both values are non-null.

    ``mape`` skips actuals of 0, and ``r2`` is null where the actuals are all equal.
    """
    error = forecast - actual
    paired_actual = F.when(forecast.isNotNull(), actual)
    mse = F.avg(error * error)
    return [
        (F.avg(F.abs(F.try_divide(error, actual))) * 100).alias("mape"),
        F.avg(error).alias("bias"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            has_variation(paired_actual),
            1 - F.try_divide(mse, F.var_pop(paired_actual)),
        ).alias("r2"),
    ]


def safe_corr(left: Column, right: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant (the built-in raises in ANSI mode)."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), coefficient)
