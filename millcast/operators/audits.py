"""Data quality audits for input rows that would otherwise be silently excluded from the plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY, SERIES_PERIOD_KEY
from millcast.functions.numeric import finite_or_null, total
from millcast.functions.periods import Frequency
from millcast.functions.predicates import all_not_null
from millcast.operators.joins import join_lookup
from millcast.settings import CalendarBounds


def _flag_matches(df: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows that have a match in ``keys_df``, joining on all its columns."""
    return join_lookup(
        df, keys_df.distinct().withColumn(flag_column, F.lit(True)), keys_df.columns
    ).fillna({flag_column: False})


def audit_order_lines(
    orders: DataFrame, master_sku: DataFrame, calendar: CalendarBounds
) -> DataFrame:
    """Count cleaned order lines and sum their tons, per plant and first failed validation check.

    Lines without a date, plant or SKU are excluded from demand. All others are included: dates outside the
    calendar keep their own period, missing tons count as 0, and unlisted SKUs get the product group 'Unknown'.
    """
    tons = finite_or_null(F.col("tons"))
    failure_reason = (
        F.when(F.isnull("period_date"), "no_date")
        .when(~all_not_null(SERIES_KEY), "no_plant_or_sku")
        .when(
            ~F.col("period_date").between(calendar.first_day, calendar.last_day),
            "outside_calendar",
        )
        .when(tons.isNull(), "no_tons")
    )
    sku_totals = orders.groupBy(*SERIES_KEY, failure_reason.alias("fault")).agg(
        F.count("*").alias("n"), total(tons).alias("tons")
    )
    outcome = F.coalesce(
        "fault", F.when(F.col("listed"), "sound").otherwise("unlisted_sku")
    )
    return (
        _flag_matches(sku_totals, master_sku.select("sku_id"), "listed")
        .groupBy("plant_id", outcome.alias("outcome"))
        .agg(F.sum("n").alias("n_lines"), F.sum("tons").alias("tons"))
    )


def audit_overrides(
    overrides: DataFrame, baseline: DataFrame, frequency: Frequency
) -> DataFrame:
    """Report whether the overrides for each series and period match a baseline row, and the reason if not."""
    override_totals = overrides.groupBy(*SERIES_PERIOD_KEY).agg(
        F.count("*").alias("n_overrides"),
        total("override_delta_tons").alias("delta_tons"),
    )
    override_totals = _flag_matches(
        override_totals, baseline.select(*SERIES_PERIOD_KEY), "has_row"
    )
    outcome = (
        F.when(F.col("has_row"), "applied")
        .when(~all_not_null(SERIES_PERIOD_KEY), "incomplete_key")
        .when(~F.col("has_series"), "series_not_forecast")
        .when(
            frequency.period_of(F.col("period")) != F.col("period"),
            "not_a_period_start",
        )
        .otherwise("period_not_forecast")
    )
    flagged = _flag_matches(override_totals, baseline.select(*SERIES_KEY), "has_series")
    return flagged.select(
        *SERIES_PERIOD_KEY, "n_overrides", "delta_tons", outcome.alias("outcome")
    )
