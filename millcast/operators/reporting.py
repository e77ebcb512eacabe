"""Reporting fact tables that compare forecasts with actual demand."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.columns import FORECAST_KEY, SERIES_KEY, SERIES_PERIOD_KEY
from millcast.functions.metrics import error_columns
from millcast.functions.numeric import safe_percent, snap_to_zero
from millcast.operators.accuracy import filter_due_forecasts, with_actuals
from millcast.operators.joins import lookup_periods, collect_period_maps
from millcast.operators.layers import stack_layers
from millcast.sources.schemas import conform_to_schema

RESTATEMENT_TOLERANCE = 1e-6


def join_actuals_and_forecasts(
    versions: DataFrame,
    demand: DataFrame,
    run_date: date,
    known_through: Column | None = None,
) -> DataFrame:
    """Return every forecast row with its actual and errors, plus the actuals that have no forecast.

    This is a full outer join written as the union of a left join and an anti-join, because only a one-sided
    join supports broadcasting and skew splitting. The anti-join is a set difference of periods, with one row
    per series. Both branches share one scan of the orders, and neither joins forecasts after ``known_through``,
    the last period with any demand.
    """
    forecasts = versions.select(
        *FORECAST_KEY, "version_type", "version_id", "forecast_tons"
    )
    forecast_periods = (
        filter_due_forecasts(versions, known_through)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set("period").alias("foreseen"))
    )
    unmatched_periods = F.array_except(
        F.map_keys("tons"), F.coalesce("foreseen", F.array())
    )
    unmatched_actuals = (
        collect_period_maps(demand, ["tons"])
        .join(forecast_periods, list(SERIES_KEY), "left")
        .withColumn("period", F.explode(unmatched_periods))
        .select(
            *SERIES_PERIOD_KEY,
            F.try_element_at("tons", F.col("period")).alias("actual_tons")
        )
    )
    forecast = F.col("forecast_tons")
    actual = F.col("actual_tons")
    report = (
        with_actuals(forecasts, demand, "left", known_through)
        .unionByName(unmatched_actuals, allowMissingColumns=True)
        .withColumns(error_columns(forecast, actual, "variance"))
        .withColumns(
            {
                "is_future": forecast.isNotNull() & actual.isNull(),
                "snapshot_date": F.lit(run_date),
            }
        )
    )
    return conform_to_schema(report, "reporting_actuals_vs_forecast")


def build_waterfall(
    baseline: DataFrame, sales: DataFrame, market: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return each baseline row with its sales delta, market factor, consensus and actual."""
    return with_actuals(stack_layers(baseline, sales, market), demand)


def union_backtests(predictions: Sequence[DataFrame]) -> DataFrame:
    """Union the holdout predictions of several models and add error columns."""
    combined = reduce(
        DataFrame.unionByName,
        (conform_to_schema(df, "predictions") for df in predictions),
    )
    return combined.withColumns(
        error_columns(F.col("predicted"), F.col("actual"), "error")
    )


def compute_delivery_impact(
    versions: DataFrame, demand_before: DataFrame, demand_after: DataFrame
) -> DataFrame:
    """Compare actuals before and after a delivery per version and model.

    Reports the forecasts lacking an actual before and after, the rows with a restated actual, and the updated WAPE.
    """
    forecast = F.col("forecast_tons")
    actual_before = F.col("before")
    actual_after = F.col("after")
    demand = (
        demand_before.withColumnRenamed("tons", "before")
        .unionByName(
            demand_after.withColumnRenamed("tons", "after"), allowMissingColumns=True
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_PERIOD_KEY)
        .agg(F.sum(actual_before).alias("before"), F.sum(actual_after).alias("after"))
    )
    return (
        lookup_periods(versions, demand, ["before", "after"])
        .groupBy("version_id", "version_type", "model_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(forecast.isNotNull() & actual_before.isNull()).alias(
                "n_future_before"
            ),
            F.count_if(forecast.isNotNull() & actual_after.isNull()).alias(
                "n_future_after"
            ),
            F.count_if(
                F.abs(actual_after - actual_before) > RESTATEMENT_TOLERANCE
            ).alias("n_restated"),
            safe_percent(
                F.sum(F.abs(forecast - actual_after)),
                F.sum(F.when(forecast.isNotNull(), actual_after)),
            ).alias("wape_pct"),
        )
    )


def compute_control_totals(fact_df: DataFrame, forecast_column: str) -> DataFrame:
    """Compute row counts, actual counts and tons per plant and period, to reconcile two snapshots of a fact table."""
    return fact_df.groupBy("plant_id", "period").agg(
        F.count("*").alias("n_rows"),
        F.count("actual_tons").alias("n_actuals"),
        snap_to_zero(F.sum(forecast_column)).alias("forecast_tons"),
        snap_to_zero(F.sum("actual_tons")).alias("actual_tons"),
    )
