"""Finished-goods inventory coverage and net requirements against the plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY, SERIES_PERIOD_KEY
from millcast.functions.numeric import round_float_noise, null_to_zero, total
from millcast.functions.periods import Frequency
from millcast.functions.predicates import all_not_null
from millcast.settings import CoverageConfig

# Sentinel coverage value for series that have stock but no demand.
INFINITE_COVERAGE = 99.0


def filter_first_periods(
    forecast: DataFrame, frequency: Frequency, n_periods: int
) -> DataFrame:
    """Return the rows in the first ``n_periods`` periods, counted from the earliest period across all series."""
    cutoff = forecast.select(frequency.shift(F.min("period"), n_periods)).scalar()
    return forecast.filter(F.col("period") < cutoff)


def align_inventory(
    plan: DataFrame, stock: DataFrame, frequency: Frequency, config: CoverageConfig
) -> DataFrame:
    """Compute coverage, risk, excess and shortfall for every series with stock or near-term demand.

    Despite their names, ``demand_3m`` and ``coverage_months`` are based on plan periods, which need not be months.
    """
    near_term_plan = filter_first_periods(
        plan, frequency, config.periods + config.include_end
    )
    stock_and_demand = (
        stock.filter(all_not_null(SERIES_KEY))
        .select(*SERIES_KEY, "on_hand_tons")
        .unionByName(
            near_term_plan.select(*SERIES_KEY, "forecast_tons"),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            total("on_hand_tons").alias("current_inventory"),
            total("forecast_tons").alias("demand_3m"),
        )
    )
    inventory = F.col("current_inventory")
    demand = F.col("demand_3m")
    coverage = (
        F.when(demand > 0, config.periods * inventory / demand)
        .when(inventory > 0, INFINITE_COVERAGE)
        .otherwise(0.0)
    )
    risk = (
        F.when(round_float_noise(coverage) < config.stock_out_below, "stock_out_risk")
        .when(round_float_noise(coverage) > config.overbuild_above, "overbuild")
        .otherwise("healthy")
    )
    return stock_and_demand.withColumns(
        {
            "coverage_months": coverage,
            "risk_flag": risk,
            "excess_tons": F.greatest(inventory - demand, F.lit(0.0)),
            "shortfall_tons": F.greatest(demand - inventory, F.lit(0.0)),
        }
    )


def compute_net_requirements(plan: DataFrame, stock: DataFrame) -> DataFrame:
    """Net each series' plan against on-hand stock to get the required production and closing stock per period.

    Production is scheduled no earlier than needed. Negative planned tons are returned to stock, and negative
    stock is treated as a backlog due in the first period.
    """
    on_hand = stock.groupBy(*SERIES_KEY).agg(F.sum("on_hand_tons").alias("held"))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_production = F.col("made")
    return (
        plan.select(
            *SERIES_PERIOD_KEY, null_to_zero("forecast_tons").alias("planned_tons")
        )
        .join(on_hand, list(SERIES_KEY), "left")
        .withColumn(
            "uncovered",
            F.sum("planned_tons").over(cumulative_window) - null_to_zero("held"),
        )
        .withColumn(
            "made", F.greatest(F.max("uncovered").over(cumulative_window), F.lit(0.0))
        )
        .select(
            *SERIES_PERIOD_KEY,
            "planned_tons",
            (
                cumulative_production
                - F.lag(cumulative_production, default=0.0).over(series_window)
            ).alias("net_requirement_tons"),
            (cumulative_production - F.col("uncovered")).alias("closing_stock_tons"),
        )
    )


def summarize_inventory_risk(alignment: DataFrame) -> DataFrame:
    """Total the items, excess and shortfall per risk flag. One item's excess doesn't offset another's shortfall."""
    return alignment.groupBy("risk_flag").agg(
        F.count("*").alias("n_items"),
        F.sum("excess_tons").alias("total_excess_tons"),
        F.sum("shortfall_tons").alias("total_shortfall_tons"),
    )
