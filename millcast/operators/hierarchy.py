"""SKU attributes, rollups and allocation along the planning hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.columns import (
    SERIES_KEY,
    SERIES_PERIOD_KEY,
    UNKNOWN_GROUP,
    UNKNOWN_MARKET,
)
from millcast.functions.numeric import round_float_noise, total
from millcast.functions.predicates import all_of, all_not_null
from millcast.operators.joins import join_lookup


def get_primary_markets(orders: DataFrame) -> DataFrame:
    """Return each SKU's highest-volume market, breaking ties by the smallest market ID."""
    market_volumes = (
        orders.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id", "market_id")
        .agg(total("tons").alias("market_tons"))
    )
    sort_key = F.struct(
        (-F.round("market_tons", 6)).alias("rank"), "market_id", "market_tons"
    )
    return (
        market_volumes.groupBy("sku_id")
        .agg(
            F.min(F.when(F.col("market_id").isNotNull(), sort_key)).alias("main"),
            F.count("market_id").alias("n_markets"),
        )
        .select("sku_id", "main.market_id", "main.market_tons", "n_markets")
        .fillna({"market_id": UNKNOWN_MARKET, "market_tons": 0.0})
    )


def sku_attributes(sku_markets: DataFrame, master_sku: DataFrame) -> DataFrame:
    """Return one row per SKU in the orders or the SKU master, with its primary market and product group."""
    sku_groups = master_sku.select("sku_id", "sku_group").distinct()
    return sku_markets.select("sku_id", "market_id").join(sku_groups, "sku_id", "full")


def with_sku_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add each SKU's market and product group, overwriting those columns if they exist."""
    enriched = join_lookup(df.drop("market_id", "sku_group"), attributes, ["sku_id"])
    return enriched.fillna({"market_id": UNKNOWN_MARKET, "sku_group": UNKNOWN_GROUP})


def roll_up(
    df: DataFrame,
    levels: Sequence[str],
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``group_keys`` and every prefix of ``levels`` in one pass.

    ``aggregation_level`` names the prefix. A row with a null level key contributes only to the levels above it.
    """
    prefixes = [list(levels[:depth]) for depth in range(1, len(levels) + 1)]
    depth = F.col("_depth")
    grouped = df.groupingSets(
        [[*prefix, *group_keys] for prefix in prefixes], *levels, *group_keys
    ).agg((len(levels) - F.bit_count(F.grouping_id())).alias("_depth"), *aggregates)
    valid_groups = grouped.filter(
        all_of(
            F.col(level).isNotNull() | (depth <= i) for i, level in enumerate(levels)
        )
    )
    label = F.element_at(F.lit(["|".join(prefix) for prefix in prefixes]), depth)
    return valid_groups.select(label.alias("aggregation_level"), "*").drop("_depth")


def roll_up_forecasts(
    versions: DataFrame, attributes: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Aggregate forecasts by version type, hierarchy level and period."""
    partial_aggregates = versions.groupBy("version_type", *SERIES_PERIOD_KEY).agg(
        F.sum("forecast_tons").alias("forecast"),
        F.count("forecast_tons").alias("n_forecasts"),
        F.sum("final_forecast_tons").alias("final"),
        F.count("*").alias("n_rows"),
    )
    aggregates = {
        "total_forecast_tons": F.sum("forecast"),
        "total_final_forecast_tons": F.sum("final"),
        "avg_forecast_tons": F.try_divide(F.sum("forecast"), F.sum("n_forecasts")),
        "n_rows": F.sum("n_rows"),
    }
    rolled_up = roll_up(
        with_sku_attributes(partial_aggregates, attributes),
        levels,
        ["version_type", "period"],
        [aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return rolled_up.select(
        "version_type", "aggregation_level", *levels, "period", *aggregates
    )


def allocate_to_customers(
    plan: DataFrame, orders: DataFrame, as_of: Column, recent_days: int = 364
) -> DataFrame:
    """Allocate the plan to customers by their share of each series' net tons in the ``recent_days`` up to ``as_of``.

    Total tons are preserved. ``basis`` is 'customer', 'unnamed_customer' for the share of orders with a null
    customer ID, or 'no_recent_buyer' for the single unsplit row of a series with no buyers in that window.
    """
    is_recent = F.col("period_date").between(F.date_sub(as_of, recent_days - 1), as_of)
    purchases = (
        orders.filter(all_not_null(SERIES_KEY) & is_recent)
        .groupBy(*SERIES_KEY, "customer_id")
        .agg(F.sum("tons").alias("bought"))
        .filter(round_float_noise("bought") > 0)
    )
    with_totals = join_lookup(
        plan,
        purchases.groupBy(*SERIES_KEY).agg(F.sum("bought").alias("sold")),
        SERIES_KEY,
    )
    basis = F.when(F.isnull("customer_id"), "unnamed_customer").otherwise("customer")
    matched = with_totals.join(purchases, list(SERIES_KEY)).withColumns(
        {"basis": basis, "share": F.col("bought") / F.col("sold")}
    )
    unmatched = with_totals.filter(F.col("sold").isNull()).withColumns(
        {"basis": F.lit("no_recent_buyer"), "share": F.lit(1.0)}
    )
    allocated_tons = (F.col("forecast_tons") * F.col("share")).alias("forecast_tons")
    allocations = matched.unionByName(unmatched, allowMissingColumns=True)
    return allocations.select(
        *SERIES_PERIOD_KEY, "customer_id", "basis", "share", allocated_tons
    )
