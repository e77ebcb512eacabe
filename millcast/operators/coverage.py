"""Approximate distinct counts of the SKUs and customers each plant serves, using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.functions.periods import WEEKLY
from millcast.functions.predicates import all_not_null

# 2^14 registers give a standard error of 0.8% with a sketch of at most 16 kB.
_HLL_LG_CONFIG_K = 14


def _estimate_distinct(id_column: str, *extra_keys: Column) -> Column:
    key_hash = F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column, *extra_keys))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K))


def estimate_demand_coverage(orders: DataFrame) -> DataFrame:
    """Estimate the number of distinct SKUs, customers and active series-weeks per plant and year.

    Duplicates don't affect a sketch, so the orders need no deduplication. Only the sketches are shuffled.
    """
    order_date = F.col("period_date")
    return (
        orders.filter(all_not_null(["plant_id", "period_date"]))
        .groupBy("plant_id", F.year(order_date).alias("year"))
        .agg(
            F.min(order_date).alias("first_date"),
            F.max(order_date).alias("last_date"),
            _estimate_distinct("sku_id").alias("n_skus"),
            _estimate_distinct("customer_id").alias("n_customers"),
            _estimate_distinct("sku_id", WEEKLY.period_of(order_date)).alias(
                "n_series_weeks"
            ),
        )
    )
