"""SKU classification by volume share (ABC) and demand variability (XYZ)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.functions.numeric import round_float_noise, finite_or_null, total
from millcast.operators.ordering import with_running_total
from millcast.session import materialize
from millcast.settings import ClassThresholds

UNDEFINED_CV = 999.0

# Log-scale bands about 1% wide, which cover the full range of doubles with fewer than 300,000 bands.
_BAND_RATIO = 1.01
_BAND_OFFSET = 100_000


def _classify_by_thresholds(
    value: Column, thresholds: tuple[float, float], labels: Sequence[str]
) -> Column:
    lower, upper = thresholds
    return (
        F.when(value <= lower, labels[0])
        .when(value <= upper, labels[1])
        .otherwise(labels[2])
    )


def classify_skus(demand: DataFrame, thresholds: ClassThresholds) -> DataFrame:
    """Compute each SKU's volume class, variability class and order frequency across all plants."""
    sku_stats = demand.groupBy("sku_id").agg(
        F.sum("tons").alias("total_volume"),
        F.avg("tons").alias("demand_mean"),
        F.stddev_samp("tons").alias("demand_std"),
        F.count_distinct("period").alias("n_active_periods"),
    )
    ranked = with_running_total(
        sku_stats, [F.round("total_volume", 6).desc(), "sku_id"], "total_volume"
    )
    n_periods = demand.select("period").distinct().select(F.count("*")).scalar()

    cumulative_share = F.try_divide("running_total", "grand_total")
    cv = F.coalesce(F.try_divide("demand_std", "demand_mean"), F.lit(UNDEFINED_CV))
    abc = _classify_by_thresholds(
        round_float_noise(cumulative_share), (thresholds.a, thresholds.b), "ABC"
    )
    xyz = _classify_by_thresholds(
        round_float_noise(cv), (thresholds.x, thresholds.y), "XYZ"
    )
    return ranked.select(
        "sku_id",
        "total_volume",
        cumulative_share.alias("cumulative_pct"),
        abc.alias("abc_class"),
        _classify_by_thresholds(
            round_float_noise(cumulative_share),
            (thresholds.a, thresholds.b),
            ("runner", "repeater", "stranger"),
        ).alias("rrs_class"),
        "demand_mean",
        "demand_std",
        cv.alias("cv"),
        xyz.alias("xyz_class"),
        F.concat(abc, xyz).alias("combined_class"),
        "n_active_periods",
        F.try_divide("n_active_periods", n_periods).alias("frequency_pct"),
    )


def compute_class_distribution(sku_classes: DataFrame) -> DataFrame:
    """Count SKUs per scheme and class, ranking each scheme's classes by descending count."""
    scheme_columns = [
        F.col(f"{scheme}_class").alias(scheme) for scheme in ("abc", "xyz", "combined")
    ]
    rank_window = Window.partitionBy("scheme").orderBy(F.desc("n_skus"), "class_name")
    return (
        sku_classes.unpivot([], scheme_columns, "scheme", "class_name")
        .groupBy("scheme", "class_name")
        .agg(F.count("*").alias("n_skus"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def approximate_abc(
    demand: DataFrame, thresholds: ClassThresholds, tolerance: float = 0.004
) -> DataFrame:
    """Assign ABC classes from cumulative shares accurate to ``tolerance``, without a global sort of SKUs.

    SKUs of similar volume are bucketed into bands and get the cumulative share at the end of their band. A band
    with more than ``tolerance`` of the total volume is too coarse, so each of its distinct volumes gets its own
    bucket. ``demand`` may be order lines or pre-aggregated totals.
    """
    volume = F.col("total_volume")
    band_index = F.floor(F.log(F.abs(volume)) / math.log(_BAND_RATIO)) + _BAND_OFFSET
    sku_volumes = materialize(
        demand.groupBy("sku_id")
        .agg(total(finite_or_null(F.col("tons"))).alias("total_volume"))
        .withColumn("band", F.coalesce(F.signum(volume) * band_index, F.lit(0.0)))
    )
    max_band_volume = tolerance * F.abs(F.sum("held").over(Window.partitionBy()))
    bands = (
        sku_volumes.groupBy("band")
        .agg(F.sum(volume).alias("held"), F.min(volume).alias("least"))
        .select(
            "band",
            F.when(F.abs("held") <= max_band_volume, F.col("least")).alias(
                "pooled_volume"
            ),
        )
    )
    bucketed = sku_volumes.join(F.broadcast(bands), "band").withColumn(
        "pool", F.coalesce("pooled_volume", volume)
    )
    buckets = with_running_total(
        bucketed.groupBy("pool").agg(F.sum(volume).alias("held")),
        [F.desc("pool")],
        "held",
    )
    cumulative_share = F.try_divide("running_total", "grand_total")
    return bucketed.join(buckets, "pool").select(
        "sku_id",
        volume,
        cumulative_share.alias("cumulative_pct"),
        _classify_by_thresholds(
            cumulative_share, (thresholds.a, thresholds.b), "ABC"
        ).alias("abc_class"),
    )
