"""Query and audit the forecast version history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import FORECAST_KEY, SERIES_KEY, SERIES_PERIOD_KEY, SYSTEM
from millcast.functions.fingerprint import content_hash
from millcast.functions.numeric import safe_percent, total
from millcast.operators.joins import join_lookup
from millcast.session import materialize

BASELINE_CONTENT_COLUMNS = (*FORECAST_KEY, "forecast_tons")


def _latest_version_id(versions: DataFrame, version_types: Sequence[str]) -> Column:
    """Return the latest version ID as a scalar subquery, whose result Spark pushes down to the scan."""
    type_priority = F.array_position(F.lit(list(version_types)), F.col("version_type"))
    candidates = versions.filter(F.col("version_type").isin(*version_types))
    latest = candidates.orderBy(
        type_priority, F.desc("created_at"), F.desc("version_id")
    ).limit(1)
    return latest.select("version_id").scalar()


def get_latest_version(versions: DataFrame, *version_types: str) -> DataFrame:
    """Return the rows of the latest version of the first type in ``version_types`` that has any."""
    candidates = versions.filter(F.col("version_type").isin(*version_types))
    return candidates.filter(
        F.col("version_id") == _latest_version_id(versions, version_types)
    )


def get_previous_versions(versions: DataFrame, version_type: str) -> DataFrame:
    """Return the rows of every version of the given type except the latest."""
    candidates = versions.filter(F.col("version_type") == version_type)
    return candidates.filter(
        F.col("version_id") != _latest_version_id(versions, [version_type])
    )


def compute_planned_tons(version: DataFrame) -> DataFrame:
    """Average the final forecasts across models per series and period, as ``forecast_tons``."""
    return version.groupBy(*SERIES_PERIOD_KEY).agg(
        F.avg("final_forecast_tons").alias("forecast_tons")
    )


def get_baselines_by_snapshot(versions: DataFrame) -> DataFrame:
    """Return the latest baseline for each snapshot date, flagging the current one."""
    baselines = versions.filter(F.col("version_type") == SYSTEM)
    version_metadata = baselines.select(
        "snapshot_month", "created_at", "version_id"
    ).distinct()
    latest_per_snapshot = version_metadata.groupBy("snapshot_month").agg(
        F.max(F.struct("created_at", "version_id")).alias("stamp")
    )
    is_current = F.col("stamp") == F.max("stamp").over(Window.partitionBy())
    # Safe to broadcast: one row per snapshot date, regardless of version size.
    snapshot_lookup = F.broadcast(
        latest_per_snapshot.select(
            "snapshot_month", "stamp.version_id", is_current.alias("is_current")
        )
    )
    return baselines.join(snapshot_lookup, ["snapshot_month", "version_id"]).select(
        "snapshot_month", "version_id", *BASELINE_CONTENT_COLUMNS, "is_current"
    )


def build_layer_aggregates() -> list[Column]:
    """Build aggregate expressions that summarize the impact of overrides and market factors."""
    return [
        F.count_if(F.col("override_delta_tons") != 0).alias("n_overrides"),
        F.sum("override_delta_tons").alias("total_delta_tons"),
        F.count_if(F.col("market_scale_factor") != 1).alias("n_adjusted"),
        F.sum("final_forecast_tons").alias("total_final_tons"),
    ]


def build_version_catalog(versions: DataFrame) -> DataFrame:
    """Summarize each version's row count, coverage, overrides, adjustments and volume."""
    return versions.groupBy("version_id", "version_type", "snapshot_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*SERIES_KEY).alias("n_series"),
        # Use collect_set for low-cardinality columns: each extra count_distinct would replicate every row.
        F.size(F.collect_set("period")).cast("long").alias("n_periods"),
        F.size(F.collect_set("model_type")).cast("long").alias("n_models"),
        F.size(F.collect_set("market_id")).cast("long").alias("n_markets"),
        *build_layer_aggregates(),
    )


def grand_totals(versions: DataFrame) -> DataFrame:
    """Sum tons per version type and model across the full history."""
    return versions.groupBy("version_type", "model_type").agg(
        F.sum("forecast_tons").alias("total_forecast_tons"),
        F.sum("final_forecast_tons").alias("total_final_tons"),
        F.count("*").alias("n_rows"),
    )


def detect_baseline_changes(versions: DataFrame) -> DataFrame:
    """Compute each baseline's content hash and flag whether it differs from the previous baseline's."""
    baseline_hashes = (
        versions.filter(F.col("version_type") == SYSTEM)
        .groupBy("version_type", "version_id")
        .agg(
            F.max("created_at").alias("created_at"),
            F.count("*").alias("n_rows"),
            content_hash(BASELINE_CONTENT_COLUMNS).alias("content_hash"),
        )
    )
    version_window = Window.partitionBy("version_type").orderBy(
        "created_at", "version_id"
    )
    return baseline_hashes.select(
        "version_id",
        F.lag("version_id").over(version_window).alias("previous_version_id"),
        "n_rows",
        (
            ~F.col("content_hash").eqNullSafe(
                F.lag("content_hash").over(version_window)
            )
        ).alias("changed"),
        "content_hash",
    )


def compute_revisions(versions: DataFrame) -> DataFrame:
    """Measure, per baseline and model, the change from the previous forecasts for the same periods.

    ``churn_pct`` sums absolute changes, since revisions in either direction disrupt a production schedule;
    ``drift_pct`` sums signed changes. Duplicates are averaged first, so each window has one row per version.
    """
    tons = F.col("forecast_tons")
    previous_tons = F.col("before")
    version_window = Window.partitionBy(*FORECAST_KEY).orderBy(
        "created_at", "version_id"
    )
    return (
        versions.filter((F.col("version_type") == SYSTEM) & tons.isNotNull())
        .groupBy("version_id", "created_at", *FORECAST_KEY)
        .agg(F.avg(tons).alias("forecast_tons"))
        .withColumn("before", F.lag(tons).over(version_window))
        .filter(previous_tons.isNotNull())
        .groupBy("version_id", "model_type")
        .agg(
            F.count("*").alias("n_revised"),
            safe_percent(
                F.sum(F.abs(tons - previous_tons)), F.sum(F.abs(previous_tons))
            ).alias("churn_pct"),
            safe_percent(
                F.sum(tons - previous_tons), F.sum(F.abs(previous_tons))
            ).alias("drift_pct"),
        )
    )


def resolve_lineage(versions: DataFrame) -> DataFrame:
    """Trace each version's parent links until they reach a root, a missing parent or a cycle.

    Uses pointer jumping: each iteration appends the next ancestor's entire path, so a chain of
    length n takes log2(n) self-joins, each on one row per version.
    """
    nodes = versions.groupBy("version_id").agg(
        F.max("version_type").alias("type"),
        F.max("parent_version_id").alias("parent"),
        total("final_forecast_tons").alias("tons"),
    )
    path = F.col("walk")
    start = F.element_at(path, 1)
    root = F.element_at(path, -1)
    next_id = F.when(
        (root.parent != "") & ~F.array_contains(path.version_id, root.parent),
        root.parent,
    )

    paths = nodes.select("version_id", F.array(F.struct(*nodes.columns)).alias("walk"))
    paths = materialize(paths.withColumn("next_id", next_id))
    while not paths.filter(F.col("next_id").isNotNull()).isEmpty():
        ancestor_paths = paths.select(
            F.col("version_id").alias("next_id"), path.alias("onward")
        )
        paths = materialize(
            join_lookup(paths, ancestor_paths, ["next_id"])
            .withColumn("walk", F.coalesce(F.array_union(path, "onward"), path))
            .select(
                "version_id",
                path,
                F.when(F.col("onward").isNotNull(), next_id).alias("next_id"),
            )
        )
    return paths.select(
        "version_id",
        root.version_id.alias("root_version_id"),
        (F.size(path) - 1).alias("depth"),
        F.array_join(F.reverse(path.type), ">").alias("path"),
        (root.parent == "").alias("complete"),
        (start.tons - root.tons).alias("net_change_tons"),
    )
