"""What-if forecast scenarios, each defined by include and exclude rules.

An item (a series and model pair) belongs to a scenario if it matches no exclude rule and at least one
include rule on each column that has any. Rules are matched to items with an equi-join on column name
and value, which avoids a cross join and scales to a rule table of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.columns import FORECAST_KEY, SERIES_KEY
from millcast.functions.numeric import total
from millcast.operators.hierarchy import with_sku_attributes
from millcast.operators.joins import join_lookup

ITEM_KEY = (*SERIES_KEY, "model_type")
MULTIPLIER = "volume_multiplier"

# Sentinel column name and value for a wildcard rule that matches every item.
_MATCH_ALL = "_all"


def _build_rule_conditions(definitions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid rules, each with the number of columns that its scenario requires a match on."""
    named_rules = definitions.filter(F.col("scenario_name").isNotNull()).fillna(
        {"include": False}
    )
    is_valid = F.col("filter_type").isin(*columns) & (F.col("filter_value") != "")
    multiplier = F.avg(MULTIPLIER) if MULTIPLIER in definitions.columns else F.lit(None)
    n_restricted = F.size(
        F.collect_set(F.when(is_valid & F.col("include"), F.col("filter_type")))
    )
    scenarios = named_rules.groupBy("scenario_name").agg(
        n_restricted.alias("n_restricted"),
        F.coalesce(multiplier, F.lit(1.0)).alias("multiplier"),
    )
    explicit_rules = (
        named_rules.filter(is_valid)
        .select("scenario_name", "filter_type", "filter_value", "include")
        .distinct()
    )
    wildcard_rules = scenarios.filter(F.col("n_restricted") == 0).withColumns(
        {
            "filter_type": F.lit(_MATCH_ALL),
            "filter_value": F.lit(_MATCH_ALL),
            "include": F.lit(True),
        }
    )
    rules = explicit_rules.join(scenarios, "scenario_name").unionByName(wildcard_rules)
    return rules.withColumn("needed", F.greatest("n_restricted", F.lit(1)))


def apply_scenarios(
    forecast: DataFrame,
    definitions: DataFrame,
    attributes: DataFrame,
    master_market: DataFrame | None = None,
) -> DataFrame:
    """Return the forecast rows matching each scenario, scaled by its optional ``volume_multiplier``.

    Rules can filter on plant, SKU, model, market or product group, and on ``market_segment`` if a
    market master is provided. Rules on any other column, or without a value, are ignored.
    """
    items = with_sku_attributes(forecast.select(*ITEM_KEY).distinct(), attributes)
    if master_market is not None:
        segments = master_market.groupBy("market_id").agg(
            F.min("market_segment").alias("market_segment")
        )
        items = join_lookup(items, segments, ["market_id"])
    attribute_map = F.map_from_arrays(
        F.lit([*items.columns, _MATCH_ALL]), F.array(*items.columns, F.lit(_MATCH_ALL))
    )
    matched_items = (
        items.select("*", F.explode(attribute_map).alias("filter_type", "filter_value"))
        .join(
            _build_rule_conditions(definitions, items.columns),
            ["filter_type", "filter_value"],
        )
        .groupBy("scenario_name", "needed", "multiplier", *items.columns)
        .agg(F.count("*").alias("matched"), F.bool_and("include").alias("not_excluded"))
        .filter(F.col("not_excluded") & (F.col("matched") == F.col("needed")))
    )
    scaled_tons = (F.col("forecast_tons") * F.col("multiplier")).alias("forecast_tons")
    return (
        forecast.select(*FORECAST_KEY, "forecast_tons")
        .join(matched_items, list(ITEM_KEY))
        .select("scenario_name", *FORECAST_KEY, "market_id", "sku_group", scaled_tons)
    )


def compute_scenario_totals(comparison: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the total volume per scenario, with 0 for scenarios that match no rows."""
    scenario_names = definitions.filter(F.col("scenario_name").isNotNull()).select(
        "scenario_name"
    )
    return (
        comparison.select("scenario_name", "forecast_tons")
        .unionByName(scenario_names, allowMissingColumns=True)
        .groupBy("scenario_name")
        .agg(
            total("forecast_tons").alias("total_tons"),
            F.count("forecast_tons").alias("n_rows"),
        )
    )
