"""DuckDB SQL equivalents of the ``versions`` queries."""


def latest(version_type: str, fallback_type: str | None = None) -> str:
    """Build SQL that selects the latest version of ``version_type``, or of ``fallback_type`` if there is none."""
    return f"""
SELECT * FROM forecast_versions WHERE version_id = (
    SELECT version_id FROM forecast_versions
    WHERE version_type IN ('{version_type}', '{fallback_type or version_type}')
    ORDER BY version_type = '{version_type}' DESC, created_at DESC, version_id DESC LIMIT 1
)"""


BASELINES_BY_SNAPSHOT = """
SELECT snapshot_month, version_id, plant_id, sku_id, period, model_type, forecast_tons,
       rank() OVER (ORDER BY created_at DESC, version_id DESC) = 1 AS is_current
FROM forecast_versions WHERE version_type = 'system'
QUALIFY rank() OVER (PARTITION BY snapshot_month ORDER BY created_at DESC, version_id DESC) = 1
"""

VERSION_CATALOG = """
SELECT version_id, version_type, snapshot_month, count(*) AS n_rows,
       count(DISTINCT (plant_id, sku_id)) AS n_series, count(DISTINCT period) AS n_periods,
       count(DISTINCT model_type) AS n_models, count(DISTINCT market_id) AS n_markets,
       count(*) FILTER (override_delta_tons <> 0) AS n_overrides, sum(override_delta_tons) AS total_delta_tons,
       count(*) FILTER (market_scale_factor <> 1) AS n_adjusted, sum(final_forecast_tons) AS total_final_tons
FROM forecast_versions GROUP BY ALL
"""

BASELINE_CHANGES = """
WITH contents AS (
    SELECT version_id, created_at, count(*) AS n_rows,
           list_sort(list((plant_id, sku_id, period, model_type, forecast_tons))) AS content
    FROM forecast_versions WHERE version_type = 'system' GROUP BY ALL
)
SELECT version_id, lag(version_id) OVER by_age AS previous_version_id, n_rows,
       content IS DISTINCT FROM lag(content) OVER by_age AS changed
FROM contents WINDOW by_age AS (ORDER BY created_at, version_id)
"""

BASELINE_REVISIONS = """
WITH said AS (
    SELECT version_id, plant_id, sku_id, period, model_type, avg(forecast_tons) AS tons,
           dense_rank() OVER (ORDER BY created_at, version_id) AS turn
    FROM forecast_versions WHERE version_type = 'system' AND forecast_tons IS NOT NULL
    GROUP BY version_id, created_at, plant_id, sku_id, period, model_type
)
SELECT later.version_id, model_type, count(*) AS n_revised,
       100 * sum(abs(later.tons - earlier.tons)) / nullif(sum(abs(earlier.tons)), 0) AS churn_pct,
       100 * sum(later.tons - earlier.tons) / nullif(sum(abs(earlier.tons)), 0) AS drift_pct
FROM said later
ASOF JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM said) earlier USING (plant_id, sku_id, period, model_type, turn)
GROUP BY later.version_id, model_type
"""

VERSION_LINEAGE = """
WITH RECURSIVE nodes AS (
    SELECT version_id AS id, max(version_type) AS kind, max(parent_version_id) AS parent,
           sum(coalesce(final_forecast_tons, 0)) AS tons
    FROM forecast_versions GROUP BY version_id
),
walks AS (
    SELECT id AS start, tons AS start_tons, id, parent, tons, [id] AS seen, kind AS path FROM nodes
    UNION ALL
    SELECT w.start, w.start_tons, n.id, n.parent, n.tons, list_append(w.seen, n.id), n.kind || '>' || w.path
    FROM walks w JOIN nodes n ON n.id = w.parent
    WHERE w.parent <> '' AND NOT list_contains(w.seen, n.id)
)
SELECT start AS version_id, id AS root_version_id, (len(seen) - 1)::INTEGER AS depth, path,
       parent = '' AS complete, start_tons - tons AS net_change_tons
FROM walks QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(seen) DESC) = 1
"""

RETAINED_SNAPSHOTS = """
SELECT snapshot_month, n_versions, rows_before, if(kept, rows_before, 0) AS rows_after, kept
FROM (
    SELECT snapshot_month, count(DISTINCT version_id) AS n_versions, count(*) AS rows_before,
           row_number() OVER (ORDER BY snapshot_month DESC) <= 24 AS kept
    FROM forecast_versions GROUP BY snapshot_month
)
"""

PRIMARY_MARKETS = """
WITH volumes AS (
    SELECT sku_id, market_id AS market, sum(coalesce(tons, 0)) AS tons
    FROM (SELECT DISTINCT * FROM demand_orders) WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT sku_id, coalesce(market, 'UNKNOWN') AS market_id, if(market IS NULL, 0, tons) AS market_tons,
       count(market) OVER (PARTITION BY sku_id) AS n_markets
FROM volumes
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY market IS NULL, round(tons, 6) DESC, market) = 1
"""

SALES_LAYER = f"""
WITH deltas AS (
    SELECT plant_id, sku_id, period, sum(override_delta_tons) AS delta
    FROM (SELECT DISTINCT * FROM sales_overrides) GROUP BY ALL
)
SELECT plant_id, sku_id, period, model_type, 'sales' AS version_type, version_id AS parent_version_id,
       'sales_team' AS created_by, forecast_tons, coalesce(delta, 0) AS override_delta_tons,
       market_scale_factor, forecast_tons + coalesce(delta, 0) AS final_forecast_tons
FROM ({latest("system")}) LEFT JOIN deltas USING (plant_id, sku_id, period)
"""


def build_market_layer_sql(parent_sql: str) -> str:
    """Build SQL that applies market adjustments to the rows of the parent query."""
    return f"""
WITH factors AS (
    SELECT market_id, period, avg(scale_factor) AS factor
    FROM (SELECT DISTINCT * FROM market_adjustments) GROUP BY ALL
)
SELECT p.plant_id, p.sku_id, p.period, p.model_type, 'market_adjusted' AS version_type,
       p.version_id AS parent_version_id, 'market_planner' AS created_by,
       coalesce(m.market_id, 'UNKNOWN') AS market_id, p.forecast_tons, p.override_delta_tons,
       coalesce(factor, 1) AS market_scale_factor,
       p.final_forecast_tons * coalesce(factor, 1) AS final_forecast_tons
FROM ({parent_sql}) p
LEFT JOIN ({PRIMARY_MARKETS}) m ON m.sku_id = p.sku_id
LEFT JOIN factors f ON f.market_id = coalesce(m.market_id, 'UNKNOWN') AND f.period = p.period
"""


def build_stacked_layers_sql(sales_sql: str, market_sql: str) -> str:
    """Build SQL that joins the given layers to the latest baseline, adding ``delta``, ``factor`` and ``consensus``."""
    return f"""
WITH deltas AS (
    SELECT plant_id, sku_id, period, model_type, sum(override_delta_tons) AS added FROM ({sales_sql}) GROUP BY ALL
),
factors AS (
    SELECT plant_id, sku_id, period, model_type, avg(market_scale_factor) AS scale FROM ({market_sql}) GROUP BY ALL
)
SELECT b.*, coalesce(added, 0) AS delta, coalesce(scale, 1) AS factor,
       (forecast_tons + delta) * factor AS consensus
FROM ({latest("system")}) b
LEFT JOIN deltas USING (plant_id, sku_id, period, model_type)
LEFT JOIN factors USING (plant_id, sku_id, period, model_type)
"""


MARKET_LAYER = build_market_layer_sql(latest("sales", "system"))

STACKED_LAYERS = build_stacked_layers_sql(latest("sales"), latest("market_adjusted"))

CONSENSUS_LAYER = f"""
SELECT plant_id, sku_id, period, model_type, 'consensus' AS version_type, version_id AS parent_version_id,
       'system' AS created_by, consensus AS forecast_tons, delta AS override_delta_tons,
       factor AS market_scale_factor, consensus AS final_forecast_tons
FROM ({STACKED_LAYERS})
"""

OVERRIDE_AUDIT = f"""
WITH forecast AS (SELECT plant_id, sku_id, list(period) AS periods FROM ({latest("system")}) GROUP BY ALL)
SELECT plant_id, sku_id, period, count(*) AS n_overrides, coalesce(sum(override_delta_tons), 0) AS delta_tons,
       CASE WHEN plant_id IS NULL OR sku_id IS NULL OR period IS NULL THEN 'incomplete_key'
            WHEN periods IS NULL THEN 'series_not_forecast' WHEN list_contains(periods, period) THEN 'applied'
            WHEN isodow(period) > 1 THEN 'not_a_period_start' ELSE 'period_not_forecast' END AS outcome
FROM (SELECT DISTINCT * FROM sales_overrides) LEFT JOIN forecast USING (plant_id, sku_id)
WHERE coalesce(plant_id, sku_id, period::VARCHAR, override_delta_tons::VARCHAR, override_reason, created_by) NOT NULL
GROUP BY plant_id, sku_id, period, outcome
"""
