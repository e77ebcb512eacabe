"""DuckDB SQL equivalents of the ``plan`` queries."""

from millcast.queries.versions_sql import PRIMARY_MARKETS, latest

_LEVELS = ("market_id", "plant_id", "sku_group", "sku_id")
_ROLLUP_KEY = "aggregation_level, market_id, plant_id, sku_group, sku_id, period"
_VARIANCE_FLAG = """CASE WHEN round(variance_tons / nullif(budget_tons, 0), 9) > 0.1 THEN 'over_forecast'
            WHEN round(variance_tons / nullif(budget_tons, 0), 9) < -0.1 THEN 'under_forecast'
            ELSE 'on_track' END"""


def with_sku_attributes_sql(source_sql: str) -> str:
    """Build SQL that adds each SKU's primary market and product group to a query that has neither column."""
    return f"""
SELECT r.*, coalesce(m.market_id, 'UNKNOWN') AS market_id, coalesce(g.sku_group, 'Unknown') AS sku_group
FROM ({source_sql}) r
LEFT JOIN ({PRIMARY_MARKETS}) m ON m.sku_id = r.sku_id
LEFT JOIN (SELECT DISTINCT sku_id, sku_group FROM master_sku) g ON g.sku_id = r.sku_id
"""


def _build_rollup_sql(table: str, select_exprs: str) -> str:
    def build_level_sql(group_cols: tuple[str, ...]) -> str:
        key_exprs = ", ".join(
            column if column in group_cols else f"NULL::VARCHAR AS {column}"
            for column in _LEVELS
        )
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in (*group_cols, "period")
        )
        return f"""SELECT '{"|".join(group_cols)}' AS aggregation_level, {key_exprs}, period, {select_exprs}
FROM {table} WHERE {not_null_filter} GROUP BY ALL"""

    return "\nUNION ALL\n".join(
        build_level_sql(_LEVELS[:depth]) for depth in (1, 2, 3, 4)
    )


PLANNED_TONS = f"""
SELECT plant_id, sku_id, period, avg(final_forecast_tons) AS planned
FROM ({latest("consensus", "system")}) GROUP BY ALL
"""

CURRENT_LAYERS = f"""
SELECT * EXCLUDE (market_id)
FROM ({latest("system")} UNION ALL {latest("sales")} UNION ALL {latest("consensus")})
"""

LINE_AVERAGES = """
WITH recent AS (
    SELECT * FROM (SELECT DISTINCT * FROM production_history)
    WHERE plant_id IS NOT NULL AND sku_id IS NOT NULL AND line_id IS NOT NULL AND period_date IS NOT NULL
    WINDOW line AS (PARTITION BY plant_id, sku_id, line_id)
    QUALIFY count(*) OVER line - row_number() OVER (
        line ORDER BY period_date, width_inches NULLS FIRST, line_speed_fpm NULLS FIRST,
                      produced_tons NULLS FIRST
    ) < 3
)
SELECT plant_id, sku_id, line_id, count(*)::INTEGER AS n_runs, max(period_date) AS last_date,
       avg(width_inches) AS avg_width, min(width_inches) AS min_width, max(width_inches) AS max_width,
       avg(line_speed_fpm) AS avg_speed, min(line_speed_fpm) AS min_speed, max(line_speed_fpm) AS max_speed,
       sum(coalesce(produced_tons, 0)) AS window_tons
FROM recent GROUP BY ALL
"""

LINE_LOAD = f"""
WITH shared AS (
    SELECT *, planned * if(sum(window_tons) OVER week > 0, window_tons / sum(window_tons) OVER week,
                           1 / count(*) OVER week) AS forecast_tons
    FROM ({PLANNED_TONS}) LEFT JOIN ({LINE_AVERAGES}) USING (plant_id, sku_id)
    WINDOW week AS (PARTITION BY plant_id, sku_id, period)
)
SELECT plant_id, sku_id, period, line_id, forecast_tons,
       if(avg_width > 0, forecast_tons * 2000 * 12 / avg_width, NULL) AS lineal_feet,
       if(avg_speed > 0, lineal_feet / (avg_speed * 60), NULL) AS production_hours,
       avg_width, min_width, max_width, avg_speed, min_speed, max_speed
FROM shared
"""

PLANT_TOTALS = f"""
SELECT plant_id, sum(coalesce(forecast_tons, 0)) AS total_tons,
       sum(coalesce(lineal_feet, 0)) AS total_lineal_feet, sum(coalesce(production_hours, 0)) AS total_hours
FROM ({LINE_LOAD}) GROUP BY ALL
"""

_ROLLUP_COLUMNS = """version_type, sum(forecast_tons) AS total_forecast_tons,
       sum(final_forecast_tons) AS total_final_forecast_tons, avg(forecast_tons) AS avg_forecast_tons,
       count(*) AS n_rows"""

FORECAST_ROLLUPS = f"""
WITH layers AS ({with_sku_attributes_sql(CURRENT_LAYERS)})
SELECT version_type, * EXCLUDE (version_type) FROM ({_build_rollup_sql("layers", _ROLLUP_COLUMNS)})
"""

GRAND_TOTALS = """
SELECT version_type, model_type, sum(forecast_tons) AS total_forecast_tons,
       sum(final_forecast_tons) AS total_final_tons, count(*) AS n_rows
FROM forecast_versions GROUP BY ALL
"""

BUDGET_PER_LEVEL = _build_rollup_sql(
    "(SELECT DISTINCT * FROM budget_volumes)", "sum(budget_tons) AS budgeted"
)

BUDGET_VARIANCE = f"""
WITH plan AS ({with_sku_attributes_sql(PLANNED_TONS)}),
sides AS (
    SELECT {_ROLLUP_KEY}, coalesce(max(planned), 0) AS forecast_tons, coalesce(max(budgeted), 0) AS budget_tons
    FROM (({_build_rollup_sql("plan", "sum(planned) AS planned")}) UNION ALL BY NAME ({BUDGET_PER_LEVEL}))
    GROUP BY ALL
)
SELECT *, forecast_tons - budget_tons AS variance_tons,
       if(budget_tons = 0, 0, variance_tons / budget_tons) AS variance_pct, {_VARIANCE_FLAG} AS flag,
       (CASE flag WHEN 'over_forecast' THEN 0.1 WHEN 'under_forecast' THEN -0.1 ELSE 0 END)::DOUBLE
           AS threshold_pct
FROM sides
"""

BUDGET_FLAG_COUNTS = f"""
SELECT aggregation_level, count(*) FILTER (flag = 'over_forecast') AS n_over,
       count(*) FILTER (flag = 'under_forecast') AS n_under,
       count(*) FILTER (flag = 'on_track') AS n_on_track, count(*) AS n_rows
FROM ({BUDGET_VARIANCE}) GROUP BY ALL
"""

LAYER_MEANS = f"""
SELECT version_type, plant_id, sku_id, period, coalesce(avg(final_forecast_tons), 0) AS tons
FROM ({CURRENT_LAYERS}) GROUP BY ALL
"""

LAYERS_VS_BUDGET = f"""
WITH layers AS ({with_sku_attributes_sql(LAYER_MEANS)}),
sides AS (
    SELECT {_ROLLUP_KEY},
           coalesce(max(tons) FILTER (version_type = 'system'), 0) AS system_tons,
           coalesce(max(tons) FILTER (version_type = 'sales'), 0) AS sales_tons,
           coalesce(max(tons) FILTER (version_type = 'consensus'), 0) AS consensus_tons,
           coalesce(max(budgeted), 0) AS budget_tons
    FROM (({_build_rollup_sql("layers", "version_type, sum(tons) AS tons")}) UNION ALL BY NAME ({BUDGET_PER_LEVEL}))
    GROUP BY {_ROLLUP_KEY}
)
SELECT *, consensus_tons - budget_tons AS variance_tons, {_VARIANCE_FLAG} AS flag FROM sides
"""

CUSTOMER_ALLOCATION = f"""
WITH shares AS (
    SELECT plant_id, sku_id, customer_id,
           sum(tons) / sum(sum(tons)) OVER (PARTITION BY plant_id, sku_id) AS bought
    FROM (SELECT DISTINCT * FROM demand_orders)
    WHERE (SELECT max(snapshot_month) FROM ({latest("consensus", "system")})) - period_date BETWEEN 0 AND 363
    GROUP BY plant_id, sku_id, customer_id HAVING sum(tons) > 0
)
SELECT plant_id, sku_id, period, customer_id,
       CASE WHEN bought IS NULL THEN 'no_recent_buyer' WHEN customer_id IS NULL THEN 'unnamed_customer'
            ELSE 'customer' END AS basis,
       coalesce(bought, 1) AS share, planned * coalesce(bought, 1) AS forecast_tons
FROM ({PLANNED_TONS}) LEFT JOIN shares USING (plant_id, sku_id)
"""

PLANT_UTILIZATION = f"""
SELECT plant_id, period, coalesce(sum(planned), 0) AS planned_tons,
       max(capacity_tons_month) * 12 / 52 AS capacity_tons,
       100 * planned_tons / nullif(capacity_tons, 0) AS utilization_pct,
       round(planned_tons - capacity_tons, 9) > 0 AS overloaded
FROM ({PLANNED_TONS}) LEFT JOIN (SELECT DISTINCT * FROM master_plant) USING (plant_id)
GROUP BY plant_id, period
"""
