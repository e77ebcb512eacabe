"""DuckDB SQL equivalents of the ``runs`` queries that do not require a fitted model."""

from millcast.queries.analytics_sql import (
    ENRICHED_FEATURES,
    SCENARIO_FORECASTS,
    SIGNAL_CORRELATIONS,
    SKU_CLASSES,
    INVENTORY_ALIGNMENT,
)
from millcast.queries.features_sql import WEEKLY_DEMAND, build_demand_sql
from millcast.queries.loading_sql import MERGED_ORDERS
from millcast.queries.versions_sql import (
    SALES_LAYER,
    build_stacked_layers_sql,
    build_market_layer_sql,
)

ADDED_LAYER_TOTALS = f"""
WITH new_sales AS ({SALES_LAYER}),
new_market AS ({build_market_layer_sql("SELECT *, '' AS version_id FROM new_sales")}),
added AS (
    SELECT * FROM new_sales
    UNION ALL BY NAME
    SELECT * FROM new_market
    UNION ALL BY NAME
    SELECT 'consensus' AS version_type, model_type, plant_id, period,
           delta AS override_delta_tons, consensus AS final_forecast_tons
    FROM ({build_stacked_layers_sql("SELECT * FROM new_sales", "SELECT * FROM new_market")})
)
SELECT version_type, model_type, plant_id, period, 1::BIGINT AS n_versions, count(*) AS n_rows,
       sum(override_delta_tons) AS delta_tons, sum(final_forecast_tons) AS final_tons
FROM added GROUP BY ALL
"""

DELIVERY_IMPACT = f"""
SELECT version_id, version_type, model_type, count(*) AS n_rows,
       count(forecast_tons) FILTER (earlier.tons IS NULL) AS n_future_before,
       count(forecast_tons) FILTER (later.tons IS NULL) AS n_future_after,
       count(*) FILTER (abs(later.tons - earlier.tons) > 0.000001) AS n_restated,
       100 * sum(abs(forecast_tons - later.tons))
           / nullif(sum(later.tons) FILTER (forecast_tons IS NOT NULL), 0) AS wape_pct
FROM forecast_versions
LEFT JOIN ({WEEKLY_DEMAND}) earlier USING (plant_id, sku_id, period)
LEFT JOIN ({build_demand_sql("week", orders=f"({MERGED_ORDERS})")}) later USING (plant_id, sku_id, period)
GROUP BY version_id, version_type, model_type
"""

ANALYSIS_CONTROL_TOTALS = f"""
SELECT 'feature_table_enriched' AS table_name, count(*) AS n_rows, coalesce(sum(tons), 0) AS total
FROM ({ENRICHED_FEATURES})
UNION ALL
SELECT 'signal_importance', count(*), coalesce(sum(abs_correlation), 0) FROM ({SIGNAL_CORRELATIONS})
UNION ALL
SELECT 'scenario_comparison', count(*), coalesce(sum(forecast_tons), 0) FROM ({SCENARIO_FORECASTS})
UNION ALL
SELECT 'sku_classifications', count(*), coalesce(sum(total_volume), 0) FROM ({SKU_CLASSES})
UNION ALL
SELECT 'inventory_alignment', count(*), coalesce(sum(shortfall_tons), 0) FROM ({INVENTORY_ALIGNMENT})
"""
