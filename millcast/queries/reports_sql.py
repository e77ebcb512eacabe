"""DuckDB SQL equivalents of the ``reports`` queries."""

from millcast.queries.features_sql import WEEKLY_DEMAND
from millcast.queries.plan_sql import LINE_LOAD
from millcast.queries.versions_sql import STACKED_LAYERS

_DIMENSION_JOINS = """LEFT JOIN (SELECT DISTINCT plant_id, region FROM master_plant) USING (plant_id)
LEFT JOIN (SELECT DISTINCT sku_id, sku_group FROM master_sku) USING (sku_id)"""

ACTUALS_VS_FORECAST = f"""
SELECT plant_id, sku_id, period, model_type, version_type, version_id, forecast_tons, tons AS actual_tons,
       abs(forecast_tons - tons) AS abs_error, abs_error / nullif(tons, 0) AS pct_error,
       forecast_tons - tons AS variance, forecast_tons IS NOT NULL AND tons IS NULL AS is_future,
       DATE '2024-04-01' AS snapshot_date
FROM forecast_versions FULL JOIN ({WEEKLY_DEMAND}) USING (plant_id, sku_id, period)
"""

WATERFALL = f"""
SELECT plant_id, sku_id, period, model_type, snapshot_month, forecast_tons AS baseline_tons,
       delta AS override_delta_tons, factor AS market_scale_factor, consensus AS consensus_tons,
       tons AS actual_tons
FROM ({STACKED_LAYERS}) LEFT JOIN ({WEEKLY_DEMAND}) USING (plant_id, sku_id, period)
"""

REPORTING_MEASURE_COLUMNS = """sum(actual_tons) AS total_actual_tons, sum(variance) AS total_variance,
       100 * sum(abs_error) / nullif(sum(actual_tons), 0) AS wape_pct,
       100 * sum(variance) / nullif(sum(actual_tons), 0) AS bias_pct, 100 - wape_pct AS accuracy_pct,
       sum(forecast_tons) FILTER (is_future) AS future_forecast_tons"""

WATERFALL_MEASURE_COLUMNS = """sum(baseline_tons) AS baseline_total,
       sum(override_delta_tons) AS sales_override_total, sum(consensus_tons) AS consensus_total,
       sum(actual_tons) AS actual_total,
       100 * (consensus_total - baseline_total) / nullif(baseline_total, 0) AS net_adjustment_pct"""

CAPACITY_MEASURE_COLUMNS = """sum(lineal_feet) AS total_lineal_feet,
       sum(production_hours) AS total_production_hours"""

REPORTING_MEASURES = f"""
SELECT version_type, model_type, region, sku_group, {REPORTING_MEASURE_COLUMNS}
FROM ({ACTUALS_VS_FORECAST}) {_DIMENSION_JOINS}
GROUP BY version_type, model_type, region, sku_group
"""

WATERFALL_MEASURES = f"""
SELECT model_type, region, sku_group, {WATERFALL_MEASURE_COLUMNS}
FROM ({WATERFALL}) {_DIMENSION_JOINS}
GROUP BY model_type, region, sku_group
"""

CAPACITY_MEASURES = f"""
SELECT region, sku_group, period, {CAPACITY_MEASURE_COLUMNS}
FROM ({LINE_LOAD}) {_DIMENSION_JOINS}
GROUP BY region, sku_group, period
"""

PERIOD_PREDICTIONS = f"""
WITH waterfall AS ({WATERFALL}),
models AS (
    SELECT model_type, sum(baseline_tons) AS model_baseline_tons,
           row_number() OVER (ORDER BY round(sum(baseline_tons), 3) DESC NULLS LAST, model_type)::INTEGER
               AS model_position
    FROM waterfall GROUP BY model_type
),
weeks AS (
    SELECT model_type, period, sum(baseline_tons) AS baseline_tons,
           sum(override_delta_tons) AS override_delta_tons, sum(consensus_tons) AS consensus_tons
    FROM waterfall GROUP BY ALL
)
SELECT * FROM weeks JOIN models USING (model_type)
"""

LAYER_TABLE = f"""
SELECT row_number() OVER (ORDER BY model_type, period, plant_id, sku_id, baseline_tons NULLS FIRST)
           AS position, *
FROM (
    SELECT model_type, period, plant_id, sku_id, baseline_tons, override_delta_tons, market_scale_factor,
           sum(consensus_tons) AS consensus_tons
    FROM ({WATERFALL}) GROUP BY ALL
)
"""

MODEL_EVALUATION = f"""
SELECT view, label, is_future, sum(forecast_tons) AS forecast_tons, sum(actual_tons) AS actual_tons,
       count(*) AS n_rows
FROM (
    SELECT *, unnest(['period', 'model_type']) AS view, unnest([period::VARCHAR, model_type]) AS label
    FROM ({ACTUALS_VS_FORECAST})
)
GROUP BY ALL
"""

EVALUATION_DETAIL = f"""
SELECT *, 100 * abs_error / nullif(actual_tons, 0) AS wape_pct,
       100 * variance / nullif(actual_tons, 0) AS bias_pct
FROM (
    SELECT model_type, plant_id, sku_id, period, is_future, sum(forecast_tons) AS forecast_tons,
           sum(actual_tons) AS actual_tons, sum(variance) AS variance, sum(abs_error) AS abs_error
    FROM ({ACTUALS_VS_FORECAST}) GROUP BY ALL
)
"""

SLICER_OPTIONS = f"""
SELECT slicer, choice, count(*) AS n_rows
FROM (
    SELECT unnest(['model_type', 'plant_id', 'sku_id', 'period', 'is_future']) AS slicer,
           unnest([model_type, plant_id, sku_id, period::VARCHAR, is_future::VARCHAR]) AS choice
    FROM ({ACTUALS_VS_FORECAST})
)
GROUP BY ALL
"""
