"""DuckDB reference SQL for the ``accuracy`` queries."""

from millcast.queries.features_sql import WEEKLY_DEMAND
from millcast.queries.plan_sql import with_sku_attributes_sql
from millcast.queries.versions_sql import latest

TRACKED_ACCURACY = f"""
WITH pairs AS (
    SELECT v.*, if(version_type = 'system', forecast_tons, final_forecast_tons) - d.tons AS miss,
           if(miss IS NULL, NULL, d.tons) AS actual
    FROM forecast_versions v JOIN ({WEEKLY_DEMAND}) d USING (plant_id, sku_id, period)
    WHERE version_type IN ('system', 'consensus')
)
SELECT plant_id, sku_id, version_id, snapshot_month, model_type, version_type, count(*) AS n_periods,
       100 * avg(abs(miss / nullif(actual, 0))) AS mape, avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae,
       if(min(actual) < max(actual), 1 - sum(miss * miss) / (var_pop(actual) * count(actual)), NULL) AS r2
FROM pairs GROUP BY ALL
"""

ACCURACY_BY_LEVEL = f"""
SELECT level, level_value, version_type, model_type,
       avg(mape) AS avg_mape, avg(bias) AS avg_bias, avg(rmse) AS avg_rmse, count(*) AS n_grains
FROM (
    SELECT *, unnest(['plant_id', 'market_id', 'sku_group']) AS level,
           unnest([plant_id, market_id, sku_group]) AS level_value
    FROM ({with_sku_attributes_sql(TRACKED_ACCURACY)})
)
GROUP BY ALL
"""

ACCURACY_MEASURE_COLUMNS = """avg(mape) AS avg_mape, avg(bias) AS avg_bias, avg(rmse) AS avg_rmse,
       avg(mae) AS avg_mae, avg(r2) AS avg_r2, count(*) AS evaluations"""

ACCURACY_SCORECARD = f"""
SELECT version_type, model_type, {ACCURACY_MEASURE_COLUMNS} FROM ({TRACKED_ACCURACY}) GROUP BY ALL
"""

RECOMMENDED_MODELS = f"""
SELECT plant_id, sku_id, model_type, mape AS best_mape FROM ({TRACKED_ACCURACY}) WHERE version_type = 'system'
QUALIFY row_number() OVER (PARTITION BY plant_id, sku_id ORDER BY round(mape, 8) NULLS LAST, model_type) = 1
"""

RECOMMENDED_FORECAST = f"""
SELECT plant_id, sku_id, period, model_type, best_mape, avg(final_forecast_tons) AS final_forecast_tons
FROM ({latest("consensus", "system")}) JOIN ({RECOMMENDED_MODELS}) USING (plant_id, sku_id, model_type)
GROUP BY ALL
"""

BLENDED_FORECAST = f"""
WITH baseline AS ({latest("system")}),
records AS (
    SELECT plant_id, sku_id, model_type, avg(mape) AS past_mape FROM ({TRACKED_ACCURACY})
    WHERE version_type = 'system' AND version_id NOT IN (SELECT version_id FROM baseline) GROUP BY ALL
),
models AS (
    SELECT plant_id, sku_id, period, model_type, avg(forecast_tons) AS model_tons
    FROM baseline WHERE forecast_tons IS NOT NULL GROUP BY ALL
),
merits AS (
    SELECT *, coalesce(1 / (1 + past_mape) ** 2, if(count(past_mape) OVER week = 0, 1, 0)) AS merit
    FROM models LEFT JOIN records USING (plant_id, sku_id, model_type)
    WINDOW week AS (PARTITION BY plant_id, sku_id, period)
)
SELECT plant_id, sku_id, period, model_type, model_tons, past_mape, merit / sum(merit) OVER week AS weight,
       sum(merit * model_tons) OVER week / sum(merit) OVER week AS ensemble_tons
FROM merits WINDOW week AS (PARTITION BY plant_id, sku_id, period)
"""

ERROR_BY_LEAD = f"""
SELECT model_type, floor((period - date_trunc('week', snapshot_month)::DATE) / 7)::INTEGER AS lead,
       count(*) AS n_pairs, 100 * sum(abs(forecast_tons - tons)) / nullif(sum(tons), 0) AS wape_pct,
       100 * sum(forecast_tons - tons) / nullif(sum(tons), 0) AS bias_pct
FROM forecast_versions JOIN ({WEEKLY_DEMAND}) USING (plant_id, sku_id, period)
WHERE version_type = 'system' AND forecast_tons IS NOT NULL
GROUP BY ALL
"""

CONSENSUS_VALUE_ADDED = f"""
WITH means AS (
    SELECT version_type, version_id, parent_version_id, plant_id, sku_id, period, model_type,
           avg(final_forecast_tons) AS forecast
    FROM forecast_versions WHERE final_forecast_tons IS NOT NULL GROUP BY ALL
)
SELECT c.version_id, c.parent_version_id, model_type, count(*) AS n_pairs,
       100 * sum(abs(b.forecast - tons)) / nullif(sum(tons), 0) AS baseline_wape_pct,
       100 * sum(abs(c.forecast - tons)) / nullif(sum(tons), 0) AS consensus_wape_pct,
       baseline_wape_pct - consensus_wape_pct AS value_added_pct
FROM means c
JOIN means b USING (plant_id, sku_id, period, model_type)
JOIN ({WEEKLY_DEMAND}) USING (plant_id, sku_id, period)
WHERE c.version_type = 'consensus' AND b.version_type = 'system' AND b.version_id = c.parent_version_id
GROUP BY c.version_id, c.parent_version_id, model_type
"""

PREDICTION_INTERVALS = f"""
WITH means AS (
    SELECT plant_id, sku_id, period, model_type, avg(forecast_tons) AS forecast_tons,
           version_id IN (SELECT version_id FROM ({latest("system")})) AS is_latest
    FROM forecast_versions WHERE version_type = 'system' AND forecast_tons IS NOT NULL
    GROUP BY version_id, plant_id, sku_id, period, model_type
),
misses AS (
    SELECT plant_id, sku_id, model_type, abs(tons / forecast_tons - 1) AS miss
    FROM means JOIN ({WEEKLY_DEMAND}) USING (plant_id, sku_id, period)
    WHERE NOT is_latest AND forecast_tons <> 0
),
own AS (
    SELECT plant_id, sku_id, model_type, count(*) AS n, quantile_cont(miss, 0.8) AS own_miss FROM misses GROUP BY ALL
),
pooled AS (
    SELECT model_type, ceil(round(100 * quantile_disc(miss, 0.8), 6)) / 100 AS pooled_miss FROM misses GROUP BY ALL
),
margins AS (
    SELECT *, abs(forecast_tons) * CASE WHEN n >= 10 THEN own_miss ELSE pooled_miss END AS margin
    FROM means LEFT JOIN own USING (plant_id, sku_id, model_type) LEFT JOIN pooled USING (model_type) WHERE is_latest
)
SELECT plant_id, sku_id, period, model_type, forecast_tons,
       CASE WHEN forecast_tons BETWEEN 0 AND margin THEN 0 ELSE forecast_tons - margin END AS low_tons,
       forecast_tons + margin AS high_tons, coalesce(n, 0) AS n_pairs,
       CASE WHEN n >= 10 THEN 'series' WHEN margin IS NOT NULL THEN 'model' END AS basis
FROM margins
"""
