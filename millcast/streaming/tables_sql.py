"""DuckDB reference queries for the contents of the streamed tables once all of ``demand_orders`` is ingested."""

DISTINCT_ORDERS = "SELECT * FROM demand_orders EXCEPT SELECT * FROM demand_orders WHERE COLUMNS(*) IS NULL"

WEEKLY_ORDER_TOTALS = f"""
SELECT plant_id, sku_id, date_trunc('week', period_date)::DATE AS period, sum(coalesce(tons, 0)) AS tons,
       count(*) AS n_orders, avg(price_per_ton) AS price_per_ton
FROM ({DISTINCT_ORDERS})
WHERE plant_id IS NOT NULL AND sku_id IS NOT NULL AND period_date IS NOT NULL
GROUP BY ALL
"""

BASELINE_ERROR_PER_PLANT = f"""
SELECT version_id, model_type, plant_id, count(*) AS n_pairs,
       sum(v.forecast_tons) AS forecast_tons, sum(tons) AS actual_tons,
       100 * sum(abs(v.forecast_tons - tons)) / nullif(sum(tons), 0) AS wape_pct,
       100 * (sum(v.forecast_tons) - sum(tons)) / nullif(sum(tons), 0) AS bias_pct
FROM forecast_versions v JOIN ({WEEKLY_ORDER_TOTALS}) USING (plant_id, sku_id, period)
WHERE version_type = 'system' AND v.forecast_tons IS NOT NULL
GROUP BY ALL
"""
