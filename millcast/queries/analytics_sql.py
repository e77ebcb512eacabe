"""DuckDB reference SQL for the ``analytics`` queries."""

from millcast.queries.features_sql import WEEKLY_DEMAND, WEEKLY_FEATURES
from millcast.queries.plan_sql import PLANNED_TONS, with_sku_attributes_sql
from millcast.queries.versions_sql import latest

WEEKLY_SIGNALS = """
SELECT period, avg(construction_index) AS construction_index, avg(interest_rate) AS interest_rate,
       avg(inflation_rate) AS inflation_rate, avg(tariff_rate) AS tariff_rate
FROM (SELECT DISTINCT * FROM external_signals) GROUP BY period
"""

ENRICHED_FEATURES = (
    f"SELECT * FROM ({WEEKLY_FEATURES}) LEFT JOIN ({WEEKLY_SIGNALS}) USING (period)"
)

SIGNAL_CORRELATIONS = f"""
WITH readings AS (
    SELECT * FROM ({WEEKLY_SIGNALS})
    UNPIVOT (reading FOR signal IN (construction_index, interest_rate, inflation_rate, tariff_rate))
)
SELECT plant_id, sku_id, signal, count(*) AS n_obs,
       if(max(tons) > min(tons) AND max(reading) - min(reading) > 1e-12, corr(tons, reading), NULL)
           AS correlation,
       abs(correlation) AS abs_correlation
FROM ({WEEKLY_DEMAND}) JOIN readings USING (period)
GROUP BY plant_id, sku_id, signal HAVING count(*) >= 52
"""

TOP_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY round(abs_correlation, 8) DESC, plant_id, sku_id, signal)::INTEGER
           AS position,
       plant_id, sku_id, signal, n_obs, correlation
FROM ({SIGNAL_CORRELATIONS}) WHERE correlation IS NOT NULL ORDER BY 1 LIMIT 10
"""

SCENARIO_FORECASTS = f"""
WITH baseline AS ({with_sku_attributes_sql(f"SELECT * EXCLUDE (market_id) FROM ({latest('system')})")}),
rules AS (
    SELECT *, filter_type IN ('plant_id', 'sku_id', 'model_type', 'market_id', 'sku_group')
              AND filter_value <> '' AS counts
    FROM scenario_definitions WHERE scenario_name IS NOT NULL
),
scenarios AS (
    SELECT scenario_name,
           coalesce(list(filter_type || '=' || filter_value) FILTER (counts AND include), []) AS included,
           coalesce(list(filter_type || '=' || filter_value) FILTER (counts AND include IS NOT TRUE), [])
               AS excluded,
           count(DISTINCT filter_type) FILTER (counts AND include) AS n_restricted
    FROM rules GROUP BY scenario_name
),
described AS (
    SELECT *, ['plant_id=' || plant_id, 'sku_id=' || sku_id, 'model_type=' || model_type,
               'market_id=' || market_id, 'sku_group=' || sku_group] AS traits
    FROM baseline
)
SELECT scenario_name, plant_id, sku_id, period, model_type, market_id, sku_group, forecast_tons
FROM described JOIN scenarios
ON NOT list_has_any(traits, excluded) AND len(list_intersect(traits, included)) = n_restricted
"""

SCENARIO_TOTALS = f"""
SELECT scenario_name, coalesce(sum(forecast_tons), 0) AS total_tons, count(forecast_tons) AS n_rows
FROM (SELECT DISTINCT scenario_name FROM scenario_definitions WHERE scenario_name IS NOT NULL)
LEFT JOIN ({SCENARIO_FORECASTS}) USING (scenario_name)
GROUP BY ALL
"""

SKU_CLASSES = f"""
WITH demand AS ({WEEKLY_DEMAND}),
skus AS (
    SELECT sku_id, sum(tons) AS total_volume, avg(tons) AS demand_mean, stddev_samp(tons) AS demand_std,
           count(DISTINCT period) AS n_active_periods
    FROM demand GROUP BY sku_id
),
measured AS (
    SELECT *, sum(total_volume) OVER (ORDER BY round(total_volume, 6) DESC, sku_id)
              / nullif(sum(total_volume) OVER (), 0) AS cumulative_pct,
           coalesce(demand_std / nullif(demand_mean, 0), 999) AS cv
    FROM skus
)
SELECT sku_id, total_volume, cumulative_pct,
       CASE WHEN round(cumulative_pct, 9) <= 0.8 THEN 'A' WHEN round(cumulative_pct, 9) <= 0.95 THEN 'B'
            ELSE 'C' END AS abc_class,
       CASE abc_class WHEN 'A' THEN 'runner' WHEN 'B' THEN 'repeater' ELSE 'stranger' END AS rrs_class,
       demand_mean, demand_std, cv,
       CASE WHEN round(cv, 9) <= 0.5 THEN 'X' WHEN round(cv, 9) <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class,
       abc_class || xyz_class AS combined_class, n_active_periods,
       n_active_periods / (SELECT count(DISTINCT period) FROM demand) AS frequency_pct
FROM measured
"""

CLASS_DISTRIBUTION = f"""
SELECT scheme, class_name, count(*) AS n_skus,
       row_number() OVER (PARTITION BY scheme ORDER BY count(*) DESC, class_name)::INTEGER AS position
FROM (
    SELECT unnest(['abc', 'xyz', 'combined']) AS scheme,
           unnest([abc_class, xyz_class, combined_class]) AS class_name
    FROM ({SKU_CLASSES})
)
GROUP BY scheme, class_name
"""

INVENTORY_ALIGNMENT = f"""
WITH plan AS ({PLANNED_TONS}),
needs AS (
    SELECT plant_id, sku_id, sum(planned) AS needed FROM plan
    WHERE period - (SELECT min(period) FROM plan) < 21 GROUP BY ALL
),
stock AS (
    SELECT plant_id, sku_id, sum(on_hand_tons) AS held FROM (SELECT DISTINCT * FROM inventory_finished_goods)
    WHERE plant_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL
)
SELECT plant_id, sku_id, coalesce(held, 0) AS current_inventory, coalesce(needed, 0) AS demand_3m,
       CASE WHEN demand_3m > 0 THEN 3 * current_inventory / demand_3m WHEN current_inventory > 0 THEN 99
            ELSE 0 END AS coverage_months,
       CASE WHEN round(coverage_months, 9) < 1 THEN 'stock_out_risk'
            WHEN round(coverage_months, 9) > 6 THEN 'overbuild' ELSE 'healthy' END AS risk_flag,
       greatest(0, current_inventory - demand_3m) AS excess_tons,
       greatest(0, demand_3m - current_inventory) AS shortfall_tons
FROM needs FULL JOIN stock USING (plant_id, sku_id)
"""

INVENTORY_RISK_TOTALS = f"""
SELECT risk_flag, count(*) AS n_items, sum(excess_tons) AS total_excess_tons,
       sum(shortfall_tons) AS total_shortfall_tons
FROM ({INVENTORY_ALIGNMENT}) GROUP BY ALL
"""

NET_REQUIREMENTS = f"""
WITH RECURSIVE plan AS (
    SELECT plant_id, sku_id, period, coalesce(planned, 0) AS tons,
           row_number() OVER (PARTITION BY plant_id, sku_id ORDER BY period) AS step
    FROM ({PLANNED_TONS})
),
ledger AS (
    SELECT plant_id, sku_id, 0::BIGINT AS step, NULL::DATE AS period, 0::DOUBLE AS planned_tons,
           0::DOUBLE AS net_requirement_tons, coalesce(sum(on_hand_tons), 0) AS closing_stock_tons
    FROM plan LEFT JOIN (SELECT DISTINCT * FROM inventory_finished_goods) USING (plant_id, sku_id)
    WHERE plan.step = 1 GROUP BY plant_id, sku_id
    UNION ALL
    SELECT p.plant_id, p.sku_id, p.step, p.period, p.tons,
           greatest(p.tons - l.closing_stock_tons, 0), greatest(l.closing_stock_tons - p.tons, 0)
    FROM ledger l JOIN plan p ON p.plant_id = l.plant_id AND p.sku_id = l.sku_id AND p.step = l.step + 1
)
SELECT * EXCLUDE (step) FROM ledger WHERE step > 0
"""
