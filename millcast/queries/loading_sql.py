"""DuckDB SQL equivalents of the ``loading`` queries."""

from millcast.settings import SOURCE_TABLES

LANDED_TABLE_SIZES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS n_columns
FROM {table}""" for table in SOURCE_TABLES
)

CLEANING_COUNTS = "\nUNION ALL\n".join(f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_in,
       count(*) AS rows_distinct,
       count(*) - (SELECT least(count(*), 1) FROM {table} WHERE COLUMNS(*) IS NULL) AS rows_clean
FROM (SELECT DISTINCT * FROM {table})""" for table in SOURCE_TABLES)

CONFORMED_DELIVERY = r"""
SELECT CASE WHEN regexp_full_match(trim(d.period_date, ' '),
                                   '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND trim(d.period_date, ' ') NOT LIKE '0000%'
            THEN try_cast(left(trim(d.period_date, ' '), 10) AS DATE) END AS period_date,
       d.plant_id, d.sku_id, coalesce(m.sku_group, 'Unknown') AS sku_group, d.customer_id, d.market_id,
       CASE WHEN regexp_full_match(trim(d.tons, ' '), '-?\d+(\.\d+)?')
            THEN trim(d.tons, ' ')::DOUBLE END AS tons,
       d.price_per_ton, d.lead_time_days, d.promo_flag, d.safety_stock_tons
FROM incoming_orders d
LEFT JOIN (SELECT DISTINCT sku_id, sku_group FROM master_sku) m ON m.sku_id = d.sku_id
"""

MERGED_ORDERS = f"""
WITH batch AS (SELECT * FROM ({CONFORMED_DELIVERY}) WHERE period_date IS NOT NULL)
SELECT * FROM demand_orders o WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.period_date = o.period_date)
UNION ALL
SELECT * FROM batch
"""

DIMENSION_MEMBERS = """
SELECT DISTINCT 'master_sku' AS dimension, sku_id AS id, sku_name AS name, sku_group AS category
FROM master_sku
UNION ALL
SELECT DISTINCT 'master_plant', plant_id, plant_name, region FROM master_plant
"""

ORDER_AUDIT = """
SELECT plant_id,
       CASE WHEN period_date IS NULL THEN 'no_date' WHEN plant_id IS NULL OR sku_id IS NULL THEN 'no_plant_or_sku'
            WHEN year(period_date) NOT BETWEEN 2000 AND 2049 THEN 'outside_calendar'
            WHEN o.tons IS NULL THEN 'no_tons' WHEN sku_id IN (SELECT sku_id FROM master_sku) THEN 'sound'
            ELSE 'unlisted_sku' END AS outcome,
       count(*) AS n_lines, coalesce(sum(o.tons), 0) AS tons
FROM (SELECT * FROM demand_orders EXCEPT SELECT * FROM demand_orders WHERE COLUMNS(*) IS NULL) o
GROUP BY plant_id, outcome
"""
