"""DuckDB reference SQL for the ``features`` queries."""

from collections.abc import Sequence


def build_demand_sql(
    unit: str, grain: str = "plant_id, sku_id", orders: str = "demand_orders"
) -> str:
    """Build SQL that deduplicates orders, then sums tons and averages drivers per grain and day, week or month."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in grain.split(", ")
    )
    return f"""
SELECT {grain}, date_trunc('{unit}', period_date)::DATE AS period, sum(coalesce(tons, 0)) AS tons,
       avg(price_per_ton) AS price_per_ton, avg(lead_time_days) AS lead_time_days,
       avg(promo_flag) AS promo_flag, avg(safety_stock_tons) AS safety_stock_tons
FROM (SELECT DISTINCT * FROM {orders})
WHERE {not_null_filter} AND period_date IS NOT NULL
GROUP BY ALL
"""


def _build_features_sql(
    demand: str,
    lags: Sequence[int],
    windows: Sequence[int],
    date_part: str,
    periods_per_year: int,
) -> str:
    lag_columns = ", ".join(
        f"lag(tons, {lag}) OVER series AS tons_lag_{lag}" for lag in lags
    )
    rolling_columns = ", ".join(
        f"{function}(tons) OVER (series ROWS {size - 1} PRECEDING) AS tons_roll_{name}_{size}"
        for size in windows
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    )
    return f"""
SELECT *, {lag_columns}, {rolling_columns},
       year(period)::INTEGER AS year, {date_part}(period)::INTEGER AS month, quarter(period)::INTEGER AS quarter,
       sin(2 * pi() * {date_part}(period) / {periods_per_year}) AS month_sin,
       cos(2 * pi() * {date_part}(period) / {periods_per_year}) AS month_cos
FROM ({demand})
WINDOW series AS (PARTITION BY plant_id, sku_id ORDER BY period)
"""


WEEKLY_DEMAND = build_demand_sql("week")

GAP_FILLED_WEEKLY_DEMAND = f"""
WITH demand AS ({WEEKLY_DEMAND}),
calendar AS (
    SELECT plant_id, sku_id, unnest(generate_series(min(period), max(period), INTERVAL 7 DAY))::DATE AS period
    FROM demand WHERE period BETWEEN DATE '1999-12-27' AND DATE '2049-12-31' GROUP BY plant_id, sku_id
)
SELECT * REPLACE (coalesce(tons, 0) AS tons) FROM calendar LEFT JOIN demand USING (plant_id, sku_id, period)
"""

WEEKLY_FEATURES = _build_features_sql(
    WEEKLY_DEMAND, (1, 2, 4, 13, 52), (4, 13, 52), "week", 52
)
DENSE_FEATURES = _build_features_sql(
    GAP_FILLED_WEEKLY_DEMAND, (1, 2, 4, 13, 52), (4, 13, 52), "week", 52
)
MONTHLY_FEATURES = _build_features_sql(
    build_demand_sql("month"), (1, 2, 3, 6, 12), (3, 6, 12), "month", 12
)
DAILY_FEATURES = _build_features_sql(
    build_demand_sql("day"), (1, 7, 14, 30, 365), (7, 30, 90), "dayofyear", 365
)

EXTENDED_GRAIN_DEMAND = build_demand_sql(
    "week", "plant_id, sku_group, customer_id, market_id"
)

EXACT_COVERAGE = """
SELECT plant_id, year(period_date)::INTEGER AS year,
       min(period_date) AS first_date, max(period_date) AS last_date,
       count(DISTINCT sku_id) AS n_skus, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT (sku_id, date_trunc('week', period_date))) FILTER (sku_id IS NOT NULL) AS n_series_weeks
FROM demand_orders
WHERE plant_id IS NOT NULL AND period_date IS NOT NULL
GROUP BY ALL
"""
