"""DuckDB SQL equivalents of the ``forecasting`` queries that do not require a fitted model."""

from millcast.queries.features_sql import WEEKLY_DEMAND, WEEKLY_FEATURES

NUMBERED_DEMAND = f"""
SELECT *, row_number() OVER (PARTITION BY plant_id, sku_id ORDER BY period) AS i,
       count(*) OVER (PARTITION BY plant_id, sku_id) AS n
FROM ({WEEKLY_DEMAND})
"""

SERIES_ELIGIBILITY = f"""
SELECT plant_id, sku_id, n AS n_periods, max(period) AS last_period, n * 4 // 5 AS n_train,
       min(period) FILTER (i > n * 4 // 5) AS holdout_start,
       n >= 104 AS trainable, n * 4 // 5 >= 104 AS smoothing_trainable,
       concat_ws(',', if(count(price_per_ton) > 52, 'price_per_ton', NULL),
                      if(count(lead_time_days) > 52, 'lead_time_days', NULL),
                      if(count(promo_flag) > 52, 'promo_flag', NULL),
                      if(count(safety_stock_tons) > 52, 'safety_stock_tons', NULL)) AS usable_drivers,
       5 * greatest(abs(max(tons)), abs(avg(tons))) AS forecast_cap
FROM ({NUMBERED_DEMAND})
GROUP BY plant_id, sku_id, n
"""

POOLED_ROWS = f"""
WITH pooled AS (
    SELECT plant_id, sku_id, period,
           row_number() OVER series > count(*) OVER (PARTITION BY plant_id, sku_id) * 4 // 5 AS is_test,
           tons,
           dense_rank() OVER (ORDER BY plant_id) - 1 AS plant_id_enc,
           dense_rank() OVER (ORDER BY sku_id) - 1 AS sku_id_enc,
           tons_lag_1, tons_lag_2, tons_lag_4, tons_lag_13, tons_lag_52,
           avg(tons) OVER last_4 AS tons_roll_mean_4, stddev_samp(tons) OVER last_4 AS tons_roll_std_4,
           avg(tons) OVER last_13 AS tons_roll_mean_13, stddev_samp(tons) OVER last_13 AS tons_roll_std_13,
           avg(tons) OVER last_52 AS tons_roll_mean_52, stddev_samp(tons) OVER last_52 AS tons_roll_std_52,
           month_sin, month_cos, quarter, price_per_ton, lead_time_days, promo_flag, safety_stock_tons
    FROM ({WEEKLY_FEATURES})
    WINDOW series AS (PARTITION BY plant_id, sku_id ORDER BY period),
           last_4 AS (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
           last_13 AS (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING),
           last_52 AS (series ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER (PARTITION BY plant_id, sku_id) >= 104
)
SELECT * FROM pooled WHERE COLUMNS(*) IS NOT NULL
"""

FOLD_BOUNDS = f"""
WITH lengths AS (SELECT DISTINCT plant_id, sku_id, n FROM ({NUMBERED_DEMAND}) WHERE n >= 104)
SELECT plant_id, sku_id, 0 AS fold, n * 4 // 5 AS n_train, n - n * 4 // 5 AS n_test FROM lengths WHERE n < 107
UNION ALL
SELECT plant_id, sku_id, fold, 104 + fold * stride, stride
FROM (SELECT *, greatest(1, (n - 104) // 4) AS stride, unnest([0, 1, 2]) AS fold FROM lengths WHERE n >= 107)
"""

FOLDS = f"""
SELECT plant_id, sku_id, fold, n_train, n_test,
       max(period) FILTER (i <= n_train) AS train_end, min(period) FILTER (i > n_train) AS test_start,
       max(period) AS test_end, sum(tons) FILTER (i > n_train) AS test_tons
FROM ({FOLD_BOUNDS}) JOIN ({NUMBERED_DEMAND}) USING (plant_id, sku_id)
WHERE i <= n_train + n_test
GROUP BY plant_id, sku_id, fold, n_train, n_test
"""

TRAILING_MEAN_SCORES = f"""
WITH demand AS ({NUMBERED_DEMAND}),
trials AS (SELECT *, unnest([4, 13, 26, 52]) AS window_size FROM ({FOLD_BOUNDS})),
fitted AS (
    SELECT plant_id, sku_id, window_size, fold, n_train, n_test, avg(tons) AS prediction
    FROM trials JOIN demand USING (plant_id, sku_id)
    WHERE i > n_train - window_size AND i <= n_train
    GROUP BY ALL
),
errors AS (
    SELECT plant_id, sku_id, window_size, fold,
           sqrt(avg((prediction - tons) ** 2)) AS rmse, avg(abs(prediction - tons)) AS mae,
           100 * avg(abs((prediction - tons) / nullif(tons, 0))) AS mape
    FROM fitted JOIN demand USING (plant_id, sku_id)
    WHERE i > n_train AND i <= n_train + n_test
    GROUP BY ALL
),
scores AS (
    SELECT plant_id, sku_id, metric, window_size, count(error)::INTEGER AS n_folds, avg(error) AS score
    FROM errors UNPIVOT INCLUDE NULLS (error FOR metric IN (rmse, mae, mape))
    GROUP BY ALL
)
SELECT *, score IS NOT NULL AND row_number() OVER (
           PARTITION BY plant_id, sku_id, metric ORDER BY round(score, 8) NULLS LAST, window_size
       ) = 1 AS is_best
FROM scores
"""

RECURSIVE_BLEND_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT plant_id, sku_id, 0 AS step, max(period) AS period, list(tons ORDER BY period DESC) AS newest_first,
           0::DOUBLE AS tons_lag_1, 0::DOUBLE AS tons_lag_52, 0::DOUBLE AS tons_roll_mean_4,
           0::DOUBLE AS tons_roll_mean_13, 0::DOUBLE AS forecast_tons
    FROM ({WEEKLY_DEMAND}) GROUP BY plant_id, sku_id
    UNION ALL
    SELECT plant_id, sku_id, step + 1, period + 7, list_prepend(next_tons, newest_first),
           last_week, last_year, last_month, last_quarter, next_tons
    FROM (
        SELECT *, newest_first[1] AS last_week, coalesce(newest_first[52], 0) AS last_year,
               list_avg(newest_first[1:4]) AS last_month, list_avg(newest_first[1:13]) AS last_quarter,
               greatest(0, 0.3 * last_week + 0.4 * last_year + 0.2 * last_month + 0.1 * last_quarter)
                   AS next_tons
        FROM steps WHERE step < 52
    )
)
SELECT * EXCLUDE (newest_first) FROM steps WHERE step > 0
"""
