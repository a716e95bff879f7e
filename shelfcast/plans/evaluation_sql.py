"""DuckDB SQL reference queries for the evaluation jobs."""

from shelfcast.plans.inputs_sql import DELIVERED_PAIRS, METRICS

SCORE_FORECASTS = f"""
WITH {DELIVERED_PAIRS},
scores AS (SELECT model_name, count(prediction - actual) AS n, {METRICS} FROM pairs GROUP BY 1)
SELECT *, (row_number() OVER (ORDER BY round(mae, 6) NULLS LAST, model_name))::INT AS rank
FROM scores"""

METRICS_BY_SEGMENT = f"""
WITH {DELIVERED_PAIRS}
SELECT model_name, category, sales_region, count(prediction - actual) AS n, {METRICS}
FROM pairs WHERE category IS NOT NULL AND sales_region IS NOT NULL GROUP BY 1, 2, 3"""

RETAILER_ERROR_RANKING = f"""
WITH {DELIVERED_PAIRS},
errors AS (
    SELECT model_name, retailer_id, count(prediction - actual) AS n,
           avg(abs(prediction - actual)) AS mae, sum(abs(prediction - actual)) AS total
    FROM pairs GROUP BY 1, 2 HAVING n > 0
)
SELECT * EXCLUDE (total),
       coalesce(total / nullif(sum(total) OVER (PARTITION BY model_name), 0), 0) AS error_share,
       row_number() OVER (PARTITION BY model_name ORDER BY round(mae, 6), retailer_id) AS rank
FROM errors"""

FORECAST_VS_ACTUAL = f"""
WITH {DELIVERED_PAIRS}
SELECT model_name, retailer_id, date, count(*) AS n_pairs, avg(actual) AS mean_actual,
       avg(prediction) AS mean_prediction
FROM pairs GROUP BY 1, 2, 3"""

SKILL_OVER_NAIVE_BY_HORIZON = f"""
WITH {DELIVERED_PAIRS},
errors AS (
    SELECT model_name, floor((pairs.date - origin_date) / 7)::INT AS step, count(*) AS n,
           avg(abs(prediction - actual)) AS mae, avg(abs(known.units_sold - actual)) AS naive_mae
    FROM pairs ASOF JOIN (SELECT * FROM panel WHERE units_sold IS NOT NULL) AS known
        ON pairs.retailer_id = known.retailer_id AND pairs.object_id = known.object_id
        AND origin_date >= known.date
    WHERE step >= 1 AND prediction - actual IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, 1 - mae / nullif(naive_mae, 0) AS skill FROM errors"""
