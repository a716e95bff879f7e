"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from shelfcast.plans.inputs_sql import (
    CATEGORY_DAYS,
    DELIVERED_PAIRS,
    DEMAND_PANEL,
    METRICS,
    UNIFIED_SALES,
    UNITS_IN_ORDER,
)

STREAM_UNIFY_FEEDS = f"WITH {UNIFIED_SALES} SELECT * FROM sales"

STREAM_WEEKLY_TOTALS = f"""
WITH {UNIFIED_SALES}
SELECT product, date_trunc('week', date)::DATE AS date, sum(qty_sold) AS qty_sold,
       sum(net_sales) AS net_sales, count(*) AS n_rows
FROM sales WHERE retailer = 'SF' AND date IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2"""

STREAM_DISTINCT_TRANSACTIONS = """
SELECT DISTINCT * EXCLUDE (filename, filedate, rownumber) FROM transaction_feed"""

STREAM_SMOOTHED_LEVELS = f"""
WITH {DEMAND_PANEL},
histories AS (
    SELECT retailer_id, object_id, count(units_sold) AS n_weeks,
           max(date) FILTER (units_sold IS NOT NULL) AS last_date, {UNITS_IN_ORDER} AS ys
    FROM panel GROUP BY 1, 2
)
SELECT * EXCLUDE (ys), ys[-1] AS naive, list_avg(list_reverse(ys)[1:4]) AS moving_average,
       list_reduce(ys, lambda s, y: 0.3 * y + 0.7 * s) AS ses
FROM histories"""

STREAM_FORECAST_ACCURACY = f"""
WITH {DELIVERED_PAIRS},
scores AS (
    SELECT model_name, date, count(prediction - actual) AS n, {METRICS} FROM pairs GROUP BY 1, 2
)
SELECT model_name, date, n, mae, bias, wape FROM scores WHERE n > 0"""

STREAM_DAILY_ANOMALIES = f"""
WITH {CATEGORY_DAYS},
levels AS (
    SELECT store, category, today.date, today.qty_sold, avg(earlier.qty_sold) AS expected,
           stddev(earlier.qty_sold) AS spread
    FROM (SELECT *, date - 7 * unnest(range(1, 13))::INT AS compared FROM days) AS today
    JOIN days AS earlier USING (store, category)
    WHERE earlier.date = compared GROUP BY 1, 2, 3, 4
)
SELECT *, (qty_sold - expected) / (spread + 1e-6) AS z, if(z > 0, 'spike', 'drop') AS kind
FROM levels WHERE abs(z) > 3"""
