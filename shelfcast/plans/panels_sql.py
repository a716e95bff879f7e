"""DuckDB SQL reference queries for the panel jobs."""

from shelfcast.plans.inputs_sql import (
    CATEGORY_DAYS,
    DEMAND_PANEL,
    FILLED_PANEL,
    SERIES_WINDOW,
    UNIFIED_SALES,
    WEEKLY_LAGS,
)

WEEKLY_PANEL = f"WITH {DEMAND_PANEL} SELECT * FROM panel"

PANEL_STORED_BY_SERIES = f"""
WITH {FILLED_PANEL},
counts AS (SELECT retailer_id, object_id, date, n_rows FROM panel)
SELECT filled.*, coalesce(n_rows, 0) AS n_rows, {WEEKLY_LAGS}
FROM filled LEFT JOIN counts USING (retailer_id, object_id, date) {SERIES_WINDOW}"""

FEEDS_TO_WEEKLY_PANEL = f"""
WITH {UNIFIED_SALES}
SELECT retailer, coalesce(product, category) AS item, date_trunc('week', date)::DATE AS date,
       sum(qty_sold) AS qty_sold, sum(net_sales) AS net_sales, count(*) AS n_rows
FROM sales WHERE item IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2, 3"""

FILL_MISSING_WEEKS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(week_date), max(week_date), INTERVAL 1 DAY))::DATE AS date
    FROM weekly_demand
),
grid AS (
    SELECT * FROM (SELECT DISTINCT retailer_id, object_id FROM weekly_demand), calendar
    WHERE isodow(date) = 1
)
SELECT grid.*, units_sold, revenue, category, week_date IS NULL AS is_added
FROM grid LEFT JOIN weekly_demand AS reported
    ON grid.retailer_id IS NOT DISTINCT FROM reported.retailer_id
    AND grid.object_id IS NOT DISTINCT FROM reported.object_id AND date = week_date"""

FILL_MISSING_DAYS = f"""
WITH {CATEGORY_DAYS},
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days
)
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows)
FROM (SELECT * FROM (SELECT DISTINCT store, category FROM days), calendar)
LEFT JOIN days USING (store, category, date)"""

SUNDAY_WEEK_TOTALS = f"""
WITH {CATEGORY_DAYS},
weeks AS (
    SELECT store, category, date - dayofweek(date)::INT AS date, sum(qty_sold) AS qty_sold,
           sum(net_sales) AS net_sales, count(qty_sold)::INT AS n_days
    FROM days GROUP BY 1, 2, 3
)
SELECT *, date < (SELECT min(date) FROM days) OR date + 6 > (SELECT max(date) FROM days) is_partial
FROM weeks"""

SERIES_COMPLETENESS = """
WITH days AS (
    SELECT store, upc, sale_date, count(qty_sold) AS n_values,
           sale_date - lag(sale_date) OVER (PARTITION BY store, upc ORDER BY sale_date) - 1 AS gap
    FROM product_feed
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND upc IS NOT NULL
    GROUP BY 1, 2, 3
),
spans AS (
    SELECT store, upc, min(sale_date) AS first_date, max(sale_date) AS last_date,
           count(*)::INT AS n_days, (count(*) FILTER (n_values = 0))::INT AS null_days,
           coalesce(max(gap), 0)::INT AS longest_gap
    FROM days GROUP BY 1, 2
)
SELECT store, upc, first_date, last_date,
       len(list_filter(
           generate_series(first_date, last_date, INTERVAL 1 DAY), lambda d: isodow(d) = 7
       ))::INT - 1 AS span_weeks,
       n_days, (last_date - first_date + 1 - n_days)::INT AS missing_days, null_days, longest_gap
FROM spans"""

STORE_REPORTING_CALENDAR = f"""
WITH {UNIFIED_SALES},
days AS (
    SELECT DISTINCT retailer, store, date, true AS reported FROM sales
    WHERE store IS NOT NULL AND date IS NOT NULL
),
stores AS (SELECT retailer, store, min(date) AS opened, max(date) AS closed FROM days GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days
)
SELECT retailer, date, count(*) FILTER (date BETWEEN opened AND closed) AS n_expected,
       count(reported) AS n_reporting, n_expected - n_reporting AS n_silent
FROM (SELECT * FROM stores, calendar) LEFT JOIN days USING (retailer, store, date)
GROUP BY 1, 2"""

_SPLIT_OVERVIEW = """
SELECT split, count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_dates, count(DISTINCT retailer_id) AS n_retailers,
       count(DISTINCT object_id) AS n_objects,
       count(DISTINCT retailer_id || '/' || object_id) AS n_series,
       100 * count(date) / greatest((SELECT count(*) FROM panel), 1) AS row_pct
FROM (VALUES ('all'), ('train'), ('test')) AS splits(split)
LEFT JOIN sided ON split IN ('all', side)
GROUP BY split"""

HOLDOUT_SPLIT_OVERVIEW = f"""
WITH {DEMAND_PANEL},
sided AS (
    SELECT *, if(dense_rank() OVER (ORDER BY date DESC) <= 12, 'test', 'train') AS side FROM panel
) {_SPLIT_OVERVIEW}"""

QUANTILE_SPLIT_OVERVIEW = f"""
WITH {DEMAND_PANEL},
sided AS (
    SELECT *, if(epoch(date) > quantile_cont(epoch(date), 0.8) OVER (), 'test', 'train') AS side
    FROM panel
) {_SPLIT_OVERVIEW}"""
