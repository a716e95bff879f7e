"""DuckDB SQL reference queries for the report jobs."""

from shelfcast.plans.inputs_sql import DEMAND_PANEL, UNIFIED_SALES

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, facts.dtype, facts.null_count,
           round_even(10000 * facts.null_count / nullif(facts.n_rows, 0), 0) / 100 AS null_pct,
           facts.nunique, if(facts.dtype = 'string', NULL, facts.low) AS min_value,
           if(facts.dtype = 'string', NULL, facts.high) AS max_value
    FROM (
        SELECT struct_pack(
            dtype := replace(lower(typeof(min(COLUMNS(*)))), 'varchar', 'string'),
            n_rows := count(*), null_count := count(*) - count(COLUMNS(*)),
            nunique := count(DISTINCT COLUMNS(*)),
            low := min(COLUMNS(*))::VARCHAR, high := max(COLUMNS(*))::VARCHAR
        ) FROM {table}
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))"""
    for table in ("product_feed", "transaction_feed", "category_feed")
)

EXPLORATION_REPORT = f"""
WITH {DEMAND_PANEL},
totals AS (
    SELECT retailer_id, date, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM panel GROUP BY ALL
)
SELECT *, avg(units_sold) OVER (PARTITION BY retailer_id ORDER BY date ROWS 7 PRECEDING) rolling_8w
FROM totals"""

TARGET_MOMENTS = f"""
WITH {DEMAND_PANEL},
measured AS (
    SELECT 'units_sold' AS target, units_sold::DOUBLE AS y FROM panel
    UNION ALL SELECT 'revenue', revenue::DOUBLE FROM panel
    UNION ALL SELECT unnest(['units_sold', 'revenue']), NULL
),
central AS (
    SELECT target, count(y) AS n, avg(y) AS mean, median(y) AS median, min(y) = max(y) AS flat,
           avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM (SELECT *, y - avg(y) OVER (PARTITION BY target) AS d FROM measured) GROUP BY target
)
SELECT target, n, mean, median,
       CASE WHEN n < 3 THEN NULL WHEN flat THEN 0
            ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN flat THEN 0
            ELSE ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM central"""

TARGET_HISTOGRAM = f"""
WITH {DEMAND_PANEL},
span AS (SELECT min(units_sold)::HUGEINT AS lo, max(units_sold)::HUGEINT AS hi FROM panel),
counts AS (
    SELECT if(hi = lo, 0, least(79, 80 * (units_sold - lo) // (hi - lo))) AS bin, count(*) AS n
    FROM panel, span WHERE units_sold IS NOT NULL GROUP BY 1
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 80 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 80 AS bin_end, coalesce(n, 0) AS n
FROM span, range(80) AS bins(bin) LEFT JOIN counts USING (bin)
WHERE lo IS NOT NULL"""

RETAILER_BOX_STATS = f"""
WITH {UNIFIED_SALES},
boxes AS (
    SELECT retailer, count(qty_sold) AS n, quantile_cont(qty_sold, 0.25) AS q1,
           median(qty_sold) AS median, quantile_cont(qty_sold, 0.75) AS q3
    FROM sales GROUP BY retailer HAVING n > 0
)
SELECT retailer, n, q1, median, q3,
       min(qty_sold) FILTER (qty_sold >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(qty_sold) FILTER (qty_sold <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (qty_sold < q1 - 1.5 * (q3 - q1)) AS n_low,
       count(*) FILTER (qty_sold > q3 + 1.5 * (q3 - q1)) AS n_high
FROM sales JOIN boxes USING (retailer) GROUP BY 1, 2, 3, 4, 5"""

CATEGORY_SALES_TREND = """
SELECT category, date_trunc('week', week_date)::DATE AS date,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, coalesce(sum(revenue), 0) AS revenue
FROM weekly_demand WHERE category IS NOT NULL AND week_date IS NOT NULL GROUP BY ALL"""

TOTAL_SALES_TREND = f"""
WITH {DEMAND_PANEL}
SELECT *, avg(units_sold) OVER (ORDER BY date ROWS 7 PRECEDING) AS rolling_8w
FROM (SELECT date, coalesce(sum(units_sold), 0)::BIGINT AS units_sold FROM panel GROUP BY date)"""

SEASONALITY_YEAR_WEEK = f"""
WITH {DEMAND_PANEL}
SELECT year(date)::INT AS year, week(date)::INT AS week, count(units_sold) AS n,
       avg(units_sold) AS mean_units
FROM panel GROUP BY ALL"""

_WEEK_MEANS = ", ".join(
    f"avg(units_sold) FILTER (week(date) = {week}) AS week_{week}"
    for week in range(1, 54)
)

SEASONALITY_RETAILER_WEEK = f"""
WITH {DEMAND_PANEL} SELECT retailer_id, {_WEEK_MEANS} FROM panel GROUP BY retailer_id"""

PRODUCT_HIERARCHY_TOTALS = """
SELECT date,
       CASE grouping(department_nbr, class_nbr, upc)
           WHEN 7 THEN 'total' WHEN 3 THEN 'department' WHEN 1 THEN 'class' ELSE 'product'
       END AS level,
       department_nbr, class_nbr, upc, coalesce(sum(qty_sold), 0) AS qty_sold,
       coalesce(sum(net_sales), 0) AS net_sales, count(*) AS n_rows
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS date FROM product_feed)
WHERE date IS NOT NULL
GROUP BY date, ROLLUP (department_nbr, class_nbr, upc)"""

UNIT_PRICE_BY_GEOGRAPHY = """
WITH sums AS (
    SELECT state, city, department_desc AS department, count(*) AS n_rows,
           sum(net_sales) FILTER (qty_sold IS NOT NULL) AS sales,
           sum(qty_sold) FILTER (net_sales IS NOT NULL) AS priced_units,
           sum(qty_sold) FILTER (trans_ct IS NOT NULL) AS counted_units,
           sum(trans_ct) FILTER (qty_sold IS NOT NULL) AS transactions
    FROM product_feed
    WHERE state IS NOT NULL AND city IS NOT NULL AND department_desc IS NOT NULL
    GROUP BY ALL
)
SELECT state, city, department, n_rows,
       if(priced_units = 0, 0, sales::DOUBLE / priced_units) AS unit_price,
       if(transactions = 0, 0, counted_units::DOUBLE / transactions) AS units_per_transaction
FROM sums"""
