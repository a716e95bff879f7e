"""Common table expressions shared by the DuckDB reference queries."""

DEMAND_PANEL = """
panel AS (
    SELECT retailer_id, object_id, date_trunc('week', week_date)::DATE AS date,
           max(category) AS category, max(brand) AS brand, max(sales_region) AS sales_region,
           max(channel) AS channel, sum(units_sold)::BIGINT AS units_sold, sum(revenue) AS revenue,
           sum(margin) AS margin, max(price) AS price, max(promo_flag) AS promo_flag,
           max(inventory) AS inventory, count(*) AS n_rows
    FROM weekly_demand
    WHERE retailer_id IS NOT NULL AND object_id IS NOT NULL AND week_date IS NOT NULL
    GROUP BY 1, 2, 3
)"""

FILLED_PANEL = f"""{DEMAND_PANEL},
mondays AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS date FROM panel
),
filled AS (
    SELECT * EXCLUDE (n_rows)
    FROM (SELECT * FROM (SELECT DISTINCT retailer_id, object_id FROM panel), mondays)
    LEFT JOIN panel USING (retailer_id, object_id, date)
)"""

TRANSACTION_DAY = """CASE WHEN transactiondate BETWEEN 10000000 AND 99999999
    THEN try_strptime(transactiondate::VARCHAR, '%Y%m%d')::DATE END"""

UNIFIED_SALES = f"""
sales AS (
    SELECT sale_date AS date, 'DG' AS retailer, store, upc AS product, qty_sold::DOUBLE AS qty_sold,
           net_sales::DECIMAL(38, 5) AS net_sales, NULL::VARCHAR AS category,
           department_desc AS department, city, state
    FROM product_feed
    UNION ALL
    SELECT {TRANSACTION_DAY}, 'SF', storenumber, upcnumber::VARCHAR, itemquantity::DOUBLE,
           totalnetpriceamount, NULL, NULL, NULL, NULL
    FROM transaction_feed
    UNION ALL
    SELECT sale_date, 'WG', store, NULL, cat_qty_sold::DOUBLE, cat_net_sales, category,
           NULL, NULL, NULL
    FROM category_feed
)"""

# Feed rows from complete weeks, unpivoted by target, plus a weekly date spine over their range.
COMPLETE_WEEK_SALES = f"""{UNIFIED_SALES},
finished AS (
    SELECT retailer, store, item, date_trunc('week', date)::DATE AS date,
           unnest(['qty_sold', 'net_sales']) AS target,
           unnest([qty_sold::DECIMAL(38, 5), net_sales]) AS amount
    FROM (
        SELECT *, coalesce(product, category) AS item FROM sales
        WHERE item IS NOT NULL AND date IS NOT NULL
        QUALIFY date_trunc('week', date)::DATE + 6 <= max(date) OVER ()
    )
),
mondays AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS date FROM finished
)"""

CATEGORY_DAYS = """
days AS (
    SELECT store, category, sale_date AS date, sum(cat_qty_sold)::DOUBLE AS qty_sold,
           sum(cat_net_sales) AS net_sales, count(*) AS n_rows
    FROM category_feed
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)"""

# Forecast error metrics, aggregated over rows with an ``actual`` and a ``prediction``.
METRICS = """
    avg(abs(prediction - actual)) AS mae,
    sqrt(avg((prediction - actual) ** 2)) AS rmse,
    100 * avg(abs((prediction - actual) / nullif(actual, 0))) AS mape,
    100 * avg(abs(prediction - actual) / ((abs(actual) + abs(prediction)) / 2 + 1e-6)) AS smape,
    100 * coalesce(sum(abs(prediction - actual)), 0)
        / (coalesce(sum(abs(actual)) FILTER (prediction IS NOT NULL), 0) + 1e-6) AS wape,
    avg(prediction - actual) AS bias"""

# Requires a ``histories`` CTE with each series' list of values ``ys``, ``season`` and ``horizon``.
BASELINE_FORECASTS = """
forecasts AS (
    SELECT * EXCLUDE (ys, season, horizon, smoothed),
           CASE model_name
               WHEN 'naive' THEN ys[-1]
               WHEN 'moving_average' THEN list_avg(list_reverse(ys)[1:4])
               WHEN 'ses' THEN smoothed
               ELSE coalesce(list_reverse(ys)[season - (step - 1) % season], ys[-1])
           END AS prediction
    FROM (
        SELECT *, list_reduce(ys, lambda s, y: 0.3 * y + 0.7 * s) AS smoothed,
               unnest(generate_series(1, horizon))::INT AS step
        FROM histories
    ), (VALUES ('naive'), ('seasonal_naive'), ('moving_average'), ('ses')) AS models(model_name)
)"""

UNITS_IN_ORDER = (
    "list(units_sold::DOUBLE ORDER BY date) FILTER (units_sold IS NOT NULL)"
)

DELIVERED_PAIRS = f"""{DEMAND_PANEL},
pairs AS (
    SELECT panel.*, units_sold AS actual, model_name, origin_date,
           CASE WHEN NOT isnan(prediction) THEN prediction END AS prediction
    FROM planner_forecasts JOIN panel USING (retailer_id, object_id)
    WHERE week_date = date AND model_name IS NOT NULL
)"""

WEEKLY_LAGS = ", ".join(
    f"lag(units_sold::DOUBLE, {k}) OVER timeline AS lag_{k}"
    for k in (1, 2, 4, 8, 12, 26, 52)
)

SERIES_WINDOW = "WINDOW timeline AS (PARTITION BY retailer_id, object_id ORDER BY date)"
