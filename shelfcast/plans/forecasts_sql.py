"""DuckDB SQL reference queries for the forecast jobs."""

from shelfcast.plans.inputs_sql import (
    BASELINE_FORECASTS,
    CATEGORY_DAYS,
    DEMAND_PANEL,
    FILLED_PANEL,
    SERIES_WINDOW,
    UNIFIED_SALES,
    UNITS_IN_ORDER,
)

_VALUES_IN_ORDER = "list(y::DOUBLE ORDER BY date) FILTER (y IS NOT NULL)"
_FORECAST_WEEK = "(SELECT max(date) FROM panel) + 7 * step AS date"

FORECAST_SERIES_BASELINES = f"""
WITH {DEMAND_PANEL},
histories AS (
    SELECT retailer_id, object_id, {UNITS_IN_ORDER} AS ys, 52 AS season, 13 AS horizon
    FROM panel GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT retailer_id, object_id, model_name, step, {_FORECAST_WEEK}, prediction FROM forecasts"""

FORECAST_ARCHIVE = f"""
WITH {DEMAND_PANEL},
runs AS (SELECT DATE '2024-10-01' + 28 * unnest([0, 1, 2, 3]) AS run_date),
known AS (
    SELECT run_date, retailer_id, object_id, date_trunc('week', week_date)::DATE AS date,
           sum(units_sold) AS units_sold
    FROM weekly_demand JOIN runs ON load_date <= run_date
    WHERE retailer_id IS NOT NULL AND object_id IS NOT NULL AND week_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
histories AS (
    SELECT run_date, retailer_id, object_id, {UNITS_IN_ORDER} AS ys, 52 AS season, 13 AS horizon,
           max(max(date)) OVER (PARTITION BY run_date) AS origin
    FROM known GROUP BY 1, 2, 3
), {BASELINE_FORECASTS},
issued AS (
    SELECT run_date, retailer_id, object_id, model_name, step, origin + 7 * step AS date, prediction
    FROM forecasts
),
earlier AS (SELECT * REPLACE (run_date + 28 AS run_date) FROM issued)
SELECT issued.*, issued.prediction - earlier.prediction AS revision, units_sold AS actual
FROM issued
LEFT JOIN earlier USING (run_date, retailer_id, object_id, model_name, date)
LEFT JOIN panel USING (retailer_id, object_id, date)"""

FEEDS_TO_FORECAST = f"""
WITH {UNIFIED_SALES},
panel AS (
    SELECT retailer, coalesce(product, category) AS item, date_trunc('week', date)::DATE AS date,
           sum(qty_sold) AS y, max(sales.date) AS last_day
    FROM sales WHERE item IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
finished AS (SELECT * FROM panel QUALIFY date + 6 <= max(last_day) OVER ()),
histories AS (
    SELECT retailer, item, {_VALUES_IN_ORDER} AS ys, 52 AS season, 13 AS horizon
    FROM finished GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT retailer, item, model_name, step, (SELECT max(date) FROM finished) + 7 * step AS date,
       prediction
FROM forecasts"""

FORECAST_DAILY_SEASONAL_NAIVE = f"""
WITH {CATEGORY_DAYS},
histories AS (
    SELECT store, category, {_VALUES_IN_ORDER} AS ys, 7 AS season, 28 AS horizon
    FROM (SELECT *, qty_sold AS y FROM days) GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT store, category, step, (SELECT max(date) FROM days) + step AS date, prediction
FROM forecasts WHERE model_name = 'seasonal_naive'"""

FORECAST_STORE_NET_SALES = f"""
WITH {UNIFIED_SALES},
months AS (
    SELECT retailer, store, date_trunc('month', date)::DATE AS date, sum(net_sales) AS y
    FROM sales WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
histories AS (
    SELECT retailer, store, {_VALUES_IN_ORDER} AS ys, 12 AS season, 3 AS horizon
    FROM months GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT retailer, store, model_name, step,
       ((SELECT max(date) FROM months) + to_months(step))::DATE AS date, prediction
FROM forecasts"""

MULTI_LEVEL_FORECAST = f"""
WITH members AS (
    SELECT unnest(['total', 'retailer', 'object', 'category', 'region']) AS level,
           unnest(['all', retailer_id::VARCHAR, object_id::VARCHAR, category, sales_region]) member,
           date_trunc('week', week_date)::DATE AS date, units_sold
    FROM weekly_demand WHERE week_date IS NOT NULL
),
panel AS (
    SELECT level, member, date, sum(units_sold) AS y FROM members WHERE member IS NOT NULL
    GROUP BY ALL
),
histories AS (
    SELECT level, member, {_VALUES_IN_ORDER} AS ys, 52 AS season, 13 AS horizon
    FROM panel GROUP BY 1, 2
), {BASELINE_FORECASTS}
SELECT level, member, model_name, step, {_FORECAST_WEEK}, prediction FROM forecasts"""

TOTAL_DEMAND_BASELINES = f"""
WITH {DEMAND_PANEL},
totals AS (
    SELECT date, coalesce(sum(units_sold), 0)::BIGINT AS y,
           epoch(date) <= (SELECT quantile_cont(epoch(date), 0.8) FROM panel) AS trains
    FROM panel GROUP BY date
),
later AS (SELECT date, y, row_number() OVER (ORDER BY date) AS step FROM totals WHERE NOT trains),
histories AS (
    SELECT {_VALUES_IN_ORDER} AS ys, 52 AS season, (SELECT count(*) FROM later) AS horizon
    FROM totals WHERE trains
), {BASELINE_FORECASTS}
SELECT model_name, forecasts.step, date, y AS actual, prediction
FROM forecasts JOIN later USING (step)"""

CUSTOM_SERIES_FORECASTER = f"""
WITH {DEMAND_PANEL},
steps AS (
    SELECT retailer_id, object_id, {UNITS_IN_ORDER} AS ys, unnest(range(1, 14))::INT AS step
    FROM panel GROUP BY 1, 2
)
SELECT retailer_id, object_id, 'drift' AS model_name, step, {_FORECAST_WEEK},
       ys[-1] + step * (ys[-1] - ys[1]) / nullif(len(ys) - 1, 0) AS prediction
FROM steps"""

DATED_SERIES_FORECASTER = f"""
WITH {DEMAND_PANEL},
known AS (SELECT * FROM panel WHERE units_sold IS NOT NULL),
steps AS (
    SELECT retailer_id, object_id, step::INT AS step
    FROM (SELECT DISTINCT retailer_id, object_id FROM panel), range(1, 14) AS s(step)
),
fitted AS (
    SELECT retailer_id, object_id, arg_max(units_sold, date) AS latest
    FROM known GROUP BY 1, 2 HAVING max(date) - min(date) >= 364
),
means AS (
    SELECT retailer_id, object_id, month(date) AS month, avg(units_sold) AS mean
    FROM known GROUP BY ALL
)
SELECT retailer_id, object_id, 'same_month' AS model_name, step, date,
       CASE WHEN latest IS NOT NULL THEN coalesce(mean, latest) END AS prediction
FROM (SELECT *, month(date) AS month FROM (SELECT *, {_FORECAST_WEEK} FROM steps))
LEFT JOIN fitted USING (retailer_id, object_id)
LEFT JOIN means USING (retailer_id, object_id, month)"""

TUNE_SES_ALPHA = f"""
WITH RECURSIVE {DEMAND_PANEL},
points AS MATERIALIZED (
    SELECT retailer_id, object_id, units_sold::DOUBLE AS y, row_number() OVER timeline AS i,
           count(*) OVER (PARTITION BY retailer_id, object_id) AS n
    FROM panel WHERE units_sold IS NOT NULL {SERIES_WINDOW}
),
walk AS (
    SELECT retailer_id, object_id, i, n, unnest(range(1, 10)) / 10 AS alpha, y AS s,
           0::DOUBLE AS squares
    FROM points WHERE i = 1 AND n >= 2
    UNION ALL
    SELECT retailer_id, object_id, points.i, points.n, alpha, alpha * y + (1 - alpha) * s,
           squares + (y - s) ** 2
    FROM walk JOIN points USING (retailer_id, object_id) WHERE points.i = walk.i + 1
),
contenders AS (
    SELECT retailer_id, object_id, n, alpha, squares / (n - 1) AS mse, s AS prediction
    FROM walk WHERE i = n QUALIFY mse <= min(mse) OVER (PARTITION BY retailer_id, object_id) + 1e-6
)
SELECT * FROM contenders QUALIFY alpha = min(alpha) OVER (PARTITION BY retailer_id, object_id)"""

FORECAST_HOLT_WINTERS = f"""
WITH RECURSIVE {FILLED_PANEL},
running AS (SELECT * FROM filled {SERIES_WINDOW} QUALIFY count(units_sold) OVER timeline > 0),
series AS (
    SELECT retailer_id, object_id, list(units_sold::DOUBLE ORDER BY date) AS ys
    FROM running GROUP BY 1, 2 HAVING count(*) >= 52
),
walk AS (
    SELECT retailer_id, object_id, ys, l, 0::DOUBLE AS b,
           list_transform(ys[1:52], lambda y: coalesce(y - l, 0)) AS seasons
    FROM (SELECT *, list_avg(ys[1:52]) AS l FROM series)
    UNION ALL
    SELECT retailer_id, object_id, ys, coalesce(new_l, l + b),
           coalesce(0.05 * (new_l - l) + 0.95 * b, b),
           list_append(seasons, coalesce(0.2 * (y - new_l) + 0.8 * s, s))
    FROM (
        SELECT *, ys[len(seasons) + 1] AS y, seasons[-52] AS s,
               0.3 * (y - s) + 0.7 * (l + b) AS new_l
        FROM walk WHERE len(seasons) < len(ys)
    )
),
steps AS (
    SELECT *, unnest(range(1, 14))::INT AS step
    FROM (SELECT DISTINCT retailer_id, object_id FROM panel)
)
SELECT retailer_id, object_id, step, {_FORECAST_WEEK},
       l + step * b + seasons[step - 53] AS prediction
FROM steps
LEFT JOIN (SELECT * FROM walk WHERE len(seasons) = len(ys)) USING (retailer_id, object_id)"""

FORECAST_DIFFERENCED_AR = f"""
WITH RECURSIVE {DEMAND_PANEL},
changes AS (
    SELECT retailer_id, object_id, date, units_sold,
           units_sold - lag(units_sold) OVER timeline AS d,
           lag(units_sold) OVER timeline - lag(units_sold, 2) OVER timeline AS before
    FROM panel WHERE units_sold IS NOT NULL {SERIES_WINDOW}
),
fitted AS (
    SELECT retailer_id, object_id, count(before) >= 3 AND min(before) < max(before) AS usable,
           regr_intercept(d, before) AS intercept, regr_slope(d, before) AS slope,
           coalesce(arg_max(d, date), 0)::DOUBLE AS last_change,
           arg_max(units_sold, date)::DOUBLE AS last_value
    FROM (SELECT DISTINCT retailer_id, object_id FROM panel)
    LEFT JOIN changes USING (retailer_id, object_id) GROUP BY 1, 2
),
walk AS (
    SELECT retailer_id, object_id, 0 AS step, if(usable, intercept, 0) AS c,
           if(usable, slope, 0) AS phi, last_change AS d, last_value AS prediction
    FROM fitted
    UNION ALL
    SELECT retailer_id, object_id, step + 1, c, phi, c + phi * d, prediction + c + phi * d
    FROM walk WHERE step < 13
)
SELECT retailer_id, object_id, step, {_FORECAST_WEEK}, c, phi, prediction
FROM walk WHERE step > 0"""
