"""DuckDB SQL reference queries for the feature jobs."""

from shelfcast.plans.inputs_sql import (
    DEMAND_PANEL,
    FILLED_PANEL,
    SERIES_WINDOW,
    WEEKLY_LAGS,
)

_CALENDAR = """
    year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
    week(date)::INT AS week, dayofyear(date)::INT AS day_of_year,
    ((date - min(date) OVER ()) // 7)::INT AS week_index, (month(date) >= 10)::INT AS is_q4,
    (month(date) >= 11)::INT AS is_holiday_season"""

_ROLLING = ", ".join(
    [
        f"""{function}(units_sold::DOUBLE)
            OVER (timeline ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) AS rolling_{name}_{k}"""
        for k in (4, 8, 12)
        for name, function in {
            "mean": "avg",
            "std": "stddev",
            "max": "max",
            "min": "min",
        }.items()
    ]
    + [
        f"""(lag(units_sold) OVER timeline - lag(units_sold, {k + 1}) OVER timeline)
            / (abs(lag(units_sold, {k + 1}) OVER timeline) + 1e-6) AS rolling_growth_{k}"""
        for k in (4, 8)
    ]
)

_COMPARISONS = """
    units_sold / (sum(units_sold) OVER (PARTITION BY retailer_id, date) + 1e-6)
        AS object_share_of_retailer,
    (units_sold - avg(units_sold) OVER (PARTITION BY object_id))
        / (coalesce(stddev(units_sold) OVER (PARTITION BY object_id), 1) + 1e-6) AS object_zscore"""

_HIERARCHY = ", ".join(
    f"""CASE WHEN {level} IS NOT NULL THEN avg(lag_1) OVER (PARTITION BY {level}, date) END
        AS {level}_avg_lag1"""
    for level in ("category", "brand")
)

_FEATURE_TABLE = f"""{FILLED_PANEL},
own AS (SELECT *, {_CALENDAR}, {WEEKLY_LAGS}, {_ROLLING} FROM filled {SERIES_WINDOW}),
features AS (SELECT *, {_COMPARISONS}, {_HIERARCHY} FROM own)"""

CALENDAR_FEATURES = f"""
SELECT *, {_CALENDAR}
FROM (
    SELECT store, category, sale_date AS date, cat_qty_sold::DOUBLE AS qty_sold FROM category_feed
)"""

LAG_FEATURES = f"""
WITH {FILLED_PANEL}
SELECT retailer_id, object_id, date, units_sold, {WEEKLY_LAGS} FROM filled {SERIES_WINDOW}"""

MONTHLY_LAG_FEATURES = """
WITH months AS (
    SELECT store, upc, date_trunc('month', sale_date)::DATE AS date, sum(net_sales) AS net_sales
    FROM product_feed
    WHERE sale_date IS NOT NULL AND store IS NOT NULL AND upc IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date FROM months
)
SELECT *, lag(net_sales, 1) OVER w AS lag_1, lag(net_sales, 2) OVER w AS lag_2,
       lag(net_sales, 3) OVER w AS lag_3, lag(net_sales, 6) OVER w AS lag_6,
       lag(net_sales, 12) OVER w AS lag_12
FROM (SELECT * FROM (SELECT DISTINCT store, upc FROM months), calendar)
LEFT JOIN months USING (store, upc, date)
WINDOW w AS (PARTITION BY store, upc ORDER BY date)"""

ROLLING_FEATURES = f"""
WITH {FILLED_PANEL}
SELECT retailer_id, object_id, date, units_sold, {_ROLLING} FROM filled {SERIES_WINDOW}"""

COMPARATIVE_FEATURES = f"""
WITH {DEMAND_PANEL} SELECT retailer_id, object_id, date, units_sold, {_COMPARISONS} FROM panel"""

PAST_ONLY_COMPARATIVE_FEATURES = f"""
WITH {FILLED_PANEL},
lagged AS (SELECT *, {WEEKLY_LAGS} FROM filled {SERIES_WINDOW})
SELECT retailer_id, object_id, date, lag_1,
       lag_1 / (sum(lag_1) OVER (PARTITION BY retailer_id, date) + 1e-6) AS share_lag1,
       (lag_1 - avg(units_sold) OVER earlier)
           / (coalesce(stddev(units_sold) OVER earlier, 1) + 1e-6) AS zscore_lag1
FROM lagged
WINDOW earlier AS (
    PARTITION BY object_id ORDER BY date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)"""

HIERARCHY_FEATURES = f"""
WITH {FILLED_PANEL},
lagged AS (SELECT *, {WEEKLY_LAGS} FROM filled {SERIES_WINDOW})
SELECT retailer_id, object_id, date, category, brand, lag_1, {_HIERARCHY} FROM lagged"""

HOLIDAY_EVENT_FEATURES = f"""
WITH {DEMAND_PANEL},
week_days AS (
    SELECT *, date + unnest(range(7))::INT AS day
    FROM (SELECT DISTINCT sales_region, date FROM panel)
),
applying AS (
    SELECT week_days.*, event_name, start_date,
           day = start_date OR day BETWEEN start_date AND end_date AS covers
    FROM week_days LEFT JOIN holiday_calendar AS event
        ON event.sales_region IS NULL OR event.sales_region = week_days.sales_region
),
weeks AS (
    SELECT sales_region AS region, date AS monday,
           (count(DISTINCT day) FILTER (covers))::INT AS event_days,
           (count(DISTINCT event_name) FILTER (covers))::INT AS n_events,
           (min(start_date - date) FILTER (start_date >= date))::INT AS days_to_next_event
    FROM applying GROUP BY 1, 2
)
SELECT retailer_id, object_id, date, sales_region, units_sold, weeks.* EXCLUDE (region, monday)
FROM panel JOIN weeks ON region IS NOT DISTINCT FROM sales_region AND monday = date"""

_PUBLISHED_SIGNALS = ", ".join(
    f"""(SELECT reading FROM economic_signals AS signal
        WHERE signal_name = '{name}' AND signal.sales_region = panel.sales_region
            AND published_date < date AND month_date IS NOT NULL AND reading IS NOT NULL
        ORDER BY month_date DESC, published_date DESC, reading DESC LIMIT 1) AS {name}"""
    for name in ("price_index", "jobless_rate")
)

ECONOMIC_SIGNAL_FEATURES = f"""
WITH {DEMAND_PANEL}
SELECT retailer_id, object_id, date, sales_region, units_sold, {_PUBLISHED_SIGNALS} FROM panel"""

BUILD_FEATURE_TABLE = f"WITH {_FEATURE_TABLE} SELECT * FROM features"

SUPERVISED_FRAME = f"{BUILD_FEATURE_TABLE} WHERE COLUMNS('^lag_') IS NOT NULL"

DESCRIBE_FEATURES = f"""
WITH engineered AS (
    SELECT COLUMNS(* EXCLUDE (
        retailer_id, object_id, date, category, brand, sales_region, channel, units_sold, revenue,
        margin, price, promo_flag, inventory, one
    ))::DOUBLE
    FROM (SELECT 1 AS one) LEFT JOIN ({SUPERVISED_FRAME}) ON true
)
SELECT feature, count(x) AS n, avg(x) AS mean, stddev(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM engineered UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
GROUP BY feature"""

HOLDOUT_FEATURES_WITH_HISTORY = f"""
WITH {FILLED_PANEL},
own AS (
    SELECT retailer_id, object_id, date, units_sold, {WEEKLY_LAGS}, {_ROLLING}
    FROM filled {SERIES_WINDOW}
)
SELECT * FROM own
WHERE date > (SELECT max(date) - 7 * 12 FROM panel) AND COLUMNS('^lag_') IS NOT NULL"""

_CATEGORICAL_COLUMNS = {
    "retailer_id": "retailer",
    "object_id": "object",
    "category": "category",
    "brand": "brand",
    "sales_region": "region",
}

ENCODE_CATEGORICALS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, label, row_number() OVER (ORDER BY label) - 1 AS code,
           count(*) AS n_rows
    FROM (SELECT coalesce({column}::VARCHAR, 'nan') AS label FROM weekly_demand) GROUP BY label"""
    for column in _CATEGORICAL_COLUMNS
)

_CATEGORICAL_CODES = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({column}::VARCHAR, 'nan')) - 1 AS {name}_code"
    for column, name in _CATEGORICAL_COLUMNS.items()
)

DESIGN_MATRIX = f"""
WITH {_FEATURE_TABLE}
SELECT retailer_id, object_id, date,
       if(epoch(date) <= quantile_cont(epoch(date), 0.8) OVER (), 'train', 'test') AS split,
       coalesce(units_sold, 0)::DOUBLE AS label, {_CATEGORICAL_CODES},
       coalesce(COLUMNS('^(price|promo_flag|inventory)$')::DOUBLE, 0),
       year, quarter, month, week, day_of_year, week_index, is_q4, is_holiday_season,
       coalesce(COLUMNS('^lag_|^rolling_|_avg_lag1$'), 0)
FROM features"""
