"""DuckDB SQL reference queries for the backtest jobs."""

from shelfcast.plans.forecasts_sql import FORECAST_SERIES_BASELINES
from shelfcast.plans.inputs_sql import (
    BASELINE_FORECASTS,
    DEMAND_PANEL,
    FILLED_PANEL,
    COMPLETE_WEEK_SALES,
    METRICS,
    UNITS_IN_ORDER,
)

_FOLDS = """
folds AS (
    SELECT fold::INT AS fold, dates[trained] AS train_end, dates[trained + 1] AS test_start,
           dates[trained + 13] AS test_end
    FROM (
        SELECT *, 52 + fold * ((len(dates) - 65) // 4) AS trained
        FROM (SELECT list(DISTINCT date ORDER BY date) AS dates FROM {rows}), range(1, 5) AS f(fold)
    )
)"""

_BACKTEST_PAIRS = f"""{FILLED_PANEL}, {_FOLDS.format(rows="mondays")},
histories AS (
    SELECT fold, train_end, retailer_id, object_id, {UNITS_IN_ORDER} AS ys, 52 AS season,
           13 AS horizon, avg(abs(units_sold)) AS scale
    FROM filled JOIN folds ON date <= train_end GROUP BY 1, 2, 3, 4
), {BASELINE_FORECASTS},
pairs AS (
    SELECT fold, train_end, retailer_id, object_id, model_name, step, date,
           coalesce(units_sold, 0) AS actual, prediction
    FROM (SELECT *, train_end + 7 * step AS date FROM forecasts)
    JOIN filled USING (retailer_id, object_id, date)
)"""

BASELINE_HOLDOUT_LEADERBOARD = f"""
WITH {DEMAND_PANEL},
histories AS (
    SELECT retailer_id, object_id, train_end, {UNITS_IN_ORDER} AS ys, 52 AS season, 13 AS horizon
    FROM (SELECT *, max(date) OVER () - 7 * 13 AS train_end FROM panel)
    WHERE date <= train_end GROUP BY 1, 2, 3
), {BASELINE_FORECASTS},
scores AS (
    SELECT model_name, count(prediction - actual) AS n, {METRICS}
    FROM (SELECT *, train_end + 7 * step AS date FROM forecasts)
    LEFT JOIN (SELECT *, units_sold AS actual FROM panel) USING (retailer_id, object_id, date)
    GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY round(mae, 6) NULLS LAST, model_name))::INT AS rank
FROM scores"""

BACKTEST_FOLDS = f"""
WITH {DEMAND_PANEL}, {_FOLDS.format(rows="panel")}
SELECT folds.*, count(*) FILTER (date <= train_end) AS n_train,
       count(*) FILTER (date > train_end) AS n_test
FROM folds JOIN panel ON date <= test_end GROUP BY 1, 2, 3, 4"""

BACKTEST_PREDICTIONS = f"WITH {_BACKTEST_PAIRS} SELECT * FROM pairs"

ROLLING_BACKTEST_SUMMARY = f"""
WITH {_BACKTEST_PAIRS}
SELECT model_name, fold, train_end, count(*) AS n_test, {METRICS} FROM pairs GROUP BY 1, 2, 3"""

BACKTEST_BY_SEGMENT = f"""
WITH {_BACKTEST_PAIRS},
members AS (
    SELECT retailer_id, object_id, unnest(['retailer', 'object', 'category']) AS level,
           unnest([retailer_id::VARCHAR, object_id::VARCHAR, max(category)]) AS member
    FROM panel GROUP BY 1, 2
)
SELECT model_name, level, member, count(prediction) AS n, {METRICS}
FROM pairs JOIN members USING (retailer_id, object_id) WHERE member IS NOT NULL GROUP BY 1, 2, 3"""

BACKTEST_CUSTOM_MODEL = f"""
WITH {FILLED_PANEL}, {_FOLDS.format(rows="mondays")},
train AS (SELECT *, week(date) AS week FROM filled JOIN folds ON date <= train_end),
test AS (
    SELECT *, week(date) AS week FROM filled JOIN folds ON date BETWEEN test_start AND test_end
),
pairs AS (
    SELECT fold, train_end, coalesce(units_sold, 0) AS actual,
           s * coalesce(w / nullif(a, 0), 1) AS prediction
    FROM test
    LEFT JOIN (SELECT fold, retailer_id, object_id, avg(units_sold) AS s FROM train GROUP BY ALL)
        USING (fold, retailer_id, object_id)
    LEFT JOIN (SELECT fold, week, avg(units_sold) AS w FROM train GROUP BY ALL) USING (fold, week)
    LEFT JOIN (SELECT fold, avg(units_sold) AS a FROM train GROUP BY ALL) USING (fold)
)
SELECT fold, train_end, count(*) AS n_test, {METRICS} FROM pairs GROUP BY 1, 2"""

SEGMENT_RELIABILITY = f"""
WITH {_BACKTEST_PAIRS},
per_fold AS (
    SELECT retailer_id, model_name, fold, {METRICS}
    FROM pairs WHERE prediction IS NOT NULL GROUP BY 1, 2, 3 HAVING bool_or(actual <> 0)
),
scores AS (
    SELECT retailer_id, model_name, count(*)::INT AS n_folds, avg(wape) AS mean_wape,
           stddev(wape) AS std_wape, min(avg(wape)) OVER (PARTITION BY retailer_id) AS least_wape
    FROM per_fold GROUP BY 1, 2
)
SELECT * EXCLUDE (least_wape),
       row_number() OVER (
           PARTITION BY retailer_id ORDER BY mean_wape > least_wape + 1e-6, model_name
       ) = 1 AS is_best
FROM scores"""

BEST_BASELINE_FORECAST = f"""
WITH errors AS (
    WITH {_BACKTEST_PAIRS}
    SELECT retailer_id, object_id, model_name, avg(abs(prediction - actual)) AS backtest_mae,
           min(backtest_mae) OVER (PARTITION BY retailer_id, object_id) AS least_mae
    FROM pairs GROUP BY 1, 2, 3
),
chosen AS (
    SELECT * FROM errors WHERE coalesce(backtest_mae <= least_mae + 1e-6, model_name = 'naive')
    QUALIFY model_name = min(model_name) OVER (PARTITION BY retailer_id, object_id)
)
SELECT retailer_id, object_id, step, date, model_name, backtest_mae, prediction
FROM ({FORECAST_SERIES_BASELINES}) JOIN chosen USING (retailer_id, object_id, model_name)"""

FEEDS_TO_BACKTEST = f"""
WITH {COMPLETE_WEEK_SALES}, {_FOLDS.format(rows="mondays")},
filled AS (
    SELECT target, retailer, item, date, sum(amount)::DOUBLE AS y
    FROM (SELECT * FROM (SELECT DISTINCT target, retailer, item FROM finished), mondays)
    LEFT JOIN finished USING (target, retailer, item, date) GROUP BY ALL
),
histories AS (
    SELECT fold, train_end, target, retailer, item, 52 AS season, 13 AS horizon,
           list(y ORDER BY date) FILTER (y IS NOT NULL) AS ys
    FROM filled JOIN folds ON date <= train_end GROUP BY 1, 2, 3, 4, 5
), {BASELINE_FORECASTS}
SELECT target, retailer, model_name, fold, train_end, count(*) AS n_test, count(prediction) AS n,
       {METRICS}
FROM (SELECT *, train_end + 7 * step AS date FROM forecasts)
JOIN (SELECT *, coalesce(y, 0) AS actual FROM filled) USING (target, retailer, item, date)
GROUP BY 1, 2, 3, 4, 5"""

FORECAST_INTERVALS = f"""
WITH pools AS (
    WITH {_BACKTEST_PAIRS},
    errors AS (
        SELECT model_name, step, (units_sold - prediction) / nullif(scale, 0) AS error
        FROM (SELECT *, train_end + 7 * step AS date FROM forecasts)
        JOIN filled USING (retailer_id, object_id, date)
    )
    SELECT model_name, step, count(error) AS n_errors, quantile_cont(error, [0.1, 0.9]) AS tails
    FROM errors GROUP BY 1, 2
),
scales AS (
    WITH {DEMAND_PANEL}
    SELECT retailer_id, object_id, avg(abs(units_sold)) AS scale FROM panel GROUP BY 1, 2
)
SELECT retailer_id, object_id, model_name, step, date, prediction, n_errors,
       prediction + scale * tails[1] AS lower_bound, prediction + scale * tails[2] AS upper_bound
FROM ({FORECAST_SERIES_BASELINES})
JOIN pools USING (model_name, step) JOIN scales USING (retailer_id, object_id)"""
