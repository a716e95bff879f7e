"""DuckDB SQL reference queries for the insight jobs."""

from shelfcast.plans.inputs_sql import (
    DEMAND_PANEL,
    FILLED_PANEL,
    COMPLETE_WEEK_SALES,
    SERIES_WINDOW,
)

_TRENDS = """
trends AS (
    SELECT {key}, count(*) AS n_weeks, avg(total) AS mean_units, stddev(total) AS std_units,
           regr_slope(total, (date - DATE '2020-01-06') / 7) AS slope
    FROM (
        SELECT {key}, date, sum(units_sold)::DOUBLE AS total
        FROM panel WHERE units_sold IS NOT NULL GROUP BY ALL
    )
    GROUP BY 1 HAVING n_weeks >= 2
)"""

RETAILER_GROWTH_RANKING = f"""
WITH {DEMAND_PANEL}, {_TRENDS.format(key="retailer_id")}
SELECT retailer_id, n_weeks, mean_units, slope,
       if(mean_units = 0, 0, 100 * 52 * slope / mean_units) AS yearly_growth_pct,
       row_number() OVER (ORDER BY round(slope, 6) DESC, retailer_id) AS rank
FROM trends"""

TOP_TRENDING_OBJECTS = f"""
WITH {DEMAND_PANEL}, {_TRENDS.format(key="object_id")}
SELECT if(slope > 0, 'growing', 'declining') AS direction,
       (row_number() OVER (
           PARTITION BY slope > 0 ORDER BY abs(round(slope, 6)) DESC, object_id
       ))::INT AS rank,
       object_id, n_weeks, slope
FROM trends WHERE round(slope, 6) <> 0 QUALIFY rank <= 20"""

OBJECT_VOLATILITY_RANKING = f"""
WITH {DEMAND_PANEL}, {_TRENDS.format(key="object_id")}
SELECT *, row_number() OVER (ORDER BY round(cv, 6) DESC, object_id) AS rank
FROM (SELECT * EXCLUDE (slope), if(mean_units = 0, 0, std_units / mean_units) AS cv FROM trends)"""

_SEASONAL_EFFECTS = f"""{FILLED_PANEL},
spans AS (
    SELECT retailer_id, object_id, date, units_sold,
           (row_number() OVER timeline - 1) % 52 AS position,
           list(units_sold) OVER (timeline ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) AS span
    FROM filled {SERIES_WINDOW}
),
trended AS (
    SELECT * EXCLUDE (span),
           CASE WHEN len(span) = 53 AND list_count(span) >= 27 THEN list_avg(span || span[2:52]) END
               AS trend
    FROM spans
),
effects AS (
    SELECT *, effect - avg(effect) OVER (PARTITION BY retailer_id, object_id) AS seasonal
    FROM (
        SELECT retailer_id, object_id, position, avg(units_sold - trend) AS effect
        FROM trended GROUP BY ALL
    )
),
parts AS (SELECT * FROM trended JOIN effects USING (retailer_id, object_id, position))"""

SEASONAL_DECOMPOSITION = f"""
WITH {_SEASONAL_EFFECTS}
SELECT retailer_id, object_id, date, units_sold, trend, seasonal,
       units_sold - trend - seasonal AS remainder
FROM parts"""

SEASONALITY_STRENGTH = f"""
WITH {_SEASONAL_EFFECTS}
SELECT retailer_id, object_id, count(d) AS n_weeks,
       CASE WHEN count(d) >= 104 AND var_samp(d) >= 1e-10
            THEN greatest(0, 1 - var_samp(d - effect) / var_samp(d)) END AS strength
FROM (SELECT *, units_sold - trend AS d FROM parts) GROUP BY 1, 2"""

OBJECT_SEASONALITY_RANKING = f"""
WITH one_retailer AS (SELECT * REPLACE (0 * retailer_id AS retailer_id) FROM weekly_demand)
SELECT object_id, n_weeks, strength,
       row_number() OVER (ORDER BY round(strength, 6) DESC, object_id) AS rank
FROM ({SEASONALITY_STRENGTH.replace("weekly_demand", "one_retailer")})
WHERE strength IS NOT NULL"""

SERIES_AUTOCORRELATION = f"""
WITH {DEMAND_PANEL},
pairs AS (
    SELECT later.retailer_id, later.object_id, lag_weeks,
           later.units_sold + 0 * earlier.units_sold AS y, earlier.units_sold + 0 * y AS x
    FROM (SELECT *, unnest([1, 2, 4, 8, 12, 26, 52]) AS lag_weeks FROM panel) AS later
    LEFT JOIN panel AS earlier ON later.retailer_id = earlier.retailer_id
        AND later.object_id = earlier.object_id AND later.date - 7 * lag_weeks = earlier.date
)
SELECT retailer_id, object_id, lag_weeks, count(y) AS n_pairs,
       CASE WHEN min(y) < max(y) AND min(x) < max(x) THEN corr(y, x) END AS correlation
FROM pairs GROUP BY 1, 2, 3"""

_ROLLING_ZSCORES = f"""{FILLED_PANEL},
scored AS (
    SELECT *, (units_sold - expected) / (spread + 1e-6) AS z
    FROM (
        SELECT retailer_id, object_id, date, units_sold,
               avg(units_sold) OVER recent AS expected, stddev(units_sold) OVER recent AS spread
        FROM filled
        WINDOW recent AS (
            PARTITION BY retailer_id, object_id ORDER BY date
            ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
        )
    )
    WHERE z IS NOT NULL
)"""

SERIES_ANOMALIES = f"""
WITH {_ROLLING_ZSCORES} SELECT *, if(z > 0, 'spike', 'drop') AS kind FROM scored WHERE abs(z) > 3"""

ANOMALY_PERIODS = f"""
WITH {_ROLLING_ZSCORES},
dates AS (
    SELECT date, count(*) AS n_scored, count(*) FILTER (z > 3) AS n_spikes,
           count(*) FILTER (z < -3) AS n_drops, (n_spikes + n_drops) / n_scored AS anomaly_share
    FROM scored GROUP BY date
)
SELECT *, (row_number() OVER (ORDER BY anomaly_share DESC, date))::INT AS rank FROM dates"""

FEEDS_TO_INSIGHTS = f"""
WITH {COMPLETE_WEEK_SALES},
sums AS (
    SELECT struct_pack(target, retailer, level, member) AS series, date, sum(amount)::DOUBLE AS y
    FROM (
        SELECT *, unnest(['retailer', 'store', 'item']) AS level,
               unnest(['all', store::VARCHAR, item]) AS member
        FROM finished
    )
    WHERE member IS NOT NULL GROUP BY 1, 2
),
framed AS (
    SELECT series, date, y, (date - DATE '1900-01-01') // 7 AS week,
           list(y) OVER (timeline ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING) AS span,
           list(y) OVER (timeline ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS recent
    FROM (SELECT * FROM (SELECT DISTINCT series FROM sums), mondays)
    LEFT JOIN sums USING (series, date)
    WINDOW timeline AS (PARTITION BY series ORDER BY date)
),
scored AS (
    SELECT series, week, y, (y - list_avg(recent)) / (list_stddev_samp(recent) + 1e-6) AS z,
           if(len(span) = 53 AND list_count(span) >= 27, y - list_avg(span || span[2:52]), NULL) d
    FROM framed
),
members AS (
    SELECT series, count(y) AS n_weeks, avg(y) AS mean_value, regr_slope(y, week) AS slope,
           if(abs(avg(y)) < 1e-10, 0, stddev(y) / avg(y)) AS cv,
           CASE WHEN count(d) >= 104 AND var_samp(d) >= 1e-10
                THEN greatest(0, 1 - var_samp(d - effect) / var_samp(d)) END AS strength,
           count(*) FILTER (z > 3) AS n_spikes, count(*) FILTER (z < -3) AS n_drops
    FROM (SELECT *, avg(d) OVER (PARTITION BY series, week % 52) AS effect FROM scored)
    GROUP BY 1 HAVING n_weeks >= 2
)
SELECT *, row_number() OVER (
           PARTITION BY target, level ORDER BY round(slope, 6) DESC, retailer, member
       ) AS growth_rank
FROM (SELECT unnest(series), * EXCLUDE (series) FROM members)"""
