"""Test data profiling, distributions, trends, seasonality and anomaly detection."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from shelfcast.operators import anomalies, distribution, profiling, seasonality, trends
from shelfcast.plans import reports, reports_sql
from shelfcast.plans.inputs_sql import TRANSACTION_DAY
from tests.support import (
    SPEC,
    column,
    connect_duckdb,
    create_df,
    monday,
    sample_dir,
    collect_sorted,
    create_weekly_panel,
)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_profile_computes_min_and_max_using_column_type(spark):
    df = create_df(
        spark,
        "n bigint, money decimal(9,2), text string, x double, day date",
        [(9, Decimal("-1.50"), "", float("nan"), None), (10, None, "b", 2.5, None)] * 2,
    )
    assert collect_sorted(profiling.profile_columns(df)) == [
        ("day", "date", 4, 100.0, 0, None, None),
        ("money", "decimal(9,2)", 2, 50.0, 1, "-1.50", "-1.50"),
        ("n", "bigint", 0, 0.0, 2, "9", "10"),
        ("text", "string", 0, 0.0, 2, None, None),
        ("x", "double", 2, 50.0, 1, "2.5", "2.5"),
    ]


def test_profile_rounds_half_to_even(spark):
    df = spark.range(4000).selectExpr(
        "nullif(id, 0) as one", "if(id < 3, null, id) as three"
    )
    assert column(profiling.profile_columns(df), "null_pct", "column_name") == [
        0.02,
        0.08,
    ]


def test_profile_handles_empty_table(spark):
    empty_df = create_df(spark, "day date", [(date(2024, 1, 1),)]).where("day is null")
    assert collect_sorted(profiling.profile_columns(empty_df)) == [
        ("day", "date", 0, None, 0, None, None)
    ]
    assert collect_sorted(profiling.estimate_profile(empty_df)) == [("day", 0, 0, 0)]


def test_approx_profile_is_within_tolerance(spark):
    data_dir = sample_dir("sf0.01")
    exact = sorted(
        connect_duckdb(data_dir).sql(reports_sql.FEED_COLUMN_PROFILE).fetchall()
    )
    estimated = collect_sorted(
        reports.approx_feed_profile(spark, data_dir).drop("n_rows")
    )
    assert estimated == [(row[0], row[1], row[3], close_to(row[5])) for row in exact]


def test_approx_active_entities_are_within_tolerance(spark, dirty_dir):
    exact = connect_duckdb(dirty_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT storenumber), count(DISTINCT upcnumber),
               count(DISTINCT poscardnumber), count(DISTINCT transactionkey)
        FROM (SELECT *, {TRANSACTION_DAY} AS day FROM transaction_feed),
             unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS periods(period)
        WHERE day IS NOT NULL GROUP BY 1 ORDER BY 1""")
    assert collect_sorted(reports.approx_active_entities(spark, dirty_dir)) == [
        (period, n_rows, *map(close_to, counts))
        for period, n_rows, *counts in exact.fetchall()
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = sample_dir("sf0.01")
    demand = connect_duckdb(data_dir).sql("SELECT * FROM weekly_demand").df()
    estimates = reports.approx_demand_quantiles(spark, data_dir).collect()
    assert len(estimates) == demand.sales_region.nunique() * 2 * 5
    for row in estimates:
        values = demand.loc[
            demand.sales_region == row.sales_region, row.target
        ].dropna()
        assert row.n == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * row.n - 1


def test_moments_are_bias_corrected_and_require_minimum_sample_size(spark):
    rows = [
        (1, 5, 1, None),
        (2, 5, 2, None),
        (3, 5, 6, None),
        (4, 5, None, None),
        (10, 5, None, None),
    ]
    df = create_df(spark, "a int, flat int, three int, void int", rows)
    assert [
        row[1:] for row in collect_sorted(distribution.moments(df, df.columns))
    ] == [
        pytest.approx((5, 4, 3, 1.697056, 3.152)),
        (5, 5, 5, 0, 0),
        pytest.approx((3, 3, 2, 1.457863, None)),
        (0, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("ddl", "values", "counts"),
    [
        ("x bigint", [0, 2**61 - 1, 2**61, 2**62, None], [1, 1, 1, 1]),
        ("x bigint", [-(2**63), 2**63 - 1], [1, 0, 0, 1]),
        ("x double", [0.0, 0.3, 1.0, float("nan")], [1, 1, 0, 1]),
        ("x bigint", [5, 5], [2, 0, 0, 0]),
        ("x bigint", [None], []),
    ],
)
def test_histogram_edges(spark, ddl, values, counts):
    bins_df = distribution.histogram(
        create_df(spark, ddl, [(value,) for value in values]), "x", 4
    )
    assert column(bins_df, "n", "bin") == counts


def test_trend_slopes_account_for_gaps(spark):
    df = create_weekly_panel(
        spark,
        {"up": [0, ..., ..., 6], "down": [9, None, 1], "flat": [4, 4], "one": [3]},
    )
    assert [
        row[:3] + row[4:]
        for row in collect_sorted(trends.strongest_trends(df, SPEC, 5))
    ] == [
        ("declining", 1, "down", pytest.approx(-4)),
        ("growing", 1, "up", pytest.approx(2)),
    ]


@pytest.mark.parametrize("pattern", [[3, -1, 0, -2], [4, -1, -3]], ids=["even", "odd"])
def test_decomposition_recovers_synthetic_trend_and_seasonality(spark, pattern):
    season_length = len(pattern)
    values = [10 + 0.5 * week + pattern[week % season_length] for week in range(20)]
    df = create_weekly_panel(spark, {"a": values})
    rows = seasonality.decompose(df, SPEC, season_length).orderBy("date").collect()
    assert [row.seasonal for row in rows] == pytest.approx((pattern * 7)[:20], abs=1e-9)
    assert [row.trend for row in rows[2:-2]] == pytest.approx(
        10 + 0.5 * np.arange(2, 18)
    )
    assert rows[0].trend is None and rows[-1].remainder is None
    assert seasonality.seasonal_strength(
        df, SPEC, season_length
    ).first().strength == pytest.approx(1)


def test_autocorrelation_uses_calendar_lags_and_is_null_for_constant_series(spark):
    df = create_weekly_panel(
        spark, {"swing": [1, 5, 1, ..., 1, 5], "flat": [2, 2, 2, 2]}
    )
    assert collect_sorted(seasonality.autocorrelation(df, SPEC, [1, 9])) == [
        ("flat", 1, 3, None),
        ("flat", 9, 0, None),
        ("swing", 1, 3, pytest.approx(-1)),
        ("swing", 9, 0, None),
    ]


def test_anomaly_lookback_window_uses_calendar_weeks(spark):
    df = create_weekly_panel(
        spark,
        {"drop": [10, 10, 9], "paused": [10, 11, ..., ..., 90], "spike": [9, 11, 40]},
    )
    anomalies_df = anomalies.find_anomalies(df, SPEC, periods=3).select(
        "series", "date", "kind"
    )
    assert collect_sorted(anomalies_df) == [
        ("drop", monday(2), "drop"),
        ("spike", monday(2), "spike"),
    ]


def test_exploration_report_writes_profile_for_every_column(spark, dirty_dir, tmp_path):
    reports.exploration_report(spark, dirty_dir, str(tmp_path))
    profile_df = spark.read.parquet(f"{tmp_path}/reports/column_profile")
    source = connect_duckdb(dirty_dir).sql("FROM weekly_demand").to_arrow_table()
    expected = {name: source[name].null_count for name in source.column_names}
    assert dict(profile_df.select("column_name", "null_count").collect()) == expected
