"""Test changepoints, robust STL decomposition and ESD outliers against brute-force references."""

import math
from functools import cache

import numpy as np
import pytest

from shelfcast.models.changepoints import find_changepoints, trend_segments
from shelfcast.models.stl import StlConfig, decompose_stl
from shelfcast.operators.anomalies import find_anomalies
from shelfcast.operators.outliers import EsdTest, find_outliers, student_t_quantile
from shelfcast.plans import insights
from shelfcast.plans.inputs_sql import DEMAND_PANEL
from shelfcast.plans.insights_sql import SEASONAL_DECOMPOSITION
from tests.support import (
    SPEC,
    column,
    connect_duckdb,
    monday,
    physical_plan,
    sample_dir,
    collect_sorted,
    create_weekly_panel,
    load_weekly_values,
)

KEYS = ["retailer_id", "object_id"]


def linear_fit_sse(x, y):
    @cache
    def segment_sse(start, end):
        dx, dy = (arr[start:end] - arr[start:end].mean() for arr in (x, y))
        return dy @ dy - (dx @ dy) ** 2 / (dx @ dx)

    return segment_sse


def enumerate_segmentations(start, n, min_size):
    yield [start, n]
    for changepoint in range(start + min_size, n - min_size + 1):
        yield from (
            [start, *rest] for rest in enumerate_segmentations(changepoint, n, min_size)
        )


@pytest.mark.parametrize("least", [2, 3, 5])
@pytest.mark.parametrize("penalty", [0.02, 0.3, 3])
def test_changepoints_match_exhaustive_search(least, penalty):
    rng = np.random.default_rng(least)
    for _ in range(25):
        series = rng.normal(size=8 + 4 * least).cumsum() + 1e6
        series[rng.random(len(series)) < 0.15] = np.nan
        x = np.flatnonzero(np.isfinite(series))
        n, sse = len(x), linear_fit_sse(x, series[x])
        segment_penalty = penalty * math.log(n) * sse(0, n) / n
        best_bounds = min(
            enumerate_segmentations(0, n, least),
            key=lambda bounds: sum(map(sse, bounds, bounds[1:]))
            + segment_penalty * len(bounds),
        )
        assert find_changepoints(series, least, penalty) == best_bounds[1:-1]


def test_trend_segments_report_changepoint_dates_and_slopes_per_calendar_week(spark):
    piecewise = [2 * week if week < 10 else 50 - week for week in range(20)]
    piecewise[3], piecewise[12:14] = None, [..., ...]
    series = {
        "flat": [5] * 20,
        "lone": [1, None],
        "pair": [1, ..., 4],
        "turning": piecewise,
    }
    assert collect_sorted(
        trend_segments(
            create_weekly_panel(spark, series), SPEC, least_values=4, penalty=1
        )
    ) == [
        ("flat", 1, monday(0), monday(19), 20, 0),
        ("pair", 1, monday(0), monday(2), 2, 1.5),
        ("turning", 1, monday(0), monday(9), 9, pytest.approx(2)),
        ("turning", 2, monday(10), monday(19), 8, pytest.approx(-1)),
    ]


def test_changepoint_job_minimizes_cost_on_seasonally_adjusted_totals(spark, dirty_dir):
    actual = (
        insights.trend_changepoints(spark, dirty_dir).toPandas().sort_values("segment")
    )
    segments_by_member = dict(list(actual.groupby(["level", "member_id"])))
    for group_key, other_key in (KEYS, KEYS[::-1]):
        conn = connect_duckdb(dirty_dir)
        pooled_sql = (
            f"SELECT * REPLACE (0 * {other_key} AS {other_key}) FROM weekly_demand"
        )
        conn.sql(f"CREATE TABLE pooled AS {pooled_sql}")
        components = conn.sql(
            SEASONAL_DECOMPOSITION.replace("weekly_demand", "pooled")
        ).df()
        for member, weeks in (
            components.dropna(subset="units_sold")
            .sort_values("date")
            .groupby(group_key)
        ):
            if (n := len(weeks)) < 2:
                continue
            x = (weeks.date - weeks.date.min()).dt.days.to_numpy() / 7
            y = (weeks.units_sold - weeks.seasonal.fillna(0)).to_numpy(float)
            sse, segments = linear_fit_sse(x, y), segments_by_member.pop(
                (group_key.removesuffix("_id"), member)
            )
            segment_penalty, min_cost = 3 * math.log(n) * sse(0, n) / n, {0: 0}
            for end in range(min(26, n), n + 1):
                starts = [start for start in min_cost if not start or end - start >= 26]
                min_cost[end] = segment_penalty + min(
                    min_cost[start] + sse(start, end) for start in starts
                )
            bounds = [0, *segments.n_weeks.cumsum()]
            cost = sum(map(sse, bounds, bounds[1:])) + segment_penalty * len(segments)
            assert cost == pytest.approx(min_cost[n], rel=1e-9, abs=1e-6)
            slopes = [
                np.polyfit(x[a:b], y[a:b], 1)[0] for a, b in zip(bounds, bounds[1:])
            ]
            assert segments.slope.tolist() == pytest.approx(slopes, abs=1e-7)
    assert not segments_by_member and actual.segment.max() > 1


def test_stl_recovers_components_over_full_range_despite_spikes_and_gaps():
    weeks = np.arange(210)
    trend = 100 + 0.5 * weeks
    seasonal = 20 * np.sin(2 * np.pi * weeks / 52)
    series = trend + seasonal + np.random.default_rng(0).normal(size=210)
    series[[0, 70, 122, 209]] += 5000
    series[85:105] = np.nan
    components = StlConfig().split(series)
    assert (
        np.abs(components["trend"] - trend).max() < 2
        and np.abs(components["seasonal"] - seasonal).max() < 3
    )


def test_stl_returns_only_trend_for_short_and_constant_series(spark):
    series = {
        "constant": [7] * 9,
        "empty": [None],
        "lone": [None, 3],
        "short": [1, ..., 3, 4],
    }
    actual = collect_sorted(
        decompose_stl(
            create_weekly_panel(spark, series), SPEC, StlConfig(season_length=4)
        )
    )
    expected = [("constant", week, 7, 7) for week in range(9)] + [("lone", 1, 3, 3)]
    expected += [("short", week, y, week + 1) for week, y in enumerate([1, None, 3, 4])]
    assert [row[:3] for row in actual] == [
        (name, monday(week), y) for name, week, y, _ in expected
    ]
    for row, (*_, y, trend) in zip(actual, expected):
        assert row[3:] == pytest.approx((trend, 0, y and 0), abs=1e-6)


def test_decomposition_job_components_are_smooth_and_robust_to_spikes(spark):
    data_dir = sample_dir("sf0.01")
    components = (
        insights.robust_decomposition(spark, data_dir).toPandas().sort_values("date")
    )
    assert np.isfinite(components[["trend", "seasonal"]]).all(axis=None)
    reconstructed = components.trend + components.seasonal + components.remainder
    np.testing.assert_allclose(reconstructed, components.units_sold, rtol=0, atol=1e-6)
    has_two_seasons = components.groupby(KEYS).units_sold.transform("count") >= 104
    assert not components.seasonal[~has_two_seasons].any()
    components = components[has_two_seasons]
    by_series = components.groupby(KEYS)
    mean_sales = components.units_sold.abs().mean()
    assert (
        by_series.trend.transform(lambda trend: trend.diff().diff()).abs().mean()
        < 0.001 * mean_sales
    )
    assert by_series.seasonal.rolling(52).mean().abs().mean() < 0.01 * mean_sales
    assert (
        by_series.seasonal.diff(52).abs().mean() < components.seasonal.abs().mean() / 4
    )
    trend_mae = (components.units_sold - components.trend).abs().mean()
    assert components.remainder.abs().mean() < min(0.75 * trend_mae, mean_sales / 4)

    rng, is_robust = np.random.default_rng(1), []
    for values in load_weekly_values(data_dir).values():
        if (
            len(observed := np.flatnonzero(np.isfinite(values))) >= 200
            and np.nanmax(values) > 0
        ):
            spike, week = np.zeros(len(values)), rng.choice(
                [observed[0], *observed[::40], observed[-1]]
            )
            spike[week] = 10 * np.nanmax(values)
            before, after = (
                sum(StlConfig().split(series).values())
                for series in (values, values + spike)
            )
            is_robust.append(abs(after - before)[week] < 0.1 * spike[week])
    assert len(is_robust) > 30 and np.mean(is_robust) > 0.97


def test_student_t_quantiles_match_closed_forms_and_tables():
    tail_probs = np.array([0.025, 1e-4, 0.025, 0.0005, 0.001])
    actual = student_t_quantile(tail_probs, np.array([1, 2, 10, 120, 100_000]))
    closed_form = [math.tan(math.pi * 0.475), (1 - 2e-4) / math.sqrt(2e-4 * (1 - 1e-4))]
    assert actual[:2] == pytest.approx(closed_form, rel=1e-9)
    assert actual[2:] == pytest.approx([2.228139, 3.373454, 3.090314], abs=2e-6)


def reference_esd(values):
    """Return ``(week, expected, round, z, critical)`` per round, through the last significant one."""
    weeks = np.flatnonzero(np.isfinite(values)).tolist()
    expected = {
        week: np.nanmedian(values[max(week - 6, 0) : week + 7]) for week in weeks
    }
    rounds = []
    for round_no in range(1, len(weeks) // 10 + 1):
        residuals = np.array([values[week] - expected[week] for week in weeks])
        m = len(weeks)
        deviations = residuals - np.median(residuals)
        z = deviations / max(1.4826 * np.median(abs(deviations)), 1)
        max_idx = abs(deviations).argmax()
        (t,) = student_t_quantile(np.array([0.025 / m]), np.array([m - 2]))
        critical, week = (m - 1) * t / math.sqrt(m * (m - 2 + t * t)), weeks.pop(
            max_idx
        )
        rounds.append((week, expected[week], round_no, z[max_idx], critical))
    return rounds[: max((row[2] for row in rounds if abs(row[3]) > row[4]), default=0)]


def test_outlier_job_matches_reference_esd_without_python_udfs(spark, dirty_dir):
    outliers_df = insights.robust_anomalies(spark, dirty_dir)
    max_date_sql = f"WITH {DEMAND_PANEL} SELECT max(date) FROM panel"
    ((max_date,),) = connect_duckdb(dirty_dir).sql(max_date_sql).fetchall()
    actual = [
        (*row[:2], (row[2] - max_date).days // 7, *row[4:8])
        for row in collect_sorted(outliers_df)
    ]
    expected = [
        (*key, week + 1 - len(values), *rest)
        for key, values in load_weekly_values(dirty_dir).items()
        for week, *rest in reference_esd(values)
    ]
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-9)
    assert actual and "Python" not in physical_plan(outliers_df)


def test_esd_detects_masked_outliers(spark):
    values = [100 + week % 3 for week in range(60)]
    values[30], values[32], values[35] = 400, 250, 20
    df = create_weekly_panel(
        spark, {"a": values, "few": [1, 1, 1, 900], "flat": [5] * 30, "none": [None]}
    )
    assert column(find_anomalies(df, SPEC).where("series = 'a'"), "date") == [
        monday(30)
    ]
    assert collect_sorted(
        find_outliers(df, SPEC).select("date", "round_no", "kind")
    ) == [(monday(30), 1, "spike"), (monday(32), 2, "spike"), (monday(35), 3, "drop")]
    assert find_outliers(df, SPEC, EsdTest(most_share=0.04)).count() == 2
    assert find_outliers(df.limit(0), SPEC).collect() == []
