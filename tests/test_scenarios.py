"""Tests for injecting synthetic effects into time series."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import scenarios
from shelfcast.operators.scenarios import Scenario
from shelfcast.plans import scenarios as jobs
from tests.support import SPEC, column, collect_sorted, create_weekly_panel


@pytest.fixture(scope="module")
def flat(spark):
    return create_weekly_panel(spark, {"long": [100] * 350, "short": [100] * 9})


def test_trend_uses_calendar_periods_since_series_start(spark):
    df = scenarios.add_trend(
        create_weekly_panel(spark, {"a": [..., 1, ..., 1, None]}), SPEC, 0.5
    )
    assert column(df, "y", "date") == [1, 2, None]


@pytest.mark.parametrize(
    ("peak", "day", "height"), [("summer", 196, 12), ("holiday", 340, 16)]
)
def test_seasonality_peaks_on_expected_day(flat, peak, day, height):
    peak_row = (
        scenarios.add_seasonality(flat, SPEC, 2.0, peak).orderBy(F.desc("y")).first()
    )
    assert peak_row.date.timetuple().tm_yday == pytest.approx(day, abs=1)
    assert peak_row.y == pytest.approx(100 + 2 * height, abs=0.2)


def test_scenario_effects_scale_with_series_level(spark):
    small_df, large_df = (
        Scenario().apply(create_weekly_panel(spark, {"a": [n] * 210}), SPEC)
        for n in (2, 2000)
    )
    values = np.array(column(small_df.dropna(), "y", "date"))
    assert 1000 * values == pytest.approx(column(large_df.dropna(), "y", "date"))
    assert 2 < values.mean() < 2.6


def test_noise_scales_with_series_level(flat):
    values = np.array(column(scenarios.add_noise(flat, SPEC, "high"), "y"))
    assert (values.mean(), values.std()) == pytest.approx((100, 18), abs=3)


def test_effects_apply_to_exact_fraction_of_each_series(flat):
    promo_rows = (
        scenarios.add_promotions(flat, SPEC, "high").where("y <> 100").collect()
    )
    assert sorted(row.series for row in promo_rows) == ["long"] * 42 + ["short"]
    assert all(row.is_promotion and 150 < row.y < 250 for row in promo_rows)
    shock_rows = scenarios.add_shocks(flat, SPEC).where("y <> 100").collect()
    assert sorted(row.series for row in shock_rows) == ["long"] * 3 + ["short"]
    assert all(row.is_shock and 40 < abs(row.y - 100) < 90 for row in shock_rows)
    assert (
        column(scenarios.inject_missing_values(flat, SPEC).where("y is null"), "series")
        == ["long"] * 7
    )


def test_scenario_depends_on_seed_not_partitioning(flat):
    result = collect_sorted(Scenario().apply(flat, SPEC))
    assert collect_sorted(Scenario().apply(flat.repartition(5, "date"), SPEC)) == result
    assert collect_sorted(Scenario(seed=1).apply(flat, SPEC)) != result


def test_scenario_preserves_missing_values(spark, dirty_dir):
    pdf = jobs.scenario_panel(spark, dirty_dir).toPandas()
    assert (pdf.scenario_units.isna() == (pdf.units_sold.isna() | pdf.is_blanked)).all()
    assert pdf.scenario_units.min() >= 0


def test_higher_thresholds_reduce_recall_and_alert_rate(spark, small_dir):
    pdf = (
        jobs.alert_threshold_calibration(spark, small_dir)
        .orderBy("threshold")
        .toPandas()
    )
    assert (
        pdf.recall.is_monotonic_decreasing
        and pdf.other_alert_rate.is_monotonic_decreasing
    )
    assert pdf.recall[0] > 2 * pdf.other_alert_rate[0] > 0
