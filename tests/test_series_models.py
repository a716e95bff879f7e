"""Tests for per-series models against hand-computed and brute-force results."""

import numpy as np
import pytest
from shelfcast.models.baselines import (
    ExponentialSmoothing,
    MovingAverage,
    Naive,
    SeasonalNaive,
)
from shelfcast.models.custom import DatedPythonModel, PythonModel, MonthlyMeanForecaster
from shelfcast.models.series import forecast_series
from shelfcast.operators.splits import hold_out_periods
from shelfcast.plans import forecasts
from shelfcast.plans.inputs import DEMAND, demand_panel
from shelfcast.plans.inputs_sql import DEMAND_PANEL
from tests.support import (
    SPEC,
    column,
    connect_duckdb,
    collect_sorted,
    create_weekly_panel,
)

SERIES = [10, 20, None, 40, 0, 60]


def collect_predictions(spark, model, values, horizon=4):
    df = create_weekly_panel(spark, {"a": values})
    return column(forecast_series(df, SPEC, [model], horizon), "prediction", "step")


def simulate_arma(phi, theta, length, seed):
    shocks = np.random.default_rng(seed).normal(size=length)
    values = np.zeros(length)
    for t in range(1, length):
        values[t] = phi * values[t - 1] + shocks[t] + theta * shocks[t - 1]
    return values


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (Naive(), [60] * 4),
        (SeasonalNaive(3), [40, 0, 60, 40]),
        (SeasonalNaive(7), [60, 60, 10, 20]),
        (MovingAverage(4), [30] * 4),
        (MovingAverage(9), [26] * 4),
        (ExponentialSmoothing(0.3), [28.339] * 4),
        (ExponentialSmoothing(0), [10] * 4),
        (ExponentialSmoothing(1), [60] * 4),
    ],
    ids=repr,
)
def test_baselines_skip_missing_values(spark, model, expected):
    assert collect_predictions(spark, model, SERIES) == pytest.approx(expected)


@pytest.mark.parametrize(
    "build",
    [
        lambda: MovingAverage(0),
        lambda: ExponentialSmoothing(1.5),
        lambda: SeasonalNaive(0),
    ],
)
def test_rejects_invalid_model_parameters(build):
    with pytest.raises(ValueError):
        build()


def test_python_model_isolates_state_and_failures_per_series(spark):
    class EchoModel:
        name = "echo"

        def __init__(self):
            self.seen = []

        def fit(self, series):
            self.seen += [1 / value for value in series]

        def predict(self, horizon):
            return self.seen

    df = create_weekly_panel(
        spark, {"a": [1, None, 2], "b": [4, 5], "raises": [0, 1], "too few": [1]}
    )
    forecast_df = forecast_series(df, SPEC, [PythonModel(EchoModel())], 2)
    assert column(forecast_df, "prediction", "series", "step") == [
        1,
        0.5,
        0.25,
        0.2,
        *[None] * 4,
    ]


def test_additive_model_matches_ridge_regression(spark, dirty_dir):
    conn = connect_duckdb(dirty_dir)
    panel = conn.sql(f"WITH {DEMAND_PANEL} FROM panel").df()
    holidays = conn.sql(
        "SELECT date_trunc('week', start_date) AS week "
        "FROM holiday_calendar WHERE sales_region IS NULL"
    ).df()

    def build_design_matrix(dates):
        t = (dates - panel.date.min()).dt.days.to_numpy() / 365.25
        fourier_terms = [
            func(2 * np.pi * k * t) for k in (1, 2, 3) for func in (np.sin, np.cos)
        ]
        return np.column_stack(
            [np.ones(len(t)), t, *fourier_terms, dates.isin(holidays.week)]
        )

    forecast_pdf = forecasts.forecast_trend_season_holiday(spark, dirty_dir).toPandas()
    by_series = forecast_pdf.astype({"date": "datetime64[us]"}).groupby(
        list(DEMAND.keys)
    )
    for key, series in panel.groupby(list(DEMAND.keys)):
        observed = series.dropna(subset="units_sold")
        forecast = by_series.get_group(key)
        augmented_matrix = np.vstack(
            [build_design_matrix(observed.date), np.eye(9)[1:]]
        )
        weights = np.linalg.lstsq(
            augmented_matrix, np.r_[observed.units_sold.astype(float), np.zeros(8)]
        )[0]
        expected = (
            build_design_matrix(forecast.date) @ weights
            if len(observed)
            else np.full(13, np.nan)
        )
        np.testing.assert_allclose(forecast.prediction, expected, atol=1e-7)


def test_arima_job_converges_for_every_series(spark, dirty_dir):
    forecast_pdf = forecasts.forecast_arima(spark, dirty_dir).toPandas()
    n_observed_series = (
        demand_panel(spark, dirty_dir).dropna().select(*DEMAND.keys).distinct().count()
    )
    assert (
        forecast_pdf.converged.all()
        and np.isfinite(forecast_pdf.prediction).sum() == 13 * n_observed_series
    )


def test_dated_model_receives_gaps_and_forecast_dates(spark):
    series = {
        "year": [2, 4, *[...] * 50, 9, None, None, None],
        "brief": [1, 2],
        "empty": [None],
    }
    forecast_df = forecast_series(
        create_weekly_panel(spark, series),
        SPEC,
        [DatedPythonModel(MonthlyMeanForecaster())],
        2,
    )
    assert column(forecast_df, "prediction", "series", "step") == [*[None] * 4, 3, 9]
