"""Test fitted exponential smoothing against the textbook recurrence."""

import math
from itertools import product

import numpy as np
import pytest
from shelfcast.plans import forecasts
from tests.support import physical_plan, load_weekly_values

SMOOTHING_PARAMS = ["alpha", "beta", "gamma", "phi"]


def reference_smoothing(values, has_season, alpha, beta, gamma, phi, horizon=0):
    """Return the sum of squared errors after the first year and the forecast."""
    level = np.nanmean(values[:52]).item()
    trend = 0
    sse = 0
    predictions = []
    seasonals = np.nan_to_num((values[:52] - level) * has_season).tolist()
    for y in values[52:].tolist() + [math.nan] * horizon:
        trend, seasonal = phi * trend, seasonals[-52]
        new_level = level + trend
        predictions.append(new_level + seasonal)
        if not math.isnan(y):
            sse += (y - predictions[-1]) ** 2
            new_level = alpha * (y - seasonal) + (1 - alpha) * (level + trend)
            trend = beta * (new_level - level) + (1 - beta) * trend
            seasonal = gamma * (y - new_level) + (1 - gamma) * seasonal
        level = new_level
        seasonals.append(seasonal)
    return sse, predictions[len(values) - 52 :]


def aicc(values, has_trend, has_season, params):
    n = np.isfinite(values[52:]).sum()
    k = 2 + 2 * has_trend + has_season
    sse, _ = reference_smoothing(values, has_season, *params)
    return n * math.log(max(sse / n, 1e-9)) + 2 * k * n / (n - k - 1)


def test_fitted_params_minimize_aicc_over_grid_and_perturbations(spark, dirty_dir):
    forecast_df = forecasts.forecast_fitted_ets(spark, dirty_dir)
    assert physical_plan(forecast_df).count("per_series(") == 1
    by_series = (
        forecast_df.toPandas().sort_values("step").groupby(["retailer_id", "object_id"])
    )
    grid = [0.05, 0.2, 0.4, 0.6, 0.8]
    for key, values in load_weekly_values(dirty_dir).items():
        group = by_series.get_group(key)
        fit = group.iloc[0]
        assert fit.n == np.isfinite(values[52:]).sum()
        if fit.n < 10:
            assert fit[["has_trend", *SMOOTHING_PARAMS, "aicc"]].isna().all()
            assert group.prediction.nunique() == bool(len(values))
            continue
        components = (fit.has_trend, fit.has_season)
        params = fit[SMOOTHING_PARAMS].to_numpy(float)
        sse, forecast = reference_smoothing(values, fit.has_season, *params, horizon=13)
        expected = [sse, aicc(values, *components, params), *forecast]
        assert [fit.sse, fit.aicc, *group.prediction] == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )
        for alpha, beta, gamma in product(grid, [0, *grid], [0, *grid]):
            candidate = alpha, beta, gamma, 0.9 * bool(beta)
            assert fit.aicc <= aicc(values, bool(beta), bool(gamma), candidate) + 1e-9
        is_free = np.array([True, *components, fit.has_trend])
        assert not params[~is_free].any() and (0.8 <= fit.phi <= 0.98) == fit.has_trend
        for axis, delta in product(np.eye(4)[is_free], (0.01, -0.01)):
            perturbed = np.clip(
                params + delta * axis, is_free * [0, 0, 0, 0.8], [1, 1, 1, 0.98]
            )
            assert fit.aicc <= aicc(values, *components, perturbed) + 1e-9


def simulate_series(alpha, beta, gamma, phi, seasonals):
    level = 100
    trend = 0
    values = list(100 + np.array(seasonals, float))
    for error in np.random.default_rng(0).normal(size=3000):
        trend, seasonal = phi * trend, seasonals[-4]
        values.append(level + trend + seasonal + error)
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonals = [*seasonals[-3:], seasonal + (1 - alpha) * gamma * error]
    return values
