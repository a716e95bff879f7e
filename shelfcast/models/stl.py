"""Seasonal-trend decomposition using robust local regression (STL; Cleveland et al., 1990).

The seasonal and trend components are smoothed alternately, each after subtracting the other.
Observations with large residuals are downweighted, so outliers distort neither component. Unlike a
centred moving average, local linear regression is defined at the ends of a series and across gaps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.models.batches import map_series
from shelfcast.models.series import History, build_series_histories
from shelfcast.spec import WEEKLY, PanelSpec

# The bisquare weight reaches zero at this multiple of the median absolute remainder.
_OUTLIER_CUTOFF = 6.0
# Keeps weights positive in neighbourhoods where every value is an outlier.
_MIN_WEIGHT = 1e-6
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class StlConfig:
    """Smoothing parameters for STL decomposition.

    The trend is a local linear fit over the nearest ``trend_seasons`` seasons' worth of values.
    Each seasonal effect is a weighted mean of the same period up to ``reach`` seasons either side.
    """

    season_length: int = WEEKLY.season_length
    trend_seasons: float = 2.0
    reach: int = 6
    rounds: int = 8

    def __post_init__(self) -> None:
        if (
            self.season_length < 2
            or min(self.trend_seasons, self.reach, self.rounds) <= 0
        ):
            raise ValueError(
                f"a season needs two periods, and the rest must be positive: {self}"
            )

    def split(self, series: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``trend`` and ``seasonal`` components per period. NaN input marks a gap."""
        observed = np.flatnonzero(~np.isnan(series))
        values = series[observed]
        has_season = len(observed) >= 2 * self.season_length
        span = math.ceil(self.trend_seasons * self.season_length) | 1
        starts, offsets, kernel_weights = _neighbourhoods(observed, len(series), span)
        # Values (row 0) and weights (row 1) of the observed periods, plus a sliding window view.
        points = np.stack([values, values])
        windows = sliding_window_view(points, offsets.shape[1], axis=1)

        # Initialize with medians so that outliers don't bias the first robustness weights.
        trend = _median(windows[0])[starts]
        seasonal = np.zeros(len(series))
        if has_season:
            by_season = self._by_season(series - trend, np.nan)
            seasonal = np.resize(_nan_medians(by_season), len(series))
        detrended, weights = np.zeros((2, len(series)))
        for _ in range(self.rounds):
            detrended[observed] = detrended_values = values - trend[observed]
            remainder = detrended_values - seasonal[observed]
            scale = max(
                _OUTLIER_CUTOFF * _median(np.abs(remainder)), _ROUNDING_TOLERANCE
            )
            points[1] = np.square(np.maximum(1 - np.square(remainder / scale), 0))
            points[1] += _MIN_WEIGHT / (1 + np.square(detrended_values / scale))
            if has_season:
                weights[observed] = points[1]
                seasonal = self._seasonal(detrended, weights)
            points[0] = values - seasonal[observed]
            trend = _fit_local_linear(
                offsets, windows[0][starts], kernel_weights * windows[1][starts]
            )
        return {"trend": trend, "seasonal": seasonal}

    def _by_season(self, series: np.ndarray, fill_value: float) -> np.ndarray:
        padded = np.concatenate(
            [series, np.full(-len(series) % self.season_length, fill_value)]
        )
        return padded.reshape(-1, self.season_length)

    def _seasonal(self, detrended: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Smooth each cycle-subseries and subtract the low-pass level, which belongs to the trend."""
        sums, weight_sums = (
            self._by_season(array, 0) for array in (weights * detrended, weights)
        )
        kernel_weights, low_pass = _seasonal_filters(
            len(sums), self.season_length, self.reach
        )
        sums = kernel_weights @ sums
        weight_sums = kernel_weights @ weight_sums
        effects = (sums / np.where(weight_sums > 0, weight_sums, 1)).ravel()
        level = np.convolve(effects, low_pass, "valid")
        return (effects[self.season_length : -self.season_length] - level)[
            : len(detrended)
        ]


def decompose_stl(
    panel: DataFrame, spec: PanelSpec, config: StlConfig = StlConfig()
) -> DataFrame:
    """Decompose each series into ``trend``, ``seasonal`` and ``remainder``.

    Returns one row per period from the series' first finite value to its last. The remainder is
    null in gaps, and the seasonal component is 0 for series with fewer than two seasons of values.
    """
    history, value = History(), F.col("col._series")
    finite_rows = panel.where(F.abs(spec.value) < math.inf)
    components = map_series(
        F.col("_series"),
        lambda batch: map(config.split, batch),
        "trend array<double>, seasonal array<double>",
    )
    return (
        build_series_histories(finite_rows, spec)
        .withColumn("_origin", arrays.element_from_end(history.periods))
        .withColumns(
            {"_series": history.with_gaps(), "_first": F.get(history.periods, 0)}
        )
        .withColumn("_parts", components)
        .select(*spec.keys, "_first", "_series", "_parts.*")
        .select("*", F.posexplode_outer(F.arrays_zip("_series", "trend", "seasonal")))
        .select(
            *spec.keys,
            spec.grain.start(F.col("_first") + F.col("pos")).alias(spec.date),
            value.cast(panel.schema[spec.target].dataType).alias(spec.target),
            "col.trend",
            "col.seasonal",
            (value - F.col("col.trend") - F.col("col.seasonal")).alias("remainder"),
        )
    )


@lru_cache
def _seasonal_filters(
    seasons: int, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return tricube weights between seasons and the low-pass filter that removes seasonality."""
    distances = np.subtract.outer(np.arange(-1, seasons + 1), np.arange(seasons))
    moving_average = np.full(length, 1 / length)
    low_pass = np.convolve(
        np.convolve(moving_average, moving_average), np.full(3, 1 / 3)
    )
    return _tricube(distances / (reach + 1)), low_pass


def _median(values: np.ndarray) -> np.ndarray:
    """Return the median along the last axis.

    On arrays this small, sorting is several times faster than ``np.median``.
    """
    sorted_values = np.sort(values)
    count = values.shape[-1]
    return (sorted_values[..., (count - 1) // 2] + sorted_values[..., count // 2]) / 2


def _nan_medians(values: np.ndarray) -> np.ndarray:
    """Return the median of each column, ignoring NaN, or 0 for an all-NaN column."""
    sorted_values = np.sort(values, axis=0)
    counts = (~np.isnan(values)).sum(axis=0)
    middle = np.take_along_axis(
        sorted_values, np.stack([(counts - 1) // 2, counts // 2]), axis=0
    )
    return np.where(counts > 0, middle.sum(axis=0) / 2, 0)


def _tricube(distances: np.ndarray) -> np.ndarray:
    base = np.maximum(1 - np.abs(distances) * np.square(distances), 0)
    return base * np.square(base)


def _neighbourhoods(
    observed: np.ndarray, n_periods: int, span: int
) -> tuple[np.ndarray, ...]:
    """Return the start index, offsets and weights of each period's ``span`` nearest observations."""
    count = min(span, len(observed))
    periods = np.arange(n_periods)
    starts = np.searchsorted(
        observed[: len(observed) - count] + observed[count:], 2 * periods
    )
    offsets = sliding_window_view(observed.astype(float), count)[starts] - periods[
        :, None
    ].astype(float)
    bandwidth = np.maximum(-offsets[:, :1], offsets[:, -1:]) + 1 + (span - count) / 2
    return starts, offsets, _tricube(offsets / bandwidth)


def _fit_local_linear(
    offsets: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted least-squares line to each row and return its intercept at offset 0.

    ``values`` and ``weights`` are modified in place.
    """
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = np.vecdot(weights, offsets)
    mean_value = np.vecdot(weights, values)
    centred_offsets = offsets - mean_offset[:, None]
    weights *= centred_offsets
    values -= mean_value[:, None]
    slope = np.vecdot(weights, values) / (
        np.vecdot(weights, centred_offsets) + _ROUNDING_TOLERANCE
    )
    return mean_value - slope * mean_offset
