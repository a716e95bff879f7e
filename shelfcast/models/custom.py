"""Adapters that run user-defined Python models on each series, plus example models."""

from __future__ import annotations

import copy
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.models.series import History
from shelfcast.spec import WEEKLY, Grain, PanelSpec

log = logging.getLogger(__name__)


class Forecaster(Protocol):
    """A single-series model written in plain Python."""

    name: str

    def fit(self, series: pd.Series) -> object:
        """Fit the model to the observed values, given in date order."""

    def predict(self, horizon: int) -> np.ndarray:
        """Predict the next ``horizon`` values."""


class DatedForecaster(Protocol):
    """A date-aware single-series model that can detect gaps and use calendar features."""

    name: str

    def fit(self, series: pd.Series) -> object:
        """Fit the model to the observed values, indexed and sorted by date."""

    def predict(self, dates: pd.DatetimeIndex) -> np.ndarray:
        """Predict one value for each of ``dates``."""


def _forecast_batch(
    forecaster: Forecaster | DatedForecaster,
    tasks: Iterable[tuple[pd.Series, object]],
    horizon: int,
) -> pd.Series:
    """Fit and predict each series with a copy of the forecaster. Failed series yield None."""
    forecasts, failures = [], []
    for series, horizon_or_dates in tasks:
        try:
            model = copy.deepcopy(forecaster)
            model.fit(series)
            forecasts.append(
                np.asarray(model.predict(horizon_or_dates), dtype=float).reshape(
                    horizon
                )
            )
        except Exception as exc:
            forecasts.append(None)
            failures.append(repr(exc))
    if failures:
        log.warning(
            "%s failed on %d series: %s", forecaster.name, len(failures), failures[0]
        )
    return pd.Series(forecasts, dtype=object)


@dataclass(frozen=True)
class PythonModel:
    """Adapt a ``Forecaster`` to the ``SeriesModel`` interface.

    Each series is fitted with a fresh copy of the forecaster. A series that fails gets a null
    forecast, and each batch's failure count and first error are logged on the executor.
    """

    forecaster: Forecaster

    @property
    def name(self) -> str:
        return self.forecaster.name

    def forecast(self, history: History, horizon: int) -> Column:
        forecaster = self.forecaster

        @F.pandas_udf("array<double>")
        def run_forecaster(batch: pd.Series) -> pd.Series:
            tasks = (
                (pd.Series(values, dtype=float, copy=True), horizon) for values in batch
            )
            return _forecast_batch(forecaster, tasks, horizon)

        return run_forecaster(history.values)


@dataclass(frozen=True)
class DatedPythonModel:
    """Like ``PythonModel``, but adapts a ``DatedForecaster`` for series at the given ``grain``."""

    forecaster: DatedForecaster
    grain: Grain = WEEKLY

    @property
    def name(self) -> str:
        return self.forecaster.name

    def forecast(self, history: History, horizon: int) -> Column:
        forecaster = self.forecaster

        def build_task(
            days: np.ndarray, values: np.ndarray
        ) -> tuple[pd.Series, pd.DatetimeIndex]:
            dates = pd.DatetimeIndex(days.astype("datetime64[D]"))
            return (
                pd.Series(values, dates[:-horizon], dtype=float, copy=True),
                dates[-horizon:],
            )

        @F.pandas_udf("array<double>")
        def run_forecaster(days: pd.Series, values: pd.Series) -> pd.Series:
            return _forecast_batch(forecaster, map(build_task, days, values), horizon)

        return run_forecaster(history.days(self.grain, horizon), history.values)


class MonthlyMeanForecaster:
    """A ``DatedForecaster`` that predicts each month's mean, falling back to the last value."""

    name = "same_month"

    def fit(self, series: pd.Series) -> None:
        if series.empty or (series.index[-1] - series.index[0]).days < 364:
            raise ValueError("monthly means need values that span 52 weeks")
        self.means, self.last = (
            series.groupby(series.index.month).mean(),
            series.iloc[-1],
        )

    def predict(self, dates: pd.DatetimeIndex) -> np.ndarray:
        return self.means.reindex(dates.month, fill_value=self.last).to_numpy()


class DriftForecaster:
    """A ``Forecaster`` that extrapolates the line through a series' first and last values."""

    name = "drift"

    def fit(self, series: pd.Series) -> None:
        if len(series) < 2:
            raise ValueError("a drift needs at least two values")
        self.last = series.iloc[-1]
        self.slope = (self.last - series.iloc[0]) / (len(series) - 1)

    def predict(self, horizon: int) -> np.ndarray:
        return self.last + self.slope * np.arange(1, horizon + 1)


def pooled_seasonal_index(
    train: DataFrame, test: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Predict each series' mean times a pooled ISO-week seasonal index, for use in backtests."""
    global_window = Window.partitionBy()
    global_mean = F.try_divide(
        F.sum("total").over(global_window), F.sum("n").over(global_window)
    )
    # At most 53 rows, so the unpartitioned window and the broadcast are safe.
    weekly_index = (
        train.groupBy(F.weekofyear(spec.date).alias("_week"))
        .agg(F.sum(spec.value).alias("total"), F.count(spec.value).alias("n"))
        .select(
            "_week",
            F.try_divide(F.try_divide("total", "n"), global_mean).alias("_index"),
        )
    )
    levels = train.groupBy(*spec.keys).agg(F.avg(spec.value).alias("_level"))
    return (
        test.withColumn("_week", F.weekofyear(spec.date))
        .join(F.broadcast(weekly_index), "_week", "left")
        .join(levels, list(spec.keys))
        .withColumn("prediction", F.col("_level") * F.coalesce("_index", F.lit(1.0)))
    )
