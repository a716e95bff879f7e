"""Four baseline forecasts used to benchmark other models. Missing values are skipped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.models.series import History, SeriesModel, horizon_steps
from shelfcast.spec import WEEKLY


class FlatForecast:
    """Base class for models that predict the same ``level`` at every step."""

    def level(self, values: Column) -> Column:
        """Compute the forecast level from a series' values."""
        raise NotImplementedError

    def forecast(self, history: History, horizon: int) -> Column:
        return F.array_repeat(self.level(history.values), horizon)


@dataclass(frozen=True)
class Naive(FlatForecast):
    """Forecast the last observed value."""

    name: str = "naive"

    def level(self, values: Column) -> Column:
        return arrays.element_from_end(values)


@dataclass(frozen=True)
class MovingAverage(FlatForecast):
    """Forecast the mean of the last ``window`` values, or of all values if there are fewer."""

    window: int = 4
    name: str = "moving_average"

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"window must be at least 1, got {self.window}")

    def level(self, values: Column) -> Column:
        return arrays.mean(arrays.take_last(values, self.window))


@dataclass(frozen=True)
class ExponentialSmoothing(FlatForecast):
    """Simple exponential smoothing with factor ``alpha``, initialized to the first value."""

    alpha: float = 0.3
    name: str = "ses"

    def __post_init__(self) -> None:
        if not 0 <= self.alpha <= 1:
            raise ValueError(f"alpha must lie between 0 and 1, got {self.alpha}")

    def level(self, values: Column) -> Column:
        return F.aggregate(
            arrays.drop_first(values),
            F.get(values, 0),
            lambda level, value: self.alpha * value + (1 - self.alpha) * level,
        )


@dataclass(frozen=True)
class SeasonalNaive:
    """Repeat the last season, falling back to the last value where the history is too short."""

    season_length: int = WEEKLY.season_length
    name: str = "seasonal_naive"

    def __post_init__(self) -> None:
        if self.season_length < 1:
            raise ValueError(
                f"season_length must be at least 1, got {self.season_length}"
            )

    def forecast(self, history: History, horizon: int) -> Column:
        def predict_step(step: Column) -> Column:
            offset = self.season_length - (step - 1) % self.season_length
            return F.coalesce(
                arrays.element_from_end(history.values, offset),
                arrays.element_from_end(history.values),
            )

        return F.transform(horizon_steps(horizon), predict_step)


def baseline_models(
    season_length: int = SeasonalNaive.season_length,
    window: int = MovingAverage.window,
    alpha: float = ExponentialSmoothing.alpha,
) -> list[SeriesModel]:
    """Return all four baseline models."""
    return [
        Naive(),
        SeasonalNaive(season_length),
        MovingAverage(window),
        ExponentialSmoothing(alpha),
    ]
