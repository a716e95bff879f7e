"""Forecast accuracy metrics as aggregate expressions that can all be computed in one pass.

A row is scored only if neither its actual nor its prediction is null or NaN. Other rows are masked
rather than filtered out, so a group with no scored rows still appears in the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import EPSILON, as_measure, null_to_zero, epsilon_ratio

METRICS = ("mae", "rmse", "mape", "smape", "wape", "bias")


class AccuracyMetrics:
    """Aggregate expressions that compare a prediction column with an actual column."""

    def __init__(
        self, actual: Column | str = "actual", prediction: Column | str = "prediction"
    ):
        self._actual = as_measure(actual)
        self._prediction = as_measure(prediction)
        self._error = self._prediction - self._actual

    def columns(self, *names: str) -> list[Column]:
        """Return the requested metrics, each aliased to its name."""
        return [getattr(self, name)().alias(name) for name in names]

    def n(self) -> Column:
        """Number of scored rows."""
        return F.count(self._error)

    def total_error(self) -> Column:
        """Sum of absolute errors."""
        return F.sum(F.abs(self._error))

    def volume(self) -> Column:
        """Sum of absolute actuals over the scored rows."""
        return F.sum(F.when(self._error.isNotNull(), F.abs(self._actual)))

    def mae(self) -> Column:
        """Mean absolute error."""
        return F.avg(F.abs(self._error))

    def rmse(self) -> Column:
        """Root mean squared error."""
        return F.sqrt(F.avg(self._error * self._error))

    def mape(self) -> Column:
        """Mean absolute percentage error over rows with a nonzero actual."""
        relative_error = F.abs(F.try_divide(self._error, self._actual))
        return 100 * F.avg(F.when(F.abs(self._actual) > EPSILON, relative_error))

    def smape(self) -> Column:
        """Symmetric mean absolute percentage error, from 0 to 200."""
        mean_magnitude = (F.abs(self._actual) + F.abs(self._prediction)) / 2
        return 100 * F.avg(epsilon_ratio(F.abs(self._error), mean_magnitude))

    def wape(self) -> Column:
        """Volume-weighted absolute percentage error; 0 if no rows are scored."""
        return 100 * epsilon_ratio(
            null_to_zero(self.total_error()), null_to_zero(self.volume())
        )

    def bias(self) -> Column:
        """Mean signed error; positive means over-forecast."""
        return F.avg(self._error)
