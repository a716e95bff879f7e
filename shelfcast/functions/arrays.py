"""Helpers and statistics for array columns, such as the history of a single time series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def element_from_end(values: Column, position: Column | int = 1) -> Column:
    """Return the element at 1-based ``position`` from the end, or null if out of bounds."""
    return F.get(values, F.size(values) - position)


def take_last(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), count)


def drop_first(values: Column, count: int = 1) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(values, count + 1, F.size(values))


def drop_last(values: Column) -> Column:
    """Return the array without its last element."""
    return F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0)))


def differences(values: Column) -> Column:
    """Return the differences between consecutive elements."""
    return F.zip_with(
        drop_first(values), drop_last(values), lambda curr, prev: curr - prev
    )


def total(values: Column) -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return F.try_divide(total(values), F.size(values))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""

    def compute_median(arr: Column) -> Column:
        lower, upper = (F.get(arr, F.shiftright(F.size(arr) - k, 1)) for k in (1, 0))
        return (lower + upper) / 2

    return bind_once(values, compute_median)


def mean_center(values: Column) -> Column:
    """Subtract the mean from each element."""
    means = F.array_repeat(mean(values), F.size(values))
    return F.zip_with(values, means, lambda x, avg: x - avg)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def sum_of_squares(values: Column) -> Column:
    """Return the sum of the squared elements."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def sample_deviation(values: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two elements."""
    count = F.size(values)
    return F.when(count > 1, F.sqrt(sum_of_squares(mean_center(values)) / (count - 1)))


def cumulative_sums(values: Column, start: Column) -> Column:
    """Return the cumulative sums of the elements, offset by ``start``."""
    return F.aggregate(
        values,
        F.array(start).cast("array<double>"),
        lambda acc, x: F.array_append(acc, element_from_end(acc) + x),
        lambda acc: drop_first(acc),
    )
