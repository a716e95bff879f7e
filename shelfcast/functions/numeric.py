"""Arithmetic helpers with consistent handling of missing values and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators that may be zero; also the tolerance for treating two scores as tied.
EPSILON = 1e-6
# Absolute values below this are treated as zero.
ZERO_TOLERANCE = 1e-10


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_measure(column: Column | str) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: Column | str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(F.isnotnull(column) for column in columns)


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Divide, returning ``default`` for a zero denominator and otherwise propagating nulls."""
    denominator = denominator.cast("double")
    return F.when(F.abs(denominator) < ZERO_TOLERANCE, default).otherwise(
        F.try_divide(numerator.cast("double"), denominator)
    )


def epsilon_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + EPSILON)``."""
    return F.try_divide(numerator, denominator + EPSILON)


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Aggregate ``sum(numerator) / sum(denominator)`` over rows where both are non-null."""
    both_not_null = all_not_null(numerator, denominator)
    return safe_ratio(
        F.sum(F.when(both_not_null, F.col(numerator))),
        F.sum(F.when(both_not_null, F.col(denominator))),
    )


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to six decimals so that floating-point summation order cannot affect ranks."""
    return F.round(score, 6)


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the array ``first..last``, or null (which explodes to no rows) if ``last < first``."""
    return F.when(first <= last, F.sequence(first, last))
