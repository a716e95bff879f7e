"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` collects all of a group's distinct values in one task. To avoid that,
a first pass builds a fine-grained histogram to find the buckets that contain the quantiles, and a
second pass sorts only the values in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import any_of, as_measure, null_to_zero, all_not_null
from shelfcast.operators.lookups import Lookup, join_lookups
from shelfcast.operators.ranking import with_running_total

_BUCKETS_PER_DOUBLING = 64
# Larger than the absolute binary exponent of any finite double.
_EXPONENT_BOUND = 1100


def _non_null_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, as_measure(value_col).alias("_value")).where(
        all_not_null(*by, "_value")
    )


def _bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Buckets are about 1% wide."""
    exponent = F.least(F.log2(F.abs(value)), F.lit(_EXPONENT_BOUND)) + _EXPONENT_BOUND
    return (F.signum(value) * exponent * _BUCKETS_PER_DOUBLING).cast("int")


def _interpolation_terms(probability: float) -> tuple[Column, Column, Column]:
    """Return whether a run of sorted values contains the quantile's lower and upper neighbours,
    and the interpolation fraction. The run is the ``count`` values before position ``_end``.
    """
    position = probability * (F.col("n") - 1)
    first = F.col("_end") - F.col("count")
    last = F.col("_end") - 1
    lower, upper = F.floor(position), F.ceil(position)
    return lower.between(first, last), upper.between(first, last), position - lower


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one linearly interpolated quantile column per entry of ``probabilities``.

    Groups without values are omitted. ``df`` is scanned twice, so it should be cheap to read.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError(
            f"probabilities must lie between 0 and 1, got {dict(probabilities)}"
        )
    quantile_terms = {
        name: _interpolation_terms(probability)
        for name, probability in probabilities.items()
    }
    values_df = _non_null_values(df, value_col, by).withColumn(
        "_bucket", _bucket(F.col("_value"))
    )
    bucket_keys = [*by, "_bucket"]

    group_window = Window.partitionBy(*by)
    quantile_buckets_df = (
        values_df.groupBy(*bucket_keys)
        .count()
        .withColumn("_end", F.sum("count").over(group_window.orderBy("_bucket")))
        .withColumn("n", F.sum("count").over(group_window))
        .where(
            any_of(
                is_lower | is_upper for is_lower, is_upper, _ in quantile_terms.values()
            )
        )
        .select(*bucket_keys, "n", (F.col("_end") - F.col("count")).alias("_before"))
    )
    candidates_df = join_lookups(
        values_df, Lookup(quantile_buckets_df, bucket_keys, "inner")
    )
    counts_df = candidates_df.groupBy(*bucket_keys, "n", "_before", "_value").count()
    cumulative_df = with_running_total(
        counts_df, "_through", F.col("count"), ["_value"], bucket_keys
    )

    def interpolate(is_lower: Column, is_upper: Column, fraction: Column) -> Column:
        lower = F.max(F.when(is_lower, F.col("_value")))
        upper = F.max(F.when(is_upper, F.col("_value")))
        return lower + null_to_zero(
            F.when(upper != lower, (upper - lower) * F.max(fraction))
        )

    return (
        cumulative_df.withColumn("_end", F.col("_before") + F.col("_through"))
        .groupBy(*by)
        .agg(
            *(interpolate(*terms).alias(name) for name, terms in quantile_terms.items())
        )
    )


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return one row per group and percentile, estimated in a single pass with bounded memory.

    Each ``estimate`` is one of the group's ``n`` values, within ``rank_error * n`` of the true rank.
    """
    estimates = F.percentile_approx(
        "_value", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        _non_null_values(df, value_col, by)
        .groupBy(*by)
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .select(
            *by,
            "n",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")),
        )
        .select(*by, "pct", "n", "estimate")
    )
