"""Distribution statistics for measures: summaries, moments, histograms and box plots."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.functions.numeric import as_measure, all_not_null
from shelfcast.operators.lookups import Lookup, join_lookups
from shelfcast.operators.panel import nan_to_null
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.sources.scratch import stage

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def _aggregate_per_measure(
    df: DataFrame,
    label_col: str,
    build_stats: Callable[[Column], list[Column]],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per column of ``df``, with ``build_stats(column)`` and exact ``quantiles``."""
    df = stage(df)
    summaries = [
        F.struct(F.lit(name).alias(label_col), *build_stats(as_measure(name)))
        for name in df.columns
    ]
    summary_df = df.agg(F.array(*summaries).alias("all")).select(F.posexplode("all"))
    values_df = df.select(F.posexplode(F.array(*map(as_measure, df.columns))))
    quantiles_df = exact_quantiles(values_df, "col", quantiles, by=["pos"])
    return summary_df.join(quantiles_df, "pos", "left").select("col.*", *quantiles)


def describe(
    df: DataFrame, measures: Sequence[str], label_col: str = "feature"
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure."""

    def build_stats(value: Column) -> list[Column]:
        aggregates = {
            "n": F.count,
            "mean": F.avg,
            "std": F.stddev_samp,
            "min": F.min,
            "max": F.max,
        }
        return [aggregate(value).alias(name) for name, aggregate in aggregates.items()]

    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    stats_df = _aggregate_per_measure(
        df.select(*measures), label_col, build_stats, quartiles
    )
    return stats_df.select(label_col, "n", "mean", "std", "min", *quartiles, "max")


def moments(
    df: DataFrame, measures: Sequence[str], label_col: str = "target"
) -> DataFrame:
    """Compute mean, exact median, and sample-adjusted skewness and excess kurtosis per measure."""

    def build_stats(value: Column) -> list[Column]:
        n = F.count(value).cast("double")
        skewness = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
        kurtosis = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
        is_constant = F.min(value) == F.max(value)
        return [
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.when(n < 3, None)
            .when(is_constant, 0.0)
            .otherwise(skewness)
            .alias("skewness"),
            F.when(n < 4, None)
            .when(is_constant, 0.0)
            .otherwise(kurtosis)
            .alias("kurtosis"),
        ]

    stats_df = _aggregate_per_measure(
        df.select(*measures), label_col, build_stats, {"median": 0.5}
    )
    return stats_df.select(label_col, "n", "mean", "median", "skewness", "kurtosis")


def histogram(df: DataFrame, measure: str, bins: int) -> DataFrame:
    """Count values in ``bins`` equal-width bins from the min to the max, including empty bins.

    Integers are binned with exact arithmetic, so none falls on the wrong side of a bin edge.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    value = nan_to_null(df, measure)
    counts_df = stage(
        df.where(all_not_null(value)).groupBy(value.alias("value")).count()
    )
    low = counts_df.agg(F.min("value")).scalar()
    high = counts_df.agg(F.max("value")).scalar()
    if isinstance(counts_df.schema["value"].dataType, IntegralType):
        low = low.cast("decimal(20,0)")
        bin_index = F.call_function("div", bins * (F.col("value") - low), high - low)
    else:
        bin_index = F.floor(bins * (F.col("value") - low) / (high - low))
    bin_index = F.when(high > low, F.least(bin_index, F.lit(bins - 1))).otherwise(0)

    all_bins_df = df.sparkSession.range(bins).select(
        F.col("id").alias("bin"), F.lit(0).alias("count")
    )
    value_range = (high - low).cast("double")
    return (
        counts_df.select(bin_index.alias("bin"), "count")
        .unionByName(all_bins_df.where(low.isNotNull()))
        .groupBy("bin")
        .agg(F.sum("count").alias("n"))
        .select(
            F.col("bin").cast("int"),
            (low + F.col("bin") * value_range / bins).alias("bin_start"),
            (low + (F.col("bin") + 1) * value_range / bins).alias("bin_end"),
            "n",
        )
    )


def box_statistics(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whisker ends, and low and high outlier counts per group."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartile_lookup = Lookup(exact_quantiles(df, measure, quartiles, by), by, "inner")
    value = as_measure(measure)
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - fence_offset
    high_fence = F.col("q3") + fence_offset
    inlier = F.when(value.between(low_fence, high_fence), value)
    return (
        join_lookups(df.select(*by, measure), quartile_lookup)
        .groupBy(*by, *quartiles)
        .agg(
            F.count(value).alias("n"),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.count_if(value < low_fence).alias("n_low"),
            F.count_if(value > high_fence).alias("n_high"),
        )
        .select(*by, "n", *quartiles, "whisker_low", "whisker_high", "n_low", "n_high")
    )
