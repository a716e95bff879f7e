"""Trend analysis: totals over time, and rankings by growth and volatility."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import (
    round_for_ranking,
    null_to_zero,
    all_not_null,
    safe_ratio,
)
from shelfcast.operators.panel import resample
from shelfcast.operators.ranking import top_n, with_rank
from shelfcast.operators.reshape import union_with_label
from shelfcast.sources.scratch import stage
from shelfcast.spec import PanelSpec


def sales_trend(df: DataFrame, spec: PanelSpec, sums: Sequence[str] = ()) -> DataFrame:
    """Compute totals per ``spec.keys`` and period for charting, replacing null totals with 0."""
    measures = (spec.target, *sums)
    return resample(df, spec, sums).withColumns(
        {name: null_to_zero(name) for name in measures}
    )


def with_trailing_mean(df: DataFrame, spec: PanelSpec, window: int) -> DataFrame:
    """Add ``rolling_<window>w``, the series' mean over ``window`` rows ending at the current row."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    frame = spec.timeline.rowsBetween(1 - window, Window.currentRow)
    return df.withColumn(f"rolling_{window}w", F.avg(spec.value).over(frame))


def hierarchy_totals(
    df: DataFrame, spec: PanelSpec, levels: Mapping[str, str], sums: Sequence[str] = ()
) -> DataFrame:
    """Compute the grand total (``total``) and subtotals at each of the nested ``levels`` per period.

    ``levels`` maps level names to columns, outermost first. Nulls in the data form their own
    group. Subtotals are rolled up from the finest-grained aggregates rather than the raw rows.
    """
    level_cols = list(levels.values())
    measures = (spec.target, *sums)
    leaf_totals_df = (
        df.where(all_not_null(spec.date))
        .groupBy(spec.grain.floor(spec.date).alias(spec.date), *level_cols)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count("*").alias("n_rows"),
        )
    )
    grouping_sets = [
        [spec.date, *level_cols[:depth]] for depth in range(len(level_cols) + 1)
    ]
    depth = len(level_cols) - sum(F.grouping(column) for column in level_cols)
    return (
        leaf_totals_df.groupingSets(grouping_sets, spec.date, *level_cols)
        .agg(
            F.get(F.lit(["total", *levels]), depth).alias("level"),
            *(null_to_zero(F.sum(name)).alias(name) for name in (*measures, "n_rows")),
        )
        .select(spec.date, "level", *level_cols, *measures, "n_rows")
    )


def trend_statistics(totals: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute count, mean, standard deviation and per-period slope for series with 2+ values."""
    return (
        totals.where(all_not_null(spec.value))
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("n_periods"),
            F.avg(spec.value).alias("mean"),
            F.stddev_samp(spec.value).alias("std"),
            F.regr_slope(spec.value, spec.period).alias("slope"),
        )
        .where(F.col("n_periods") >= 2)
    )


def rank_by_growth(totals: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rank series by descending slope, adding the percentage growth over one season."""
    growth_pct = safe_ratio(
        100 * spec.grain.season_length * F.col("slope"), F.col("mean")
    )
    slopes_df = (
        trend_statistics(totals, spec)
        .drop("std")
        .withColumn("yearly_growth_pct", growth_pct)
    )
    return with_rank(slopes_df, [round_for_ranking("slope").desc(), *spec.keys])


def rank_by_volatility(totals: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rank series from most to least volatile by coefficient of variation."""
    cv = safe_ratio(F.col("std"), F.col("mean"))
    volatility_df = trend_statistics(totals, spec).drop("slope").withColumn("cv", cv)
    return with_rank(volatility_df, [round_for_ranking("cv").desc(), *spec.keys])


def strongest_trends(totals: DataFrame, spec: PanelSpec, n: int) -> DataFrame:
    """Return up to ``n`` series per ``direction`` (growing, declining), ranked by absolute slope."""
    slopes_df = stage(trend_statistics(totals, spec).drop("mean", "std"))
    slope = round_for_ranking("slope")
    order_by = [F.abs(slope).desc(), *spec.keys]
    return union_with_label(
        "direction",
        {
            "growing": top_n(slopes_df.where(slope > 0), order_by, n),
            "declining": top_n(slopes_df.where(slope < 0), order_by, n),
        },
    ).select("direction", "rank", *slopes_df.columns)
