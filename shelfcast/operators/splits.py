"""Time-based train/test splits. Every training date precedes every test date across all series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import safe_ratio
from shelfcast.operators.panel import first_date, last_date
from shelfcast.operators.reshape import union_all, union_with_label
from shelfcast.spec import PanelSpec


class TrainTestSplit(NamedTuple):
    """The training (earlier) and test (later) rows of a panel."""

    train: DataFrame
    test: DataFrame


def split_at(panel: DataFrame, spec: PanelSpec, cutoff: Column) -> TrainTestSplit:
    """Train on the dates up to and including ``cutoff``, and test on the later ones."""
    date = F.col(spec.date)
    return TrainTestSplit(panel.where(date <= cutoff), panel.where(date > cutoff))


def quantile_cutoff(
    panel: DataFrame, spec: PanelSpec, fraction: float, weight: Column | int = 1
) -> Column:
    """Return the interpolated ``fraction`` quantile of the rows' dates, rounded down to a day.

    Each row is weighted by ``weight``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    date_counts_df = panel.groupBy(spec.date).agg(F.sum(F.lit(weight)).alias("rows"))
    quantile = F.percentile(F.unix_date(spec.date), fraction, F.col("rows"))
    return date_counts_df.agg(
        F.date_from_unix_date(F.floor(quantile).cast("int"))
    ).scalar()


def split_by_quantile(
    panel: DataFrame, spec: PanelSpec, fraction: float = 0.8
) -> TrainTestSplit:
    """Train on about ``fraction`` of the rows, keeping each date's rows together."""
    return split_at(panel, spec, quantile_cutoff(panel, spec, fraction))


def hold_out_periods(
    panel: DataFrame, spec: PanelSpec, n_periods: int
) -> TrainTestSplit:
    """Hold out the last ``n_periods`` calendar periods for testing, including any without rows."""
    return split_at(
        panel, spec, spec.grain.shift(last_date(panel, spec.date), -n_periods)
    )


def hold_out_dates(panel: DataFrame, spec: PanelSpec, n_dates: int) -> TrainTestSplit:
    """Hold out the panel's last ``n_dates`` distinct dates for testing."""
    if n_dates < 1:
        raise ValueError(f"at least one date must be held out, got {n_dates}")
    test_dates_df = (
        panel.select(spec.date).distinct().orderBy(F.desc(spec.date)).limit(n_dates)
    )
    return split_at(panel, spec, F.date_sub(first_date(test_dates_df, spec.date), 1))


def summarize_panel(
    panel: DataFrame, spec: PanelSpec, distinct_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with the panel's row count, date range and named distinct counts."""
    return panel.agg(
        F.count("*").alias("n_rows"),
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
        *(
            F.count_distinct(*columns).alias(name)
            for name, columns in distinct_cols.items()
        ),
    )


def split_overview(
    split: TrainTestSplit, spec: PanelSpec, distinct_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run ``summarize_panel`` on the full, train and test sets, adding each one's row percentage."""
    subsets = {"all": union_all(split), "train": split.train, "test": split.test}
    summary_df = union_with_label(
        "split",
        {
            name: summarize_panel(df, spec, distinct_cols)
            for name, df in subsets.items()
        },
    )
    total_rows = F.max("n_rows").over(Window.partitionBy())
    return summary_df.withColumn(
        "row_pct", safe_ratio(100 * F.col("n_rows"), total_rows)
    )
