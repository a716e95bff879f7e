"""Build panels from raw dated rows: resampling, calendar expansion and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfcast.functions.numeric import (
    as_measure,
    inclusive_range,
    null_to_zero,
    all_not_null,
)
from shelfcast.sources.scratch import stage
from shelfcast.spec import SUNDAY, Grain, PanelSpec, Weekly


def first_date(rows: DataFrame, date_col: str = "date") -> Column:
    """Return the minimum date in ``rows`` as a scalar subquery."""
    return rows.agg(F.min(date_col)).scalar()


def last_date(rows: DataFrame, date_col: str = "date") -> Column:
    """Return the maximum date in ``rows`` as a scalar subquery."""
    return rows.agg(F.max(date_col)).scalar()


def nan_to_null(rows: DataFrame, measure: str) -> Column:
    """Replace NaN with null in a floating-point measure, leaving other types unchanged."""
    is_float = dict(rows.dtypes).get(measure) in ("float", "double")
    return as_measure(measure) if is_float else F.col(measure)


def _total(rows: DataFrame, measure: str) -> Column:
    """Sum a measure. Decimals use maximum precision so that re-aggregation preserves the type."""
    total = F.sum(nan_to_null(rows, measure))
    data_type = rows.schema[measure].dataType
    if isinstance(data_type, DecimalType):
        return total.cast(DecimalType(38, data_type.scale))
    return total


def resample(
    rows: DataFrame,
    spec: PanelSpec,
    sums: Sequence[str] = (),
    greatest: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate raw rows to one row per series and period, dated by the period's first day.

    The target and ``sums`` are summed, and stay null if all their values are null. Columns in
    ``greatest`` take their maximum. Rows with a null key or date are dropped. Partial aggregation
    runs before the shuffle, so a skewed series shuffles at most one row per task and period.
    """
    measures = dict.fromkeys((spec.target, *sums))
    return (
        rows.where(all_not_null(*spec.row_key))
        .groupBy(*spec.keys, spec.grain.floor(spec.date).alias(spec.date))
        .agg(
            *(_total(rows, name).alias(name) for name in measures),
            *(F.max(nan_to_null(rows, name)).alias(name) for name in greatest),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )


def resample_complete_periods(
    rows: DataFrame, spec: PanelSpec, sums: Sequence[str] = ()
) -> DataFrame:
    """Resample daily rows, dropping the last period if the data ends before its final day."""
    panel = stage(resample(rows, spec, sums, _last_day=F.max(spec.date)))
    incomplete_period_start = spec.grain.floor(
        F.date_add(last_date(panel, "_last_day"), 1)
    )
    return panel.where(F.col(spec.date) < incomplete_period_start).drop("_last_day")


def is_partial_period(daily_df: DataFrame, spec: PanelSpec) -> Column:
    """Return whether a panel row's period extends beyond the date range of its daily source."""
    starts_before_data = F.col(spec.date) < first_date(daily_df, spec.date)
    return starts_before_data | (
        spec.grain.last_day(spec.date) > last_date(daily_df, spec.date)
    )


def cross_join_calendar(
    rows: DataFrame, grain: Grain, start: Column, end: Column, date_col: str = "date"
) -> DataFrame:
    """Repeat every row for each period that starts between ``start`` and ``end``, inclusive."""
    periods = inclusive_range(grain.next_index(start), grain.index(end))
    return rows.withColumn(date_col, F.explode(periods)).withColumn(
        date_col, grain.start(F.col(date_col))
    )


def fill_gaps(
    panel: DataFrame,
    spec: PanelSpec,
    carry: Sequence[str] = (),
    span: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add a row for each period a series lacks in the panel's date range, or in a wider ``span``.

    Added rows have null values, except that the columns in ``carry`` take the series maximum.
    Each row is exploded to cover the gap after it, which avoids joining a calendar grid. Later
    windows over the series reuse this shuffle.
    """
    start, end = span or (first_date(panel, spec.date), last_date(panel, spec.date))
    source_period = F.col("_own")
    is_first_row = F.lag(source_period).over(spec.timeline).isNull()
    bounds_df = panel.withColumn("_own", spec.period).withColumns(
        {
            "_from": F.when(is_first_row, spec.grain.index(start)).otherwise(
                source_period
            ),
            "_to": F.coalesce(
                F.lead(source_period).over(spec.timeline) - 1, spec.grain.index(end)
            ),
            **{f"_carried_{name}": F.max(name).over(spec.series) for name in carry},
        }
    )

    def fill_column(name: str) -> Column:
        if name in spec.keys:
            return F.col(name)
        if name == spec.date:
            return spec.grain.start(F.col("_period")).alias(name)
        fill_value = F.col(f"_carried_{name}") if name in carry else None
        return (
            F.when(F.col("_period") == source_period, F.col(name))
            .otherwise(fill_value)
            .alias(name)
        )

    exploded_df = bounds_df.withColumn("_period", F.explode(F.sequence("_from", "_to")))
    return exploded_df.select(*map(fill_column, panel.columns))


def add_missing_periods(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add missing periods to raw rows without aggregating, flagging new rows with ``is_added``.

    Rows not dated on a period's first day are dropped, duplicates are kept, and a null key is
    treated as a regular series key. Only each series' set of periods is shuffled, never the input
    rows.
    """
    is_period_start = F.col(spec.date) == spec.grain.floor(spec.date)
    calendar = inclusive_range(
        spec.grain.next_index(first_date(rows, spec.date)),
        spec.grain.index(last_date(rows, spec.date)),
    )
    missing_df = (
        rows.groupBy(*spec.keys)
        .agg(F.collect_set(F.when(is_period_start, spec.period)).alias("_seen"))
        .select(
            *spec.keys, F.explode(F.array_except(calendar, "_seen")).alias("_period")
        )
        .select(*spec.keys, spec.grain.start(F.col("_period")).alias(spec.date))
    )
    existing_df = rows.where(is_period_start).withColumn("is_added", F.lit(False))
    return existing_df.unionByName(
        missing_df.withColumn("is_added", F.lit(True)), allowMissingColumns=True
    )


def reporting_calendar(
    panel: DataFrame, spec: PanelSpec, by: Sequence[str]
) -> DataFrame:
    """Count expected and reporting series per group and period, over the panel's full calendar.

    A series is expected from its first date to its last. ``n_silent`` counts the expected series
    that have no row for the period.
    """
    reported = F.col("_reported")
    date = F.col(spec.date)
    is_expected = date.between(
        F.min(reported).over(spec.series), F.max(reported).over(spec.series)
    )
    return (
        fill_gaps(panel.select(*spec.row_key, date.alias("_reported")), spec)
        .withColumn("_expected", is_expected)
        .groupBy(*by, spec.date)
        .agg(
            F.count_if("_expected").alias("n_expected"),
            F.count(reported).alias("n_reporting"),
        )
        .withColumn("n_silent", F.col("n_expected") - F.col("n_reporting"))
    )


def daily_completeness(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the date range and the missing and null day counts of each series in a daily panel.

    ``span_weeks`` counts the Sunday-to-Sunday weeks within the series, or -1 if it has no Sunday.
    """
    gap_days = F.datediff(spec.date, F.lag(spec.date).over(spec.timeline)) - 1
    min_date = F.min(spec.date)
    max_date = F.max(spec.date)
    return (
        panel.withColumn("_gap", null_to_zero(gap_days))
        .groupBy(*spec.keys)
        .agg(
            min_date.alias("first_date"),
            max_date.alias("last_date"),
            Weekly(SUNDAY).periods_between(min_date, max_date).alias("span_weeks"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("_gap").cast("int").alias("missing_days"),
            F.count_if(spec.value.isNull()).cast("int").alias("null_days"),
            F.max("_gap").alias("longest_gap"),
        )
    )
