"""Model features: calendar parts, lags, rolling statistics and cross-series comparisons.

Lags and rolling windows are row-based, so by default they expect a panel without gaps.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.dates import CALENDAR_PARTS, calendar_parts
from shelfcast.functions.numeric import epsilon_ratio, all_not_null
from shelfcast.operators.lookups import (
    Lookup,
    join_lookups,
    group_statistics,
    join_as_planned,
    plan_lookup_join,
)
from shelfcast.operators.panel import fill_gaps, first_date, last_date
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import stage
from shelfcast.sources.series_table import estimate_bucket_count, stage_by_series
from shelfcast.spec import WEEKLY, PanelSpec

# Maps each rolling statistic to its window aggregate and the equivalent array function.
_ROLLING_STATISTICS = {
    "mean": (F.avg, arrays.mean),
    "std": (F.stddev_samp, arrays.sample_deviation),
    "max": (F.max, F.array_max),
    "min": (F.min, F.array_min),
}


@dataclass(frozen=True)
class HistoryFeatures:
    """Features computed from a series' earlier periods; none uses the current row's value.

    ``windows`` are the rolling window lengths, and ``growth`` the spans over which the previous
    period's value is compared with an older one.
    """

    lags: Sequence[int] = WEEKLY.lags
    windows: Sequence[int] = (4, 8, 12)
    growth: Sequence[int] = (4, 8)

    def __post_init__(self) -> None:
        if any(length < 1 for length in (*self.lags, *self.windows, *self.growth)):
            raise ValueError(
                f"lags, windows and growth spans must be at least 1, got {self}"
            )

    @property
    def reach(self) -> int:
        """The maximum lookback of the features, in periods."""
        return max(
            (*self.lags, *self.windows, *(span + 1 for span in self.growth)), default=0
        )

    @property
    def lag_names(self) -> list[str]:
        """The names of the lag columns."""
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def names(self) -> list[str]:
        """The names of all feature columns, in order."""
        rolling_names = [
            f"rolling_{name}_{n}" for n in self.windows for name in _ROLLING_STATISTICS
        ]
        return [
            *self.lag_names,
            *rolling_names,
            *(f"rolling_growth_{span}" for span in self.growth),
        ]

    def add_to(
        self, panel: DataFrame, spec: PanelSpec, has_gaps: bool = False
    ) -> DataFrame:
        """Add the features to every row. They share one shuffle, sort and window pass.

        With ``has_gaps``, range frames over periods replace row frames. That costs more per row,
        but gives a sparse panel the same features as a gap-filled one without filling it.
        """
        value = F.col("_value")

        def trailing_window(max_lag: int, min_lag: int) -> WindowSpec:
            if has_gaps:
                return spec.series.orderBy("_period").rangeBetween(-max_lag, -min_lag)
            return spec.timeline.rowsBetween(-max_lag, -min_lag)

        def build_lag(lag: int) -> Column:
            if has_gaps:
                return F.max(value).over(trailing_window(lag, lag))
            return F.lag(value, lag).over(spec.timeline)

        def build_rolling(length: int) -> list[Column]:
            frame = trailing_window(length, 1)
            return [
                aggregate(value).over(frame)
                for aggregate, _ in _ROLLING_STATISTICS.values()
            ]

        temp_cols = {"_value": spec.value, "_period": spec.period}
        return (
            panel.withColumns(temp_cols)
            .withColumns(self._columns(build_lag, build_rolling))
            .drop(*temp_cols)
        )

    def after(self, recent_values: Column) -> dict[str, Column]:
        """Return the next period's features, given an array of consecutive ``recent_values``."""

        def build_rolling(length: int) -> list[Column]:
            values = F.array_compact(arrays.take_last(recent_values, length))
            return [statistic(values) for _, statistic in _ROLLING_STATISTICS.values()]

        return self._columns(
            lambda lag: arrays.element_from_end(recent_values, lag), build_rolling
        )

    def _columns(
        self,
        build_lag: Callable[[int], Column],
        build_rolling: Callable[[int], list[Column]],
    ) -> dict[str, Column]:
        columns = [build_lag(lag) for lag in self.lags]
        for length in self.windows:
            columns += build_rolling(length)
        for span in self.growth:
            baseline = build_lag(span + 1)
            columns.append(epsilon_ratio(build_lag(1) - baseline, F.abs(baseline)))
        return dict(zip(self.names, columns, strict=True))


@dataclass(frozen=True)
class GroupFeature:
    """A feature whose ``value`` is computed from a row and its group's aggregate ``statistics``."""

    name: str
    by: Sequence[str]
    statistics: Mapping[str, Column]
    value: Column


def add_calendar_features(
    df: DataFrame, date_col: str = "date", origin: Column | None = None
) -> DataFrame:
    """Add calendar parts, season flags and the weeks since ``origin`` or the first date."""
    origin = first_date(df, date_col) if origin is None else origin
    return df.withColumns(calendar_parts(date_col, origin))


def add_lag_features(
    panel: DataFrame,
    spec: PanelSpec,
    lags: Sequence[int] | None = None,
    keep_type: bool = False,
) -> DataFrame:
    """Add ``lag_k`` for ``lags`` or the grain's default lags, as doubles unless ``keep_type``."""
    features = HistoryFeatures(
        spec.grain.lags if lags is None else lags, windows=(), growth=()
    )
    value = F.col(spec.target) if keep_type else spec.value
    lag_cols = (F.lag(value, lag).over(spec.timeline) for lag in features.lags)
    return panel.withColumns(dict(zip(features.lag_names, lag_cols, strict=True)))


def add_rolling_features(
    panel: DataFrame, spec: PanelSpec, windows: Sequence[int] = HistoryFeatures.windows
) -> DataFrame:
    """Add the mean, stddev, max and min of the previous ``windows`` periods, and growth rates."""
    return HistoryFeatures(lags=(), windows=windows).add_to(panel, spec)


def add_series_features(
    panel: DataFrame,
    spec: PanelSpec,
    history: HistoryFeatures = HistoryFeatures(),
    origin: Column | None = None,
    has_gaps: bool = False,
) -> DataFrame:
    """Add all per-series features: calendar parts, lags and rolling statistics."""
    origin = first_date(panel, spec.date) if origin is None else origin
    features_df = add_calendar_features(
        history.add_to(panel, spec, has_gaps), spec.date, origin
    )
    return features_df.select(*panel.columns, *CALENDAR_PARTS, *history.names)


def _zscore(value: Column, mean: Column, stddev: Column) -> Column:
    return epsilon_ratio(value - mean, F.coalesce(stddev, F.lit(1.0)))


def comparison_features(
    spec: PanelSpec, retailer_col: str, item_col: str
) -> list[GroupFeature]:
    """Define the row's share of its retailer's period total, and its z-score within the item.

    Both use the row's own value, so they are descriptive only: they would leak a model's target.
    """
    return [
        GroupFeature(
            "object_share_of_retailer",
            by=[retailer_col, spec.date],
            statistics={"_retailer_total": F.sum(spec.value)},
            value=epsilon_ratio(spec.value, F.col("_retailer_total")),
        ),
        GroupFeature(
            "object_zscore",
            by=[item_col],
            statistics={
                "_item_mean": F.avg(spec.value),
                "_item_std": F.stddev_samp(spec.value),
            },
            value=_zscore(spec.value, F.col("_item_mean"), F.col("_item_std")),
        ),
    ]


def hierarchy_mean_features(
    spec: PanelSpec, levels: Sequence[str], previous: str = "lag_1"
) -> list[GroupFeature]:
    """Define one feature per hierarchy level: the mean of ``previous`` by that level and date."""
    return [
        GroupFeature(
            f"{level}_avg_lag1",
            by=[level, spec.date],
            statistics={f"_{level}_mean": F.avg(previous)},
            value=F.col(f"_{level}_mean"),
        )
        for level in levels
    ]


def add_group_features(panel: DataFrame, features: Sequence[GroupFeature]) -> DataFrame:
    """Add cross-series features.

    One retailer or category may hold much of the panel, so groups are aggregated and joined back
    to avoid skewed window partitions.
    """
    if not features:
        return panel
    staged_df = stage(panel)
    lookups = [
        group_statistics(staged_df, feature.by, feature.statistics)
        for feature in features
    ]
    feature_cols = [feature.value.alias(feature.name) for feature in features]
    return join_lookups(staged_df, *lookups).select(*panel.columns, *feature_cols)


def _add_bucketed_group_features(
    stored: DataFrame, spec: PanelSpec, buckets: int, features: Sequence[GroupFeature]
) -> DataFrame:
    """Add cross-series features to a panel bucketed by series, avoiding a shuffle if possible."""

    def stage_and_plan(feature: GroupFeature) -> tuple[Lookup, DataFrame | None]:
        lookup = group_statistics(stored, feature.by, feature.statistics)
        lookup = replace(lookup, table=stage(lookup.table))
        return lookup, plan_lookup_join(stored, lookup)

    joined_df = stored
    null_keys_df = stored.where(~all_not_null(*spec.row_key))
    for lookup, hot_keys in run_concurrently(
        stored.sparkSession, stage_and_plan, features
    ):
        has_timelines = spec.keys and {spec.date} < set(lookup.on)
        if hot_keys is not None and has_timelines and null_keys_df.isEmpty():
            joined_df = _join_timelines(joined_df, stored, spec, buckets, lookup)
        else:
            joined_df = join_as_planned(joined_df, lookup, hot_keys)
    return joined_df.withColumns({feature.name: feature.value for feature in features})


def _join_timelines(
    df: DataFrame, stored: DataFrame, spec: PanelSpec, buckets: int, lookup: Lookup
) -> DataFrame:
    """Join a large lookup on group keys and date, shuffling only one row per series and group.

    The lookup is collected into arrays per group. Each series selects the values for its own
    dates from them, and the result is repartitioned to match the panel's buckets.
    """
    group_keys = [name for name in lookup.on if name != spec.date]
    value_cols = [name for name in lookup.table.columns if name not in lookup.on]

    def collect_structs(
        table: DataFrame, by: Sequence[str], *columns: str
    ) -> DataFrame:
        return table.groupBy(*by).agg(F.collect_list(F.struct(*columns)).alias("_all"))

    def value_at_date(values_col: str, dates_col: str, date: Column) -> Column:
        return F.get(values_col, F.array_position(dates_col, date).cast("int") - 1)

    def align_to_dates(name: str) -> Column:
        return F.transform("_dates", lambda date: value_at_date(name, "_known", date))

    timelines_df = collect_structs(
        lookup.table, group_keys, spec.date, *value_cols
    ).select(
        *group_keys,
        F.col("_all")[spec.date].alias("_known"),
        *(f"_all.{name}" for name in value_cols),
    )
    members = stored.groupBy(*dict.fromkeys([*spec.keys, *group_keys]))
    members = stage(members.agg(F.collect_list(spec.date).alias("_dates")))
    members = join_lookups(members, Lookup(timelines_df, group_keys, "inner"))
    aligned_df = members.withColumns(
        {name: align_to_dates(name) for name in value_cols}
    )
    series_df = collect_structs(
        aligned_df.repartition(buckets, *spec.keys), spec.keys, "_dates", *value_cols
    ).select(
        *spec.keys,
        *(F.flatten(f"_all.{name}").alias(name) for name in ("_dates", *value_cols)),
    )
    row_values = {
        name: value_at_date(name, "_dates", F.col(spec.date)) for name in value_cols
    }
    return (
        df.join(series_df.hint("merge"), list(spec.keys), "left")
        .withColumns(row_values)
        .drop("_dates")
    )


def _expanding_moments(panel: DataFrame, spec: PanelSpec, item_col: str) -> DataFrame:
    """Compute, per item and period, the mean and standard deviation of all earlier values.

    The window runs over one row per item and period. Each period adds its own squared deviations
    plus those of its mean from the earlier mean (Chan, Golub and LeVeque, 1979), which is
    numerically stable where a difference of large sums of squares would not be.
    """
    period_stats_df = (
        panel.where(all_not_null(item_col, spec.value))
        .groupBy(item_col, spec.date)
        .agg(
            F.count("*").alias("n"),
            F.sum(spec.value).alias("total"),
            F.var_pop(spec.value).alias("variance"),
        )
    )
    expanding_window = Window.partitionBy(item_col).orderBy(spec.date)
    n, total, cum_n, cum_total = map(F.col, ("n", "total", "all_n", "all_total"))
    delta = F.coalesce(
        total / n - F.try_divide(cum_total - total, cum_n - n), F.lit(0.0)
    )
    squared_deviations = n * (F.col("variance") + delta * delta * (cum_n - n) / cum_n)
    cumulative_df = period_stats_df.withColumns(
        {
            "all_n": F.sum(n).over(expanding_window),
            "all_total": F.sum(total).over(expanding_window),
        }
    )
    return cumulative_df.select(
        item_col,
        spec.grain.shift(spec.date, 1).alias("_next"),
        (cum_total / cum_n).alias("_mean"),
        F.sqrt(
            F.try_divide(F.sum(squared_deviations).over(expanding_window), cum_n - 1)
        ).alias("_std"),
    ).withColumnRenamed("_next", spec.date)


def add_lagged_comparisons(
    panel: DataFrame, spec: PanelSpec, retailer_col: str, item_col: str
) -> DataFrame:
    """Add ``share_lag1`` and ``zscore_lag1``: comparison features without target leakage.

    ``panel`` must have ``lag_1``, which is compared with its retailer's total and with all of the
    item's values before the row's period.
    """
    staged_df = stage(panel)
    previous = F.col("lag_1")
    return join_lookups(
        staged_df,
        group_statistics(
            staged_df, [retailer_col, spec.date], {"_total": F.sum(previous)}
        ),
        Lookup(_expanding_moments(staged_df, spec, item_col), [item_col, spec.date]),
    ).select(
        *panel.columns,
        epsilon_ratio(previous, F.col("_total")).alias("share_lag1"),
        _zscore(previous, F.col("_mean"), F.col("_std")).alias("zscore_lag1"),
    )


def build_features(
    panel: DataFrame,
    spec: PanelSpec,
    history: HistoryFeatures = HistoryFeatures(),
    compare: tuple[str, str] | None = None,
    hierarchy: Sequence[str] = (),
) -> DataFrame:
    """Fill the gaps of a panel and add all features.

    ``compare`` names the retailer and item columns for ``comparison_features``, and ``hierarchy``
    the levels for ``hierarchy_mean_features``; levels missing from the panel are skipped.

    The panel is materialized once, bucketed by series. The group statistics read only the columns
    they need from that copy. Their features are null in a gap, so they are joined before gap
    filling. Unless the items are too many to broadcast, no join or window shuffles the panel.
    """
    levels = [level for level in hierarchy if level in panel.columns]
    group_features = comparison_features(spec, *compare) if compare else []
    group_features += hierarchy_mean_features(spec, levels, previous="_previous")
    buckets = estimate_bucket_count(panel)
    is_consecutive = F.lag(spec.period).over(spec.timeline) == spec.period - 1
    previous = {
        "_previous": F.when(is_consecutive, F.lag(spec.value).over(spec.timeline))
    }
    partitioned_df = panel.repartition(buckets, *spec.keys).withColumns(
        previous if levels else {}
    )
    stored = stage_by_series(partitioned_df, spec, buckets)
    get_date_range = stored.agg(F.min(spec.date), F.max(spec.date)).first
    join_group_features = partial(
        _add_bucketed_group_features, stored, spec, buckets, group_features
    )
    date_range, enriched_df = run_concurrently(
        panel.sparkSession, operator.call, [get_date_range, join_group_features]
    )
    start_date, end_date = (F.lit(date).cast("date") for date in date_range)
    enriched_df = enriched_df.select(
        *panel.columns, *(feature.name for feature in group_features)
    )
    filled_df = fill_gaps(enriched_df, spec, span=(start_date, end_date))
    features_df = add_series_features(filled_df, spec, history, origin=start_date)
    return features_df.select(
        *panel.columns,
        *CALENDAR_PARTS,
        *history.names,
        *(feature.name for feature in group_features),
    )


def drop_rows_with_null_lags(
    features: DataFrame, history: HistoryFeatures = HistoryFeatures()
) -> DataFrame:
    """Drop the feature rows in which any lag is null."""
    return features.where(all_not_null(*history.lag_names))


def features_for_new_rows(
    past_df: DataFrame,
    new_df: DataFrame,
    spec: PanelSpec,
    periods: int,
    history: HistoryFeatures = HistoryFeatures(),
) -> DataFrame:
    """Compute every series' lag and rolling features for the last ``periods`` periods.

    ``new_df`` holds those periods. Only the part of ``past_df`` within the features' lookback is
    shuffled, so a series that has been inactive for longer than that gets no rows.
    """
    end_date = last_date(new_df, spec.date)
    start_date = spec.grain.shift(end_date, 1 - periods)
    lookback_start = spec.grain.shift(start_date, -history.reach)
    recent_df = past_df.where(F.col(spec.date) >= lookback_start).unionByName(new_df)
    filled_df = fill_gaps(recent_df, spec, span=(lookback_start, end_date))
    return history.add_to(filled_df, spec).where(F.col(spec.date) >= start_date)
