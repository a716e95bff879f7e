"""Seasonality analysis: heat-map tables, classical decomposition and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import ZERO_TOLERANCE, null_to_zero
from shelfcast.operators.features import add_lag_features
from shelfcast.operators.panel import fill_gaps
from shelfcast.spec import PanelSpec

ISO_WEEKS = range(1, 54)


def mean_by_week(
    panel: DataFrame, spec: PanelSpec, by: Sequence[Column | str]
) -> DataFrame:
    """Compute the count ``n`` and ``mean`` of the values per group and ISO ``week``."""
    return panel.groupBy(*by, F.weekofyear(spec.date).alias("week")).agg(
        F.count(spec.value).alias("n"), F.avg(spec.value).alias("mean")
    )


def pivot_weekly_means(
    panel: DataFrame, spec: PanelSpec, by: Sequence[Column | str]
) -> DataFrame:
    """Pivot ``mean_by_week`` to one row per group, with columns ``week_1`` to ``week_53``."""
    means_df = mean_by_week(panel, spec, by)
    return (
        means_df.withColumn(
            "week", F.concat(F.lit("week_"), F.col("week").cast("string"))
        )
        .groupBy(*means_df.columns[: len(by)])
        .pivot("week", [f"week_{week}" for week in ISO_WEEKS])
        .agg(F.max("mean"))
    )


def _with_seasonal_effects(panel: DataFrame, spec: PanelSpec, season: int) -> DataFrame:
    """Fill gaps in the panel and add ``trend``, the ``_detrended`` value, and ``_effect``, the
    mean detrended value at the row's position in the season.

    The centred moving average uses cumulative sums, so its cost is independent of season length.
    """
    if season < 2:
        raise ValueError(f"a season needs at least two periods, got {season}")
    half_span, timeline = season // 2, spec.timeline
    edge_weight = 1.0 if season % 2 else 0.5
    cumulative_window = timeline.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def centred_sum(col_name: str) -> Column:
        value = F.col(col_name)
        cumsum = F.col(f"{col_name}_through")
        upper = F.lead(cumsum - (1 - edge_weight) * value, half_span).over(timeline)
        return upper - F.lag(cumsum - edge_weight * value, half_span).over(timeline)

    cumsums = {
        f"{name}_through": F.sum(name).over(cumulative_window)
        for name in ("_amount", "_known")
    }
    n_before_span = F.lag(F.col("_known_through") - F.col("_known"), half_span).over(
        timeline
    )
    n_in_span = F.lead("_known_through", half_span).over(timeline) - n_before_span
    position_window = Window.partitionBy(*spec.keys, "_position")
    trend = F.when(
        n_in_span > half_span,
        F.try_divide(centred_sum("_amount"), centred_sum("_known")),
    )
    return (
        fill_gaps(panel, spec)
        .withColumns(
            {
                "_amount": null_to_zero(spec.value),
                "_known": spec.value.isNotNull().cast("int"),
            }
        )
        .withColumns(cumsums)
        .withColumns({"trend": trend, "_place": F.row_number().over(timeline) - 1})
        .withColumn("_detrended", spec.value - F.col("trend"))
        .withColumn("_position", F.col("_place") % season)
        .withColumn("_effect", F.avg("_detrended").over(position_window))
    )


def decompose(
    panel: DataFrame, spec: PanelSpec, season_length: int | None = None
) -> DataFrame:
    """Decompose each series into additive ``trend``, ``seasonal`` and ``remainder`` components.

    The trend is a centred moving average over one season. It is null near the start and end of the
    panel, and where at least half the values in the window are missing.
    """
    season = season_length or spec.grain.season_length
    first_season_effect = F.when(F.col("_place") < season, F.col("_effect"))
    seasonal = F.col("_effect") - F.avg(first_season_effect).over(spec.series)
    return (
        _with_seasonal_effects(panel, spec, season)
        .withColumn("seasonal", seasonal)
        .withColumn("remainder", F.col("_detrended") - F.col("seasonal"))
        .select(*panel.columns, "trend", "seasonal", "remainder")
    )


def seasonal_strength(
    panel: DataFrame, spec: PanelSpec, season_length: int | None = None
) -> DataFrame:
    """Compute the fraction of each series' detrended variance explained by seasonality (0 to 1).

    The result is null for flat series and those with fewer than two seasons of detrended values.
    """
    season = season_length or spec.grain.season_length
    count = F.count("_detrended")
    variance = F.var_samp("_detrended")
    unexplained = F.try_divide(
        F.var_samp(F.col("_detrended") - F.col("_effect")), variance
    )
    strength = F.when(
        (count >= 2 * season) & (variance >= ZERO_TOLERANCE),
        F.greatest(1 - unexplained, F.lit(0.0)),
    )
    return (
        _with_seasonal_effects(panel, spec, season)
        .groupBy(*spec.keys)
        .agg(count.alias("n_periods"), strength.alias("strength"))
    )


def autocorrelation(
    panel: DataFrame, spec: PanelSpec, lags: Sequence[int] | None = None
) -> DataFrame:
    """Compute the autocorrelation of each series at each ``lag``, measured in periods.

    The correlation is null if either the current or the lagged values are constant.
    """
    lags = spec.grain.lags if lags is None else lags

    def correlate_at_lag(lag: int) -> Column:
        pair = spec.value, F.col(f"lag_{lag}")
        denominator = F.sqrt(F.regr_sxx(*pair) * F.regr_syy(*pair))
        return F.struct(
            F.lit(lag).alias("lag"),
            F.regr_count(*pair).alias("n_pairs"),
            F.try_divide(F.regr_sxy(*pair), denominator).alias("correlation"),
        )

    return (
        add_lag_features(fill_gaps(panel, spec), spec, lags)
        .groupBy(*spec.keys)
        .agg(F.array(*map(correlate_at_lag, lags)).alias("lags"))
        .select(*spec.keys, F.inline("lags"))
    )
