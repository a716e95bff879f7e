"""Analytics jobs for trend, volatility, seasonality and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import (
    round_for_ranking,
    null_to_zero,
    all_not_null,
    safe_ratio,
)
from shelfcast.models import changepoints
from shelfcast.models.stl import StlConfig, decompose_stl
from shelfcast.operators import anomalies, seasonality, trends
from shelfcast.operators.outliers import EsdTest, find_outliers
from shelfcast.operators.panel import resample
from shelfcast.operators.ranking import with_rank
from shelfcast.operators.reshape import explode_levels
from shelfcast.plans.forecasts import LEVEL_COLUMNS
from shelfcast.plans.inputs import (
    DEMAND,
    FEED_TARGETS,
    demand_panel,
    demand_reports,
    demand_totals,
    complete_weekly_totals,
    item_sales,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import stage
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import PanelSpec

_WEEKLY_NAMES = {
    "n_periods": "n_weeks",
    "mean": "mean_units",
    "std": "std_units",
    "lag": "lag_weeks",
}


def retailer_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank retailers from fastest growing to fastest declining."""
    totals, spec = demand_totals(spark, data_dir, "retailer_id")
    return trends.rank_by_growth(totals, spec).withColumnsRenamed(_WEEKLY_NAMES)


def top_trending_objects(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find the selling objects with the strongest upward and downward trends."""
    totals, spec = demand_totals(spark, data_dir, "object_id")
    return trends.strongest_trends(totals, spec, count).withColumnsRenamed(
        _WEEKLY_NAMES
    )


def trend_changepoints(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = ("retailer", "object"),
    least_weeks: int = changepoints.MIN_SEGMENT_SIZE,
    penalty: float = changepoints.PENALTY,
) -> DataFrame:
    """Detect sales trend changepoints per retailer and object, with the slope of each segment.

    Weekly totals are seasonally adjusted first so that yearly seasonality isn't mistaken for a
    trend change. A higher ``penalty`` yields fewer changepoints.
    """
    if not levels or any(
        LEVEL_COLUMNS.get(level) not in DEMAND.keys for level in levels
    ):
        raise ValueError(f"levels must be among retailer and object, got {levels}")
    spec = PanelSpec(("level", "member_id"), DEMAND.target)
    id_cols = {level: F.col(LEVEL_COLUMNS[level]) for level in levels}
    reports = demand_reports(spark, data_dir).where(all_not_null(*DEMAND.keys))
    exploded = explode_levels(reports, id_cols, [spec.date, spec.target])
    totals = resample(
        exploded.withColumn("member_id", F.col("member").cast("long")), spec
    )
    components = seasonality.decompose(stage(totals), spec)
    adjusted = components.withColumn(spec.target, spec.value - null_to_zero("seasonal"))
    segments = changepoints.trend_segments(adjusted, spec, least_weeks, penalty)
    return segments.withColumnsRenamed(_WEEKLY_NAMES)


def object_volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank selling objects from most volatile to most stable."""
    totals, spec = demand_totals(spark, data_dir, "object_id")
    return trends.rank_by_volatility(totals, spec).withColumnsRenamed(_WEEKLY_NAMES)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, yearly seasonal and remainder components."""
    return seasonality.decompose(demand_panel(spark, data_dir), DEMAND)


def robust_decomposition(
    spark: SparkSession, data_dir: str, season_length: int = StlConfig.season_length
) -> DataFrame:
    """Decompose each series with robust STL: a full-length trend, seasonality and a remainder."""
    return decompose_stl(
        demand_panel(spark, data_dir), DEMAND, StlConfig(season_length)
    )


def seasonality_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal strength of each series, from 0 to 1."""
    strengths = seasonality.seasonal_strength(demand_panel(spark, data_dir), DEMAND)
    return strengths.withColumnsRenamed(_WEEKLY_NAMES)


def object_seasonality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank selling objects from most to least seasonal, using total sales across retailers."""
    totals, spec = demand_totals(spark, data_dir, "object_id")
    strengths = seasonality.seasonal_strength(totals, spec).where(
        all_not_null("strength")
    )
    ranked = with_rank(strengths, [round_for_ranking("strength").desc(), *spec.keys])
    return ranked.withColumnsRenamed(_WEEKLY_NAMES)


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at the default lags."""
    correlations = seasonality.autocorrelation(demand_panel(spark, data_dir), DEMAND)
    return correlations.withColumnsRenamed(_WEEKLY_NAMES)


def series_anomalies(
    spark: SparkSession,
    data_dir: str,
    weeks: int = anomalies.HISTORY_PERIODS,
    threshold: float = anomalies.THRESHOLD,
) -> DataFrame:
    """Detect weekly spikes and drops in each series using a rolling z-score."""
    return anomalies.find_anomalies(
        demand_panel(spark, data_dir), DEMAND, weeks, threshold
    )


def robust_anomalies(
    spark: SparkSession,
    data_dir: str,
    window: int = EsdTest.window,
    significance: float = EsdTest.significance,
    most_share: float = EsdTest.most_share,
) -> DataFrame:
    """Run an ESD test on each series' full history to detect outliers, including masked ones.

    Each week is compared with a centered rolling median spanning ``window`` weeks on each side.
    """
    esd_test = EsdTest(window, significance, most_share)
    return find_outliers(demand_panel(spark, data_dir), DEMAND, esd_test)


def anomaly_periods(
    spark: SparkSession,
    data_dir: str,
    weeks: int = anomalies.HISTORY_PERIODS,
    threshold: float = anomalies.THRESHOLD,
) -> DataFrame:
    """Rank weeks by the share of series with a spike or drop."""
    return anomalies.rank_anomalous_periods(
        demand_panel(spark, data_dir), DEMAND, weeks, threshold
    )


def feeds_to_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = FEED_TARGETS,
) -> DataFrame:
    """Build and write an insights report for every retailer, store and item in the raw feeds.

    The report gives growth, volatility, seasonality and spike and drop counts for each target.
    An incomplete final week is dropped.
    """
    workspace = Workspace(spark, output_dir)
    levels = {"retailer": F.lit("all"), "store": F.col("store"), "item": F.col("item")}
    sales = explode_levels(
        item_sales(spark, data_dir), levels, ["retailer", "date", *targets]
    )
    weekly_df, spec = complete_weekly_totals(
        sales, ("retailer", "level", "member"), targets
    )
    # Stage each analysis separately so that no task holds both join tables and sort buffers.
    analyses = (
        seasonality.seasonal_strength,
        anomalies.find_anomalies,
        trends.trend_statistics,
    )
    strength_df, anomaly_df, trend_df = run_concurrently(
        spark, lambda fn: stage(fn(weekly_df, spec)), analyses
    )
    keys = list(spec.keys)
    count_exprs = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}s")
        for kind in ("spike", "drop")
    ]
    series_stats = stage(
        trend_df.join(strength_df.drop("n_periods"), keys)
        .join(anomaly_df.groupBy(*keys).agg(*count_exprs), keys, "left")
        .select(
            *keys,
            F.col("n_periods").alias("n_weeks"),
            F.col("mean").alias("mean_value"),
            "slope",
            safe_ratio(F.col("std"), F.col("mean")).alias("cv"),
            "strength",
            *(null_to_zero(name).alias(name) for name in ("n_spikes", "n_drops")),
        )
    )

    def rank_items_by(metric: str) -> DataFrame:
        items = series_stats.where(F.col("level") == "item").select(*keys, metric)
        order = [round_for_ranking(metric).desc_nulls_last(), "member"]
        return with_rank(items, order, by=["target", "retailer"])

    growth_order = [round_for_ranking("slope").desc(), "retailer", "member"]
    by_growth = with_rank(
        series_stats, growth_order, by=["target", "level"], name="growth_rank"
    )
    by_seasonality, by_volatility = run_concurrently(
        spark, rank_items_by, ["strength", "cv"]
    )
    anomalies_by_week = anomaly_df.groupBy(
        "target", "retailer", "level", spec.date
    ).agg(*count_exprs)
    report, *_ = workspace.write_all(
        {
            "reports/feed_insights": by_growth,
            "reports/feed_items_by_seasonality": by_seasonality,
            "reports/feed_items_by_volatility": by_volatility,
            "reports/feed_anomalies_by_week": anomalies_by_week,
        }
    )
    return report
