"""Detect spikes and drops in each series using rolling z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import epsilon_ratio, all_not_null
from shelfcast.spec import PanelSpec

HISTORY_PERIODS = 12
THRESHOLD = 3.0


def add_rolling_zscore(
    panel: DataFrame, spec: PanelSpec, periods: int = HISTORY_PERIODS
) -> DataFrame:
    """Add the rolling mean (``expected``), standard deviation (``spread``) and z-score (``z``).

    The window covers the preceding ``periods`` calendar periods. Rows with a missing value, or with
    fewer than two observations in the window, are dropped.
    """
    trailing_window = spec.series.orderBy("_period").rangeBetween(-periods, -1)
    rolling_stats = {
        "expected": F.avg(spec.value).over(trailing_window),
        "spread": F.stddev_samp(spec.value).over(trailing_window),
    }
    z = epsilon_ratio(spec.value - F.col("expected"), F.col("spread"))
    with_stats = (
        panel.withColumn("_period", spec.period)
        .withColumns(rolling_stats)
        .drop("_period")
    )
    return with_stats.withColumn("z", z).where(all_not_null("z"))


def find_anomalies(
    panel: DataFrame,
    spec: PanelSpec,
    periods: int = HISTORY_PERIODS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return rows whose absolute z-score exceeds ``threshold``, labelled as a spike or a drop."""
    kind = F.when(F.col("z") > 0, "spike").otherwise("drop")
    scored = add_rolling_zscore(panel, spec, periods)
    return scored.where(F.abs("z") > threshold).withColumn("kind", kind)


def rank_anomalous_periods(
    panel: DataFrame,
    spec: PanelSpec,
    periods: int = HISTORY_PERIODS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Rank dates by the fraction of scored series with a spike or a drop."""
    n_spikes = F.count_if(F.col("z") > threshold)
    n_drops = F.count_if(F.col("z") < -threshold)
    counts_by_date = (
        add_rolling_zscore(panel, spec, periods)
        .groupBy(spec.date)
        .agg(
            F.count("*").alias("n_scored"),
            n_spikes.alias("n_spikes"),
            n_drops.alias("n_drops"),
            ((n_spikes + n_drops) / F.count("*")).alias("anomaly_share"),
        )
    )
    # The unpartitioned window is safe because there is only one row per date.
    rank_window = Window.orderBy(F.desc("anomaly_share"), spec.date)
    return counts_by_date.withColumn("rank", F.row_number().over(rank_window))
