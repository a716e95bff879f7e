"""Jobs that evaluate forecasts from external systems against actual sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import scoring
from shelfcast.operators.scoring import MODEL_COLUMN
from shelfcast.plans.inputs import DEMAND, delivered_forecasts, demand_panel


def _load_forecast_pairs(
    spark: SparkSession, data_dir: str, segments: Sequence[str] = ()
) -> DataFrame:
    forecasts = delivered_forecasts(spark, data_dir)
    attribute_cols = [name for name in segments if name not in forecasts.columns]
    return scoring.join_actuals(
        forecasts, demand_panel(spark, data_dir, *attribute_cols), DEMAND
    )


def score_forecasts(
    spark: SparkSession, data_dir: str, rank_by: str = "mae"
) -> DataFrame:
    """Compute the six accuracy metrics for each external model and rank the models."""
    return scoring.leaderboard(_load_forecast_pairs(spark, data_dir), by=rank_by)


def metrics_by_segment(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[str] = ("category", "sales_region"),
) -> DataFrame:
    """Compute each model's accuracy metrics, grouped by the given demand or forecast columns."""
    return scoring.accuracy_by(
        _load_forecast_pairs(spark, data_dir, segments), [MODEL_COLUMN, *segments]
    )


def retailer_error_ranking(
    spark: SparkSession, data_dir: str, metric: str = "mae"
) -> DataFrame:
    """Rank retailers by forecast error for each model, with their share of the total error."""
    return scoring.rank_segments_by_error(
        _load_forecast_pairs(spark, data_dir), "retailer_id", metric
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean forecast and mean actual sales per model, retailer and week."""
    return scoring.mean_forecast_and_actual(
        _load_forecast_pairs(spark, data_dir),
        [MODEL_COLUMN, "retailer_id", DEMAND.date],
    )


def skill_over_naive_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's skill score against the naive forecast, by horizon in weeks."""
    return scoring.skill_by_horizon(
        delivered_forecasts(spark, data_dir), demand_panel(spark, data_dir), DEMAND
    )
