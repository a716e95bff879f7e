"""Forecast evaluation. A pair is a row with an ``actual`` and a ``prediction`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import METRICS, AccuracyMetrics
from shelfcast.functions.numeric import (
    EPSILON,
    as_measure,
    round_for_ranking,
    all_not_null,
    safe_ratio,
)
from shelfcast.operators.lookups import Lookup, join_lookups, group_statistics
from shelfcast.operators.panel import first_date, last_date
from shelfcast.operators.ranking import with_rank
from shelfcast.spec import PanelSpec

MODEL_COLUMN = "model_name"


def join_actuals(forecasts: DataFrame, panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Join forecasts to the panel on series and date, renaming the target to ``actual``.

    This is a many-to-one inner join, so unmatched forecasts are dropped.
    """
    date_range = first_date(forecasts, spec.date), last_date(forecasts, spec.date)
    actuals_df = panel.where(F.col(spec.date).between(*date_range)).withColumnRenamed(
        spec.target, "actual"
    )
    return forecasts.join(actuals_df, spec.row_key)


def accuracy_by(
    pairs: DataFrame, segments: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the scored pair count ``n`` and the metrics per segment, excluding null segments."""
    metric_exprs = AccuracyMetrics().columns("n", *metrics)
    return pairs.where(all_not_null(*segments)).groupBy(*segments).agg(*metric_exprs)


def rank_models(
    scores: DataFrame, segments: Sequence[str] = (), by: str = "mae"
) -> DataFrame:
    """Add each model's ``rank`` within its segment by the metric ``by``, breaking ties by name."""
    rank_window = Window.partitionBy(*segments).orderBy(
        round_for_ranking(by).asc_nulls_last(), MODEL_COLUMN
    )
    return scores.withColumn("rank", F.row_number().over(rank_window))


def leaderboard(
    pairs: DataFrame, metrics: Sequence[str] = METRICS, by: str = "mae"
) -> DataFrame:
    """Return one row per model with its metrics and rank."""
    return rank_models(accuracy_by(pairs, [MODEL_COLUMN], metrics), by=by)


def mark_common_pairs(pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``is_common``: whether every model has a finite prediction for the row's ``key_cols``.

    Each key must have a row for every model. Non-finite predictions are set to null.
    """
    finite_prediction = F.when(F.abs("prediction") < math.inf, F.col("prediction"))
    is_common = F.bool_and(F.isnotnull("prediction")).over(
        Window.partitionBy(*key_cols)
    )
    return pairs.withColumn("prediction", finite_prediction).withColumn(
        "is_common", is_common
    )


def common_pairs_leaderboard(
    pairs: DataFrame, segments: Sequence[str] = ()
) -> DataFrame:
    """Rank models per segment on their common pairs, so missing predictions give no advantage.

    ``n_forecast`` is each model's coverage: the number of non-null actuals it has a prediction for.
    """
    common_metrics = AccuracyMetrics(
        prediction=F.when(F.col("is_common"), F.col("prediction"))
    )
    scores = pairs.groupBy(*segments, MODEL_COLUMN).agg(
        AccuracyMetrics().n().alias("n_forecast"),
        *common_metrics.columns("n", *METRICS),
    )
    return rank_models(scores, segments)


def mark_best_model(scores: DataFrame, by: Sequence[str], error_col: str) -> DataFrame:
    """Flag each group's lowest-error model with ``is_best``, breaking ties by name.

    ``scores`` must have one row per model and group.
    """
    window = Window.partitionBy(*by)
    candidate = F.when(
        F.col(error_col) <= F.min(error_col).over(window) + EPSILON, F.col(MODEL_COLUMN)
    )
    is_best = F.col(MODEL_COLUMN).eqNullSafe(F.min("_contender").over(window))
    return scores.withColumn("_contender", candidate).select(
        *scores.columns, is_best.alias("is_best")
    )


def rank_segments_by_error(
    pairs: DataFrame, segment: str, metric: str = "mae"
) -> DataFrame:
    """Rank each model's segments from best to worst, with their share of its total error."""
    errors_df = accuracy_by(
        pairs, [MODEL_COLUMN, segment], [metric, "total_error"]
    ).where(F.col("n") > 0)
    ranked_df = with_rank(
        errors_df,
        [round_for_ranking(metric).asc_nulls_last(), segment],
        by=[MODEL_COLUMN],
    )
    model_totals = group_statistics(
        ranked_df, [MODEL_COLUMN], {"model_error": F.sum("total_error")}
    )
    error_share = safe_ratio(F.col("total_error"), F.col("model_error"))
    return join_lookups(ranked_df, model_totals).select(
        MODEL_COLUMN, segment, "n", metric, error_share.alias("error_share"), "rank"
    )


def mean_forecast_and_actual(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean actual and prediction per group. Each ignores only its own missing values."""
    return (
        pairs.where(all_not_null(*by))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(as_measure("actual")).alias("mean_actual"),
            F.avg(as_measure("prediction")).alias("mean_prediction"),
        )
    )


def latest_value_lookup(
    requests: DataFrame,
    panel: DataFrame,
    spec: PanelSpec,
    as_of_col: str,
    output_col: str,
) -> Lookup:
    """Build an as-of lookup of the latest value on or before each series and date in ``requests``.

    The distinct requests are unioned with the panel and forward-filled to avoid a range join.
    """
    keys_df = (
        requests.where(all_not_null(*spec.keys, as_of_col))
        .select(*spec.keys, as_of_col)
        .distinct()
    )
    values_df = panel.select(
        *spec.keys, F.col(spec.date).alias(as_of_col), spec.value.alias(output_col)
    )
    is_request = F.isnull(output_col)
    fill_window = spec.series.orderBy(as_of_col, is_request).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_df = (
        values_df.where(all_not_null(output_col))
        .unionByName(keys_df, allowMissingColumns=True)
        .withColumn("_latest", F.last(output_col, ignorenulls=True).over(fill_window))
        .where(is_request)
        .select(*spec.keys, as_of_col, F.col("_latest").alias(output_col))
    )
    return Lookup(latest_df, [*spec.keys, as_of_col])


def skill_by_horizon(
    forecasts: DataFrame,
    panel: DataFrame,
    spec: PanelSpec,
    origin_col: str = "origin_date",
) -> DataFrame:
    """Compare MAE per model and horizon, in whole periods, with a naive forecast that repeats the
    last value known at ``origin_col``. A positive ``skill`` means the model beats that baseline.
    """
    step = spec.period - spec.grain.next_index(origin_col)
    future_df = forecasts.withColumn("step", step).where(
        (F.col("step") >= 1) & all_not_null(MODEL_COLUMN, as_measure("prediction"))
    )
    naive_lookup = latest_value_lookup(future_df, panel, spec, origin_col, "naive")
    mae = AccuracyMetrics().mae()
    naive_mae = AccuracyMetrics(prediction="naive").mae()
    return (
        join_lookups(join_actuals(future_df, panel, spec), naive_lookup)
        .where(all_not_null("naive", as_measure("actual")))
        .groupBy(MODEL_COLUMN, "step")
        .agg(
            F.count("*").alias("n"),
            mae.alias("mae"),
            naive_mae.alias("naive_mae"),
            (1 - F.try_divide(mae, naive_mae)).alias("skill"),
        )
    )
