"""Streaming jobs that incrementally update a stored table as files arrive, and return that table.

Arbitrarily late rows must be included, so no watermark could bound a state store. State is kept in
stored tables instead. Each micro-batch appends its changes or rewrites only the affected month
partitions. Results are independent of batch size, arrival order and restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.models.baselines import ExponentialSmoothing, MovingAverage, Naive
from shelfcast.models.series import History, build_series_histories
from shelfcast.operators import merge
from shelfcast.operators.anomalies import HISTORY_PERIODS, find_anomalies
from shelfcast.operators.panel import first_date, resample
from shelfcast.operators.reshape import union_all
from shelfcast.operators.scoring import MODEL_COLUMN, accuracy_by, join_actuals
from shelfcast.plans.inputs import (
    CATEGORY_DAYS,
    DEMAND,
    rename_week_date,
    delivered_forecasts,
    sales_totals,
)
from shelfcast.sources.feeds import FEEDS, SF, WG, to_unified_schema
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.stored_table import month_label, collect_months, expand_months
from shelfcast.sources.series_table import repartition_if_large
from shelfcast.sources.tables import WEEKLY_DEMAND
from shelfcast.sources.workspace import Workspace
from shelfcast.spec import MONTHLY, PanelSpec
from shelfcast.streaming.runner import Pace, run_incremental_update, run_stream

PRODUCT_WEEKS = PanelSpec(("product",), "qty_sold")
# Treats each weekday of a daily series as a separate weekly series.
CATEGORY_WEEKDAYS = PanelSpec((*CATEGORY_DAYS.keys, "weekday"), CATEGORY_DAYS.target)
DELIVERY_COLUMNS = ("filename", "filedate", "rownumber")


def stream_unify_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append new files from all feeds to a unified sales table, exactly once."""
    workspace = Workspace(spark, output_dir)
    path = workspace.path("processed/streamed_sales")
    sales_df = union_all(
        to_unified_schema(
            feed.table.stream(spark, data_dir, pace.files_per_batch), feed
        )
        for feed in FEEDS
    )
    writer = sales_df.writeStream.format("parquet").option("path", path)
    run_stream(writer, workspace.path("streams/sales"), pace)
    return spark.read.schema(sales_df.schema).parquet(path)


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update weekly product totals as transaction files arrive."""
    workspace = Workspace(spark, output_dir)
    table = workspace.table(
        "processed/weekly_product_totals", rule=MergeRule(PRODUCT_WEEKS.row_key)
    )
    sales_df = to_unified_schema(
        SF.table.stream(spark, data_dir, pace.files_per_batch), SF
    )
    compute_totals = partial(sales_totals, spec=PRODUCT_WEEKS)
    run_incremental_update(
        table,
        sales_df,
        compute_totals,
        table.append,
        workspace.path("streams/weekly_totals"),
        pace,
    )
    return table.read()


def stream_distinct_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate transactions that are redelivered unchanged, however often or late."""
    workspace = Workspace(spark, output_dir)
    table = workspace.table("processed/distinct_transactions", SF.column("date"))
    transactions_df = SF.table.stream(spark, data_dir, pace.files_per_batch).drop(
        *DELIVERY_COLUMNS
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        merge.append_new_rows(table, batch_df, load_id)

    checkpoint_dir = workspace.path("streams/distinct")
    run_incremental_update(
        table,
        transactions_df,
        lambda df: df.distinct(),
        write_batch,
        checkpoint_dir,
        pace,
    )
    return table.read()


def _aggregate_weekly_units(reports: DataFrame) -> DataFrame:
    return resample(
        repartition_if_large(rename_week_date(reports), DEMAND.keys), DEMAND
    )


def stream_smoothed_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    buckets: int = MergeRule.buckets,
) -> DataFrame:
    """Update each series' flat forecasts as weekly reports and late corrections arrive.

    Each micro-batch reads history only for the series it contains. The number of ``buckets`` is
    fixed by the first run; use more buckets for small batches over a long history.
    """
    workspace = Workspace(spark, output_dir)
    panel_rule = MergeRule(DEMAND.row_key, bucket_by=DEMAND.keys, buckets=buckets)
    panel_table = workspace.table("streams/levels_panel", rule=panel_rule)
    levels_table = workspace.table(
        "forecasts/current_levels", rule=MergeRule(DEMAND.keys, ["revision"])
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        panel_table.append(batch_df, load_id)
        levels_df = _compute_current_levels(panel_table.read_keys(batch_df))
        levels_table.append(
            levels_df.withColumn("revision", F.lit(levels_table.version)), load_id
        )

    reports = WEEKLY_DEMAND.stream(spark, data_dir, pace.files_per_batch)
    run_incremental_update(
        levels_table,
        reports,
        _aggregate_weekly_units,
        write_batch,
        workspace.path("streams/levels"),
        pace,
    )
    return levels_table.read().drop("revision")


def _compute_current_levels(panel: DataFrame) -> DataFrame:
    history = History()
    models = Naive(), MovingAverage(), ExponentialSmoothing()
    return build_series_histories(panel, DEMAND).select(
        *DEMAND.keys,
        F.size(history.values).cast("bigint").alias("n_weeks"),
        DEMAND.grain.start(arrays.element_from_end(history.periods)).alias("last_date"),
        *(model.level(history.values).alias(model.name) for model in models),
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor the weekly error and bias of each model's delivered forecasts as actuals arrive."""
    workspace = Workspace(spark, output_dir)
    panel_table = workspace.table("streams/accuracy_panel", DEMAND.date)
    accuracy_table = workspace.table("reports/weekly_accuracy", DEMAND.date)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        merge.add_to_totals(panel_table, batch_df, DEMAND.row_key, load_id)
        affected_months = collect_months(batch_df, DEMAND.date)
        start_date = MONTHLY.floor(first_date(batch_df, DEMAND.date))
        forecasts_df = delivered_forecasts(spark, data_dir).where(
            F.col(DEMAND.date) >= start_date
        )
        joined_df = join_actuals(
            forecasts_df, panel_table.read(affected_months), DEMAND
        )
        metrics_df = accuracy_by(
            joined_df, [MODEL_COLUMN, DEMAND.date], ["mae", "bias", "wape"]
        )
        accuracy_table.replace(affected_months, metrics_df.where(F.col("n") > 0))

    reports = WEEKLY_DEMAND.stream(spark, data_dir, pace.files_per_batch)
    run_incremental_update(
        accuracy_table,
        reports,
        _aggregate_weekly_units,
        write_batch,
        workspace.path("streams/accuracy"),
        pace,
    )
    return accuracy_table.read()


def stream_daily_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain alerts for daily spikes and drops per store and category, against the same weekday.

    A late-arriving row can raise or retract alerts on its own date and in the following weeks.
    """
    workspace = Workspace(spark, output_dir)
    date_col = CATEGORY_DAYS.date
    panel_table = workspace.table("streams/alerts_panel", date_col)
    alerts_table = workspace.table("reports/daily_alerts", date_col)
    lookback_days = 7 * HISTORY_PERIODS

    def aggregate_daily_units(batch_df: DataFrame) -> DataFrame:
        return resample(to_unified_schema(batch_df, WG), CATEGORY_DAYS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        merge.add_to_totals(panel_table, batch_df, CATEGORY_DAYS.row_key, load_id)
        affected_months = expand_months(
            collect_months(batch_df, date_col), lookback_days
        )
        history_df = panel_table.read(
            expand_months(affected_months, -lookback_days)
        ).withColumn("weekday", F.weekday(date_col))
        anomalies_df = find_anomalies(history_df, CATEGORY_WEEKDAYS).drop("weekday")
        alerts_table.replace(
            affected_months,
            anomalies_df.where(month_label(date_col).isin(affected_months)),
        )

    feed_df = WG.table.stream(spark, data_dir, pace.files_per_batch)
    run_incremental_update(
        alerts_table,
        feed_df,
        aggregate_daily_units,
        write_batch,
        workspace.path("streams/alerts"),
        pace,
    )
    return alerts_table.read()
