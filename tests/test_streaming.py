"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfcast.sources.tables import CATEGORY_FEED, WEEKLY_DEMAND
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming import jobs, jobs_sql
from shelfcast.streaming.runner import Pace
from tests.support import (
    TABLES,
    assert_matches_sql,
    column,
    create_df,
    monday,
    stop_before_publishing,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_input_batch(source_dir: str, input_dir: Path, batch_id: int) -> None:
    """Write one of three random splits of each table to ``input_dir``; batch 0 has all forecasts."""
    for name in TABLES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        batch_ids = np.random.default_rng(0).integers(
            0, 1 if name == "planner_forecasts" else 3, len(table)
        )
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.filter(batch_ids == batch_id), table_dir / f"{batch_id}.parquet"
        )


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (jobs.stream_weekly_totals, "weekly_product_totals"),
        (jobs.stream_distinct_transactions, "distinct_transactions"),
        (jobs.stream_smoothed_levels, "current_levels"),
        (jobs.stream_forecast_accuracy, "weekly_accuracy"),
        (jobs.stream_daily_anomalies, "daily_alerts"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, recent_dir, tmp_path, job, last_table
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_input_batch(recent_dir, input_dir, 0)
    job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    write_input_batch(recent_dir, input_dir, 1)
    write_input_batch(recent_dir, input_dir, 2)
    with stop_before_publishing(last_table):
        job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    result_df = job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, getattr(jobs_sql, job.__name__.upper()), recent_dir)


def test_unified_rows_are_appended_exactly_once_across_runs(
    spark, recent_dir, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for batch_ids in ([0], [1, 2], []):
        for batch_id in batch_ids:
            write_input_batch(recent_dir, input_dir, batch_id)
        sales_df = jobs.stream_unify_feeds(
            spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH
        )
    assert_matches_sql(sales_df, jobs_sql.STREAM_UNIFY_FEEDS, recent_dir)


def test_stream_input_dirs_must_exist_but_may_be_empty(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.stream_unify_feeds(spark, str(tmp_path))
    for name in TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    assert jobs.stream_unify_feeds(spark, str(tmp_path)).isEmpty()
    assert jobs.stream_weekly_totals(spark, str(tmp_path)).isEmpty()


def test_late_row_retracts_alert_dated_twelve_weeks_later(spark, tmp_path):
    def ingest_and_get_alert_dates(units_by_week):
        rows = [
            (monday(week), 1, "tea", units, None)
            for week, units in units_by_week.items()
        ]
        feed_df = create_df(spark, CATEGORY_FEED.ddl, rows)
        feed_df.write.mode("append").parquet(str(tmp_path / "category_feed.parquet"))
        return column(
            jobs.stream_daily_anomalies(spark, str(tmp_path), str(tmp_path / "out")),
            "date",
        )

    assert ingest_and_get_alert_dates({4: 10, 15: 11, 16: 30}) == [monday(16)]
    assert ingest_and_get_alert_dates({4: 20}) == []


def test_single_series_batch_writes_only_that_series(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))

    def run_batch(object_ids, week, units):
        rows = [
            (1, object_id, monday(week), *[None] * 4, units, *[None] * 6)
            for object_id in object_ids
        ]
        demand_df = create_df(spark, WEEKLY_DEMAND.ddl, rows)
        demand_df.write.mode("append").parquet(str(tmp_path / "weekly_demand.parquet"))
        levels_df = jobs.stream_smoothed_levels(spark, str(tmp_path), workspace.root)
        tables = map(
            workspace.table, ("streams/levels_panel", "forecasts/current_levels")
        )
        return column(levels_df, "naive", "object_id"), [
            set(table.folders()) for table in tables
        ]

    _, dirs_before = run_batch(range(100), 0, 5)
    naive_forecasts, dirs_after = run_batch([0], 1, 9)
    assert naive_forecasts == [9] + [5] * 99
    for old_dirs, new_dirs in zip(dirs_before, dirs_after):
        assert (
            old_dirs < new_dirs
            and spark.read.parquet(*(new_dirs - old_dirs)).count() == 1
        )
    assert not (tmp_path / "out/streams/levels/state").exists()
