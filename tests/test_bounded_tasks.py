"""Tests that tables large relative to the cluster get more tasks and produce the same results."""

from pathlib import Path
from unittest import mock

from shelfcast.operators.lookups import BROADCAST_LIMIT_SETTING
from shelfcast.plans import (
    features,
    incremental,
    ingestion,
    insights,
    panels,
    scenarios,
)
from shelfcast.sources import series_table
from shelfcast.sources.series_table import estimate_bucket_count, repartition_if_large
from shelfcast.streaming import jobs as streams
from tests.support import assert_same_table, settings


def simulate_large_table(monkeypatch, spark, size_bytes):
    """Shrink the bucket size so ``size_bytes`` needs two waves of tasks; return the task count."""
    bytes_per_bucket = int(size_bytes / 1.5 / spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(series_table, "_SOURCE_BYTES_PER_BUCKET", bytes_per_bucket)
    return 2 * spark.sparkContext.defaultParallelism


def assert_same_in_more_tasks(
    job, spark, data_dir, monkeypatch, table="weekly_demand", when_large=None
):
    expected = job(spark, data_dir).toArrow()
    num_tasks = simulate_large_table(
        monkeypatch, spark, Path(data_dir, f"{table}.parquet").stat().st_size
    )
    df_cls = type(spark.range(0))
    with mock.patch.object(
        df_cls, "repartition", autospec=True, side_effect=df_cls.repartition
    ) as spy:
        with settings(spark, when_large or {}):
            assert_same_table(job(spark, data_dir).toArrow(), expected)
    partition_counts = [
        call.args[1] for call in spy.call_args_list if isinstance(call.args[1], int)
    ]
    assert max(partition_counts, default=0) >= num_tasks


def test_bucket_count_scales_with_source_size_beyond_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    spark.range(10_000, numPartitions=1).write.parquet(str(tmp_path / "ids"))
    df = spark.read.parquet(str(tmp_path / "ids"))
    assert repartition_if_large(df, ["id"]) is df
    (file,) = tmp_path.rglob("*.parquet")
    num_tasks = simulate_large_table(monkeypatch, spark, file.stat().st_size)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            estimate_bucket_count(df)
            == estimate_bucket_count(df.join(df, "id"))
            == num_tasks
        )
        assert repartition_if_large(df, ["id"]).rdd.getNumPartitions() == num_tasks


def test_weekly_panel(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(panels.weekly_panel, spark, dirty_dir, monkeypatch)


def test_panel_stored_by_series(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        panels.panel_stored_by_series, spark, dirty_dir, monkeypatch
    )


def test_scenario_panel(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(scenarios.scenario_panel, spark, dirty_dir, monkeypatch)


def test_stream_smoothed_levels(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        streams.stream_smoothed_levels, spark, dirty_dir, monkeypatch
    )


def test_seasonal_decomposition(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        insights.seasonal_decomposition, spark, dirty_dir, monkeypatch
    )


def test_describe_features(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(features.describe_features, spark, dirty_dir, monkeypatch)


def test_seasonality_strength(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        insights.seasonality_strength, spark, dirty_dir, monkeypatch
    )


def test_robust_decomposition(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        insights.robust_decomposition, spark, dirty_dir, monkeypatch
    )


def test_feeds_to_insights(spark, dirty_dir, monkeypatch):
    job = insights.feeds_to_insights
    assert_same_in_more_tasks(job, spark, dirty_dir, monkeypatch, "category_feed")


def test_feeds_to_insights_stages_joins_separately_from_windows(spark, dirty_dir):
    with mock.patch.object(insights, "stage", side_effect=insights.stage) as spy:
        insights.feeds_to_insights(spark, dirty_dir)
    plans = [
        str(call.args[0]._jdf.queryExecution().optimizedPlan())
        for call in spy.call_args_list
    ]
    join_plans = [plan for plan in plans if "Join" in plan]
    assert join_plans and not any("Window" in plan for plan in join_plans)


def test_hierarchy_features(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(
        features.hierarchy_features, spark, dirty_dir, monkeypatch
    )


def test_validate_feeds(spark, dirty_dir, monkeypatch):
    job = ingestion.validate_feeds
    assert_same_in_more_tasks(job, spark, dirty_dir, monkeypatch, "category_feed")


def test_design_matrix(spark, dirty_dir, monkeypatch):
    assert_same_in_more_tasks(features.design_matrix, spark, dirty_dir, monkeypatch)


def test_supervised_frame(spark, dirty_dir, monkeypatch):
    job = features.supervised_frame
    no_broadcast = {BROADCAST_LIMIT_SETTING: "0"}
    assert_same_in_more_tasks(
        job, spark, dirty_dir, monkeypatch, when_large=no_broadcast
    )


def test_refresh_lag_table(spark, dirty_dir, monkeypatch):
    job = incremental.refresh_lag_table
    no_broadcast = {BROADCAST_LIMIT_SETTING: "0"}
    assert_same_in_more_tasks(
        job, spark, dirty_dir, monkeypatch, when_large=no_broadcast
    )
