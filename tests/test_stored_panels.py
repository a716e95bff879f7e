"""Tests for the panel table bucketed by series and for the forecast archive."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.models.baselines import Naive
from shelfcast.models.series import forecast_series
from shelfcast.operators.archive import ForecastArchive
from shelfcast.operators.features import add_rolling_features
from shelfcast.plans import forecasts, panels
from shelfcast.plans.inputs import DEMAND
from shelfcast.sources.series_table import read_series_table, write_series_table
from shelfcast.sources.workspace import Workspace
from tests.support import (
    SPEC,
    final_plan,
    monday,
    stop_before_publishing,
    collect_sorted,
    create_weekly_panel,
)


def test_bucketed_panel_avoids_downstream_shuffles(spark, dirty_dir, tmp_path):
    root = str(tmp_path / "a shop's tables")
    table_name = "panel_under_test"
    lagged_df = panels.panel_stored_by_series(
        spark, dirty_dir, root, table_name, buckets=3
    )
    expected = collect_sorted(lagged_df)
    for df in (lagged_df, add_rolling_features(spark.table(table_name), DEMAND)):
        assert "Window" in final_plan(df) and "Exchange" not in final_plan(df)

    bucket_tables = [
        pq.read_table(file, columns=DEMAND.row_key)
        for file in tmp_path.rglob("*.parquet")
    ]
    keys_by_bucket = [list(zip(*table.to_pydict().values())) for table in bucket_tables]
    assert len(bucket_tables) == 3 and all(
        keys == sorted(keys) for keys in keys_by_bucket
    )
    series_by_bucket = [{key[:2] for key in keys} for keys in keys_by_bucket]
    assert sum(map(len, series_by_bucket)) == len(set.union(*series_by_bucket))

    panels.store_weekly_panel(spark, dirty_dir, root, table_name, buckets=5)
    spark.sql(f"DROP TABLE {table_name}")
    reloaded_df = panels.stored_panel_lags(spark, root, table_name)
    assert (
        "Exchange" not in final_plan(reloaded_df)
        and collect_sorted(reloaded_df) == expected
    )


def test_series_table_rejects_unrelated_or_missing_tables(spark, tmp_path):
    df = create_weekly_panel(spark, {"a": [1]})
    df.write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError, match="not replaced"):
        write_series_table(df, SPEC, "managed_elsewhere", str(tmp_path), 2)
    with pytest.raises(FileNotFoundError, match="no panel"):
        read_series_table(spark, "never_stored", str(tmp_path))


def test_run_is_archived_once_and_immutable(spark, small_dir, dirty_dir, tmp_path):
    root, run_date = str(tmp_path), date(2024, 10, 1)
    assert (
        forecasts.issue_forecasts(spark, small_dir, root, "2000-01-01").collect() == []
    )
    with stop_before_publishing(forecasts.ARCHIVE):
        forecasts.issue_forecasts(spark, small_dir, root, run_date, horizon=5)
    issued_rows = collect_sorted(
        forecasts.issue_forecasts(spark, small_dir, root, run_date, horizon=2)
    )
    assert {row[4] for row in issued_rows} == {1, 2}
    assert (
        collect_sorted(forecasts.issue_forecasts(spark, dirty_dir, root, run_date))
        == issued_rows
    )

    scored_pdf = forecasts.score_issued_forecasts(spark, small_dir, root).toPandas()
    expected_mae = (
        (scored_pdf.prediction - scored_pdf.actual)
        .abs()
        .groupby(scored_pdf.model_name)
        .mean()
    )
    report_df = (
        Workspace(spark, root)
        .read("reports/archive_accuracy")
        .where(F.col("run_date") == run_date)
    )
    assert len(scored_pdf) == len(issued_rows)
    assert dict(report_df.select("model_name", "mae").collect()) == pytest.approx(
        expected_mae.to_dict()
    )


def test_revision_compares_only_with_previous_run(spark, tmp_path):
    archive = ForecastArchive(spark, str(tmp_path))
    history_by_run = [
        {"a": [1], "b": [5]},
        {"a": [1, 2]},
        {"a": [1, 2, 4], "b": [5, 5, 6]},
    ]
    for week, series in reversed(list(enumerate(history_by_run))):
        archive.issue(
            monday(week),
            forecast_series(create_weekly_panel(spark, series), SPEC, [Naive()], 3),
        )
    outcomes_df = archive.with_outcomes(
        create_weekly_panel(spark, {"a": [1, 2, 4, 9]}), SPEC
    )
    fourth_week_df = outcomes_df.where(F.col("date") == monday(3))
    assert collect_sorted(
        fourth_week_df.select("series", "prediction", "revision", "actual")
    ) == [
        *[("a", 1, None, 9), ("a", 2, 1, 9), ("a", 4, 2, 9)],
        *[("b", 5, None, None), ("b", 6, None, None)],
    ]
