"""Test that incremental loads are atomic and idempotent, even when a run is interrupted."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import merge
from shelfcast.operators.deliveries import DeliveryLog, FileLog
from shelfcast.operators.features import add_lag_features
from shelfcast.operators.panel import fill_gaps, resample
from shelfcast.plans import incremental, incremental_sql
from shelfcast.sources.key_rule import MergeRule
from shelfcast.sources.stored_table import StoredTable, expand_months
from shelfcast.sources.tables import CATEGORY_FEED, PRODUCT_FEED, TRANSACTION_FEED
from shelfcast.sources.workspace import Workspace
from tests.support import (
    SPEC,
    assert_matches_sql,
    column,
    create_df,
    monday,
    physical_plan,
    stop_before_publishing,
    collect_sorted,
    create_weekly_panel,
)

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
SCHEMA = "day date, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "day")


def test_add_to_totals_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table
):
    merge.add_to_totals(
        table,
        create_df(spark, SCHEMA, [(JANUARY, 1), (FEBRUARY, None)]),
        ["day"],
        "first",
    )
    january_folders = table.folders(["2024-01"])
    for _ in range(2):
        merge.add_to_totals(
            table,
            create_df(spark, SCHEMA, [(FEBRUARY, 5), (None, 7)]),
            ["day"],
            "second",
        )
    assert collect_sorted(table.read()) == [(None, 7), (JANUARY, 1), (FEBRUARY, 5)]
    assert table.folders(["2024-01"]) == january_folders


def test_emptying_partition_preserves_earlier_snapshot(spark, table):
    table.append(create_df(spark, SCHEMA, [(JANUARY, 1)]))
    snapshot_df = table.read()
    table.replace(["2024-01"], snapshot_df.where("n > 1"))
    assert table.read().isEmpty() and table.read().columns == ["day", "n"]
    assert collect_sorted(snapshot_df) == [(JANUARY, 1)]


def test_tiered_compaction_bounds_folder_and_metadata_growth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.stored_table.FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr("shelfcast.sources.stored_table.VERSIONS_KEPT", 2)
    batch_df = create_df(spark, SCHEMA, [(JANUARY, 1)])
    StoredTable(spark, str(tmp_path), rule=MergeRule(["day"])).append(
        batch_df, "batch-1"
    )
    previous_run_paths = set(tmp_path.iterdir())
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(2, 8):
        table.append(batch_df, f"batch-{batch_id}")
        table.append(batch_df, f"batch-{batch_id}")
        assert len(table.folders()) == batch_id.bit_count()
        assert len(table.superseded()) <= 5
    assert collect_sorted(table.read()) == [(JANUARY, 7)]
    assert previous_run_paths <= set(tmp_path.iterdir())
    assert max(tmp_path.glob("version-*")).read_text().count("batch-") == 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, table, tmp_path):
    concurrent_writer = StoredTable(spark, str(tmp_path), "day")
    table.append(create_df(spark, SCHEMA, [(JANUARY, 1)]))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(create_df(spark, SCHEMA, [(JANUARY, 2)]))
    assert collect_sorted(StoredTable(spark, str(tmp_path), "day").read()) == [
        (JANUARY, 1)
    ]


def test_upsert_can_overwrite_value_with_null(spark, table):
    merge.upsert(
        table, create_df(spark, SCHEMA, [(JANUARY, 1), (date(2024, 1, 6), 2)]), ["day"]
    )
    merge.upsert(
        table, create_df(spark, SCHEMA, [(JANUARY, None), (FEBRUARY, 3)]), ["day"]
    )
    assert [row[1:] for row in collect_sorted(merge.changes_since(table, 1))] == [
        (None, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]


def test_expand_months_crosses_year_boundary():
    assert expand_months({"2023-11"}, 84) == {
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    }
    assert expand_months({"2024-01"}, -1) == {"2023-12", "2024-01"}


def test_recovers_from_failure_between_log_and_totals_commits(
    spark, dirty_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    feed_df = TRANSACTION_FEED.read(spark, dirty_dir)
    initial_totals = collect_sorted(
        incremental.update_weekly_totals(
            feed_df.where("filedate < 20220101"), workspace
        ).read()
    )
    with stop_before_publishing("weekly_store_totals"):
        incremental.update_weekly_totals(
            feed_df.where("filedate < 20230101"), workspace
        )
    assert (
        collect_sorted(workspace.table("processed/weekly_store_totals").read())
        == initial_totals
    )
    for _ in range(2):
        totals_df = incremental.update_weekly_totals(feed_df, workspace).read()
        assert_matches_sql(totals_df, incremental_sql.REFRESH_WEEKLY_TOTALS, dirty_dir)


def test_restart_with_fewer_files_than_failed_run_loses_no_data(
    spark, recent_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    feed_df = TRANSACTION_FEED.read(spark, recent_dir)
    earlier_df = feed_df.where("filedate < 20240901")
    incremental.update_weekly_totals(earlier_df, workspace)
    with stop_before_publishing("weekly_store_totals"):
        incremental.update_weekly_totals(feed_df, workspace)
    incremental.update_weekly_totals(earlier_df, workspace)
    totals_df = incremental.update_weekly_totals(feed_df, workspace).read()
    assert_matches_sql(totals_df, incremental_sql.REFRESH_WEEKLY_TOTALS, recent_dir)


def test_late_rows_in_loaded_delivery_are_ingested_once(spark, tmp_path):
    def update(rows):
        ddl = "retailer_id long, object_id long, date date, units_sold long, load_date date"
        reports_df = create_df(
            spark, ddl, [(1, 1, monday(week), *rest) for week, *rest in rows]
        )
        return incremental.update_lag_table(
            reports_df, Workspace(spark, str(tmp_path)), [1]
        )

    initial = [(0, 5, JANUARY), (1, 7, None)]
    late = [(1, 100, None), (2, 1000, JANUARY)]
    update(initial)
    table = update([*initial, *late, initial[0]])
    stored_df = table.read().select("date", "units_sold", "lag_1")
    assert collect_sorted(stored_df) == [
        (monday(0), 10, None),
        (monday(1), 107, 10),
        (monday(2), 1000, 107),
    ]
    assert (
        update([*initial, *late, initial[0]]).version
        == update(late).version
        == table.version
    )


def test_digests_are_read_only_for_deliveries_with_new_rows(
    spark, table, tmp_path, monkeypatch
):
    log = DeliveryLog(spark, str(tmp_path / "log"))
    original_read = DeliveryLog.read
    digest_counts = []

    def spy_read(self, parts):
        digest_counts.append(
            original_read(self, parts).where("digest IS NOT NULL").count()
        )
        return original_read(self, parts)

    def ingest(rows):
        digest_counts.clear()
        batch = log.next_load(create_df(spark, SCHEMA, rows), ["day"], table)
        table.append(batch.rows, batch.name)
        return [row[1:] for row in collect_sorted(batch.rows)], sum(digest_counts)

    monkeypatch.setattr(DeliveryLog, "read", spy_read)
    old = [(JANUARY, n) for n in range(50)]
    new = [(FEBRUARY, 1), (FEBRUARY, 2)]
    ingest(old)
    assert ingest([*old, *new]) == ([(1, 1), (2, 1)], 0)
    assert ingest([*old, *new, (FEBRUARY, 2), (FEBRUARY, 3)]) == (
        [(2, 1), (3, 1)],
        len(new),
    )
    with pytest.raises(ValueError, match="wasn't filled through this log"):
        DeliveryLog(spark, str(tmp_path / "other")).next_load(
            table.read(), ["day"], table
        )


def test_file_log_reads_only_changed_files_and_files_sharing_their_deliveries(
    spark, tmp_path
):
    source_dir = tmp_path / "daily files"
    source_dir.mkdir()

    def write_file(name, *rows):
        pq.write_table(pa.table(list(zip(*rows)), ["day", "n"]), source_dir / name)

    def ingest():
        values = []
        source_df = spark.read.schema(SCHEMA).parquet(str(source_dir))
        log = FileLog(spark, str(tmp_path / "log"))
        log.take_in(
            source_df,
            str(source_dir),
            ["day"],
            lambda df: values.extend(column(df, "n")),
        )
        return sorted(values)

    write_file("first", (JANUARY, 1))
    write_file("second", (FEBRUARY, 2), (None, 3))
    assert ingest() == [1, 2, 3]
    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    file_stat = (source_dir / "first").stat()
    (source_dir / "first").write_bytes(bytes(file_stat.st_size))
    os.utime(source_dir / "first", ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert ingest() == []
    write_file("third", (date(2024, 3, 5), 4))
    with stop_before_publishing("log"):
        ingest()
    assert ingest() == [4]
    write_file("third", (date(2024, 3, 5), 4), (None, 3))
    assert ingest() == [2, 3, 3, 4]
    assert ingest() == []


def test_new_file_can_contain_duplicates_of_loaded_rows(spark, recent_dir, tmp_path):
    feed = pq.read_table(TRANSACTION_FEED.path(recent_dir))
    source_dir = tmp_path / "transaction_feed.parquet"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    for other_feed in (PRODUCT_FEED, CATEGORY_FEED):
        os.symlink(other_feed.path(recent_dir), other_feed.path(str(tmp_path)))
    midpoint = len(feed) // 2
    for name, rows in {
        "first": feed[: midpoint + 50],
        "second": feed[midpoint:],
    }.items():
        pq.write_table(rows, source_dir / f"{name}.parquet")
        incremental.refresh_weekly_totals(spark, str(tmp_path), output_dir)
    rerun_df = incremental.refresh_weekly_totals(spark, str(tmp_path), output_dir)
    assert_matches_sql(rerun_df, incremental_sql.REFRESH_WEEKLY_TOTALS, str(tmp_path))


def test_read_keys_pushes_down_small_key_sets_to_sorted_files(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), rule=MergeRule(["key"], buckets=1))
    table.append(spark.range(300).selectExpr("id * 7 % 100 AS key", "1L AS n"))
    stored_keys = [row.key for row in spark.read.parquet(*table.folders()).collect()]
    keys_df = create_df(spark, "key long", [(3,), (40,), (40,)])
    assert stored_keys == sorted(stored_keys)
    assert "In(key, [3,40])" in physical_plan(table.read_keys(keys_df))
    assert collect_sorted(table.read_keys(keys_df)) == [(3, 3), (40, 3)]
    monkeypatch.setattr("shelfcast.sources.stored_table._KEYS_TO_FILTER_BY", 1)
    assert collect_sorted(table.read_keys(keys_df)) == [(3, 3), (40, 3)]


def test_partial_file_loads_match_full_rebuild(spark, recent_dir, tmp_path):
    feed_df = TRANSACTION_FEED.read(spark, recent_dir)
    for n_chunks in (1, 2, 3):
        partial_df = feed_df.where(F.pmod(F.hash("rownumber"), 3) < n_chunks)
        table = incremental.update_weekly_totals(
            partial_df, Workspace(spark, str(tmp_path))
        )
    assert_matches_sql(table.read(), incremental_sql.REFRESH_WEEKLY_TOTALS, recent_dir)


def test_upsert_writes_only_incoming_transactions(spark, recent_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    feed_df = TRANSACTION_FEED.read(spark, recent_dir)
    stored_df = incremental.upsert_transactions(spark, recent_dir, workspace.root)
    quarantined_df = workspace.read("quarantine/keyless_transactions")
    assert (
        collect_sorted(quarantined_df)
        == collect_sorted(feed_df.where("transactionkey IS NULL"))
        != []
    )
    before = set(workspace.table("processed/transactions").folders())
    after = set(
        incremental.update_transactions(stored_df.limit(1), workspace).folders()
    )
    assert before < after and spark.read.parquet(*(after - before)).count() == 1


def test_upsert_keeps_latest_version_regardless_of_load_order(
    spark, dirty_dir, tmp_path
):
    feed_df = TRANSACTION_FEED.read(spark, dirty_dir)
    for batch_id in (1, 0, 1):
        batch_df = feed_df.where(F.pmod(F.hash("filedate"), 2) == batch_id)
        table = incremental.update_transactions(
            batch_df, Workspace(spark, str(tmp_path))
        )
    assert_matches_sql(table.read(), incremental_sql.UPSERT_TRANSACTIONS, dirty_dir)


def test_merge_product_restatements_is_idempotent(spark, small_dir, tmp_path):
    runs = [
        incremental.merge_product_restatements(spark, small_dir, str(tmp_path))
        for _ in range(2)
    ]
    assert collect_sorted(runs[0].drop("action")) == collect_sorted(
        runs[1].drop("action")
    )


@pytest.mark.parametrize(
    "arrivals",
    [
        {"a": [..., ..., ..., 10], "b": [..., ..., 0, None]},
        {"a": [5], "new": [*[...] * 13, 1]},
        {"a": [*[...] * 9, 1], "b": [..., 2], "c": [*[...] * 20, 3]},
    ],
    ids=["corrections", "wider span", "far apart"],
)
def test_changed_lag_rows_match_full_rebuild_diff(spark, arrivals):
    def rebuild(df):
        return add_lag_features(fill_gaps(resample(df, SPEC), SPEC), SPEC, [1, 3])

    old_df = create_weekly_panel(
        spark,
        {
            "a": [..., ..., *range(10)],
            "b": [..., ..., 4, 5],
            "c": [..., ..., *range(9)],
        },
    )
    new_df = create_weekly_panel(spark, arrivals)
    changed_df = merge.changed_lag_rows(rebuild(old_df), new_df, SPEC, [1, 3])
    assert collect_sorted(changed_df) == collect_sorted(
        rebuild(old_df.unionByName(new_df)).subtract(rebuild(old_df))
    )


def test_correction_recomputes_only_tail_of_affected_series(spark, monkeypatch):
    filled_dfs = []

    def spy_fill_gaps(*args, **kwargs):
        filled_dfs.append(fill_gaps(*args, **kwargs))
        return filled_dfs[-1]

    monkeypatch.setattr(merge, "fill_gaps", spy_fill_gaps)
    stored_df = create_weekly_panel(
        spark, {"corrected": [1] * 100, "untouched": [1] * 100}
    )
    merge.changed_lag_rows(
        stored_df,
        create_weekly_panel(spark, {"corrected": [*[...] * 97, 5]}),
        SPEC,
        [1, 3],
    )
    assert column(filled_dfs[0], "date") == [monday(week) for week in range(94, 100)]
