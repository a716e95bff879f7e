"""Tests for reading, type-checking, standardizing and writing feeds."""

import csv
import io
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from shelfcast.plans import ingestion, panels
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_lines import parse_csv_lines
from shelfcast.sources.feeds import DG, FEEDS, WG, standardize_columns
from shelfcast.sources.scratch import scratch_scope, get_shared_dir, stage
from shelfcast.sources.tables import CATEGORY_FEED, SchemaMismatchError
from shelfcast.sources.workspace import Workspace
from tests.support import column, create_df, collect_sorted

# Synthetic test data: every string of up to four characters that need special handling in CSV.
EDGE_CASE_ROWS = [
    ("".join(characters),) * 2
    for length in range(1, 5)
    for characters in product(' ,"\\\r\n\t\0#é😀', repeat=length)
]


def parse(spark, ddl, lines):
    lines_df = create_df(spark, "place int, line_text string", list(enumerate(lines)))
    parsed_df = parse_csv_lines(lines_df, StructType.fromDDL(ddl)).orderBy("place")
    return [tuple(row)[2:] for row in parsed_df.collect()]


def test_missing_column_fails_before_writing_output(spark, small_dir, tmp_path):
    for feed in FEEDS:
        table = pq.read_table(Path(small_dir, f"{feed.table.name}.parquet"))
        table = table.drop_columns("cat_qty_sold") if feed is WG else table
        pq.write_table(table, tmp_path / f"{feed.table.name}.parquet")
    with pytest.raises(
        SchemaMismatchError, match="category_feed lacks .* cat_qty_sold"
    ):
        ingestion.unify_feeds(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_type_mismatch_error_includes_column_name(spark, small_dir):
    df = CATEGORY_FEED.read(spark, small_dir)
    with pytest.raises(SchemaMismatchError, match="store is string instead of bigint"):
        CATEGORY_FEED.conform(df.withColumn("store", df.store.cast("string")))


def test_standardize_columns_accepts_uppercase_and_keeps_unknown_columns(spark):
    raw_df = create_df(
        spark,
        """SALE_DATE date, STORE decimal(38,0), CATEGORY string, CAT_QTY_SOLD decimal(38,0),
        CAT_NET_SALES decimal(38,5), note string""",
        [
            (
                date(2024, 1, 2),
                Decimal(7),
                " Photo",
                Decimal(3),
                Decimal("1.23456"),
                "late",
            )
        ],
    )
    assert standardize_columns(raw_df, WG).first().asDict() == {
        "date": date(2024, 1, 2),
        "retailer": "WG",
        "store": 7,
        "qty_sold": 3.0,
        "net_sales": Decimal("1.23456"),
        "category": " Photo",
        "note": "late",
    }


def test_standardize_columns_preserves_all_product_feed_columns(spark, small_dir):
    raw_df = DG.table.read(spark, small_dir)
    assert sorted(DG.columns) == sorted(raw_df.columns)
    assert len(standardize_columns(raw_df, DG).columns) == len(raw_df.columns) + 1
    with pytest.raises(SchemaMismatchError, match="p_sku"):
        standardize_columns(raw_df.drop("p_sku"), DG)


def test_csv_parser_enforces_strict_field_formats(spark):
    ddl = "day date, n bigint, note string, money decimal(6,2)"
    valid_cases = {
        '2024-02-29,-7,"a, ""b""",1.5': (
            date(2024, 2, 29),
            -7,
            'a, "b"',
            Decimal("1.50"),
        ),
        ',"007", x\\ ,-9999.99': (None, 7, " x\\ ", Decimal("-9999.99")),
        '"",,"""",': (None, None, '"', None),
    }
    # Intentionally malformed for this test.
    malformed_lines = [
        "",
        ",,",
        ",,,,",
        "day,n,note,money",
        "2023-02-29,,,",
        ",1.0,,",
        ",+1,,",
        ", 1,,",
        ",١,,",
        ",9223372036854775808,,",
        ',,"open,',
        ',,in"side,',
        ',,"closed"early,',
        ",,,1.234",
        ",,,1.",
        ",,,10000.00",
        ",,,1\n",
    ]
    invalid_row = (False, None, None, None, None)
    expected = [(True, *row) for row in valid_cases.values()] + [invalid_row] * len(
        malformed_lines
    )
    assert parse(spark, ddl, [*valid_cases, *malformed_lines]) == expected


def test_long_csv_field_is_not_truncated(spark):
    text = 'a,"' * 100_000
    escaped = text.replace('"', '""')
    assert parse(spark, "a string, b string", [f'"{escaped}",z']) == [(True, text, "z")]


def test_parses_standard_csv_writer_output(spark):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = parse(spark, "a string, b string", map(to_csv_line, EDGE_CASE_ROWS))
    assert parsed == [(True, *row) for row in EDGE_CASE_ROWS]


def test_csv_export_round_trips(spark):
    df = create_df(spark, "a string, b string", [*EDGE_CASE_ROWS, (None, None)])
    assert collect_sorted(
        Workspace(spark).write_csv(df, "exports/text")
    ) == collect_sorted(df)


def test_rerunning_job_overwrites_output(spark, small_dir, tmp_path):
    first_run = collect_sorted(ingestion.export_feeds(spark, small_dir, str(tmp_path)))
    assert (
        collect_sorted(ingestion.export_feeds(spark, small_dir, str(tmp_path)))
        == first_run
    )


def test_every_csv_line_is_either_loaded_or_quarantined(spark, small_dir, tmp_path):
    lines_df = ingestion.load_product_csv(spark, small_dir, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    quarantined_df = workspace.read("quarantine/product_csv_lines")
    raw_df = spark.read.parquet(f"{small_dir}/product_csv_lines.parquet")
    assert (
        workspace.read("processed/product_deliveries").count()
        == lines_df.where("is_valid").count()
    )
    assert (
        quarantined_df.intersect(raw_df).count()
        == lines_df.where("not is_valid").count()
        > 0
    )


def test_quarantine_counts_match_rows_skipped_by_panel(spark, dirty_dir, tmp_path):
    ingestion.validate_feeds(spark, dirty_dir, str(tmp_path))
    panels.feeds_to_weekly_panel(spark, dirty_dir, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    quarantined_dfs = [
        workspace.read(f"quarantine/{feed.table.name}") for feed in FEEDS
    ]
    skipped_counts = column(
        workspace.read("reports/skipped_rows"), "n_skipped", "retailer"
    )
    assert [df.count() for df in quarantined_dfs] == skipped_counts
    assert {"bad_date", "no_item"} <= set(column(quarantined_dfs[0], "reason"))


def test_stage_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path for path in stage(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, stage, [outer_df])
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    local_warehouse_conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf=local_warehouse_conf, sparkContext=context))
