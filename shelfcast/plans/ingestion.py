"""Ingestion jobs that validate, parse, unify and export the raw feeds."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero, all_not_null
from shelfcast.operators.quality import quality_counts, find_invalid_rows
from shelfcast.operators.reshape import union_all, union_with_label
from shelfcast.plans.inputs import parse_product_csv_lines
from shelfcast.session import run_concurrently
from shelfcast.sources.feeds import (
    DG,
    FEEDS,
    SF,
    Feed,
    standardize_columns,
    read_unified,
)
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import PRODUCT_CSV_LINES
from shelfcast.sources.workspace import Workspace


def unify_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all feeds and write them to one sales table with standard column names."""
    sales = read_unified(spark, data_dir)
    return Workspace(spark, output_dir).write(
        sales, "processed/unified_sales", ["retailer"]
    )


def harmonize_transactions(
    spark: SparkSession, data_dir: str, feed: Feed = SF
) -> DataFrame:
    """Standardize the transaction feed's column names and parse dates, keeping other columns."""
    return standardize_columns(feed.table.read(spark, data_dir), feed)


def harmonize_products(
    spark: SparkSession, data_dir: str, feed: Feed = DG
) -> DataFrame:
    """Standardize the product feed's column names, keeping its other codes and hierarchy."""
    return standardize_columns(feed.table.read(spark, data_dir), feed)


def validate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls and duplicates in each feed, and quarantine rows without a date or item."""
    workspace = Workspace(spark, output_dir)
    feed_dfs = [(feed, feed.table.read(spark, data_dir)) for feed in FEEDS]
    workspace.write_all(
        {
            f"quarantine/{feed.table.name}": find_invalid_rows(df, feed)
            for feed, df in feed_dfs
        }
    )
    counts = {feed.retailer: quality_counts(df, feed) for feed, df in feed_dfs}
    return workspace.write(union_with_label("retailer", counts), "reports/feed_quality")


def load_product_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines with the product feed schema and quarantine malformed lines."""
    is_valid = F.col("is_valid")
    lines = stage(
        parse_product_csv_lines(spark, data_dir).withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
    )
    Workspace(spark, output_dir).write_all(
        {
            "processed/product_deliveries": lines.where(is_valid).drop(
                "is_valid", "line_text"
            ),
            "quarantine/product_csv_lines": lines.where(~is_valid).select(
                *PRODUCT_CSV_LINES.columns
            ),
        }
    )
    return lines.drop("line_text")


def export_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every feed to CSV and Parquet, then read the exports back to return control totals."""
    feed_dfs = [(feed, feed.table.read(spark, data_dir)) for feed in FEEDS]
    workspace = Workspace(spark, output_dir)
    writers = {"csv": workspace.write_csv, "parquet": workspace.write}

    def export_feed(task: tuple[tuple[Feed, DataFrame], str]) -> DataFrame:
        (feed, df), file_format = task
        exported_df = writers[file_format](
            df, f"exports/{feed.table.name}.{file_format}"
        )
        return _control_totals(exported_df, feed).select(
            F.lit(feed.retailer).alias("retailer"),
            F.lit(file_format).alias("file_format"),
            "*",
        )

    totals = union_all(
        run_concurrently(workspace.spark, export_feed, product(feed_dfs, writers))
    )
    return workspace.write(totals, "reports/exports_control_totals")


def _control_totals(rows: DataFrame, feed: Feed) -> DataFrame:
    lengths = {
        name: null_to_zero(F.length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    missing_flags = [
        lengths[name] == 0 if name in lengths else F.isnull(name)
        for name in rows.columns
    ]
    measures = {
        "n_missing": sum(flag.cast("int") for flag in missing_flags),
        "text_chars": sum(lengths.values(), F.lit(0)),
        "qty_sold": F.col(feed.roles["qty_sold"]),
        "net_sales": feed.column("net_sales"),
    }
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(rows.columns)).alias("n_columns"),
        *(
            null_to_zero(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        ),
    )


def match_products_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per product at two retailers, matching string UPCs to numeric UPCs."""
    feeds = {"dg": DG, "sf": SF}
    sales = union_with_label(
        "side",
        {
            side: feed.table.read(spark, data_dir)
            .groupBy(feed.column("product").alias("code"))
            .agg(
                F.count("*").alias("rows"),
                F.sum(feed.roles["qty_sold"]).alias("qty"),
                F.sum(feed.column("net_sales")).alias("sales"),
            )
            for side, feed in feeds.items()
        },
    )

    def sum_measure(side: str, measure: str) -> Column:
        total = F.sum(F.when(F.col("side") == side, F.col(measure)))
        return (null_to_zero(total) if measure == "rows" else total).alias(
            f"{side}_{measure}"
        )

    normalized_code = F.regexp_extract("code", r"\A *+0*+([0-9]++) *+\z", 1)
    return (
        sales.withColumn("product", F.nullif(normalized_code, F.lit("")))
        .where(all_not_null("product"))
        .groupBy("product")
        .agg(
            (F.min("side") != F.max("side")).alias("in_both"),
            *(
                sum_measure(side, measure)
                for measure in ("rows", "qty", "sales")
                for side in feeds
            ),
        )
    )
