"""Data quality checks for raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero, all_not_null
from shelfcast.sources.feeds import Feed
from shelfcast.sources.series_table import repartition_if_large


def find_invalid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return raw rows without a valid date or item, with a ``reason``: bad_date, no_item or both."""
    bad_date = feed.column("date").isNull()
    no_item = feed.item.isNull()
    reason = F.concat_ws(",", F.when(bad_date, "bad_date"), F.when(no_item, "no_item"))
    return df.where(bad_date | no_item).withColumn("reason", reason)


def quality_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row counting total rows, missing or invalid values, and duplicate rows and keys."""
    checks = {
        "bad_date": feed.column("date").isNull(),
        "no_store": feed.column("store").isNull(),
        "no_item": feed.item.isNull(),
        "no_quantity": feed.column("qty_sold").isNull(),
        "no_sales": feed.column("net_sales").isNull(),
        "negative_quantity": feed.column("qty_sold") < 0,
    }
    row_count = F.col("count")
    key_counts_df = (
        repartition_if_large(df, df.columns)
        .groupBy(*df.columns)
        .count()
        .groupBy(*feed.key)
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(
                F.sum(F.when(is_invalid, row_count)).alias(name)
                for name, is_invalid in checks.items()
            ),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
        .withColumn(
            "repeated_keys", F.when(all_not_null(*feed.key), F.col("n_rows") - 1)
        )
        .drop(*feed.key)
    )
    return key_counts_df.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in key_counts_df.columns)
    )
