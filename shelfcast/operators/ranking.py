"""Ranks and running totals that scale to groups of any size.

A plain window function sorts each group in a single task. To avoid that, rows are range
partitioned, and each partition's running total is offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.lookups import join_on
from shelfcast.sources.scratch import stage


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight``, current row included. ``order_by`` must have no ties."""
    # Every job resamples the range boundaries, so stage the result to keep them stable.
    partitioned_df = stage(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(*by, "_range", F.sum("_weight").over(offset_window).alias("_carried"))
        .where(F.isnotnull("_carried"))
    )
    partition_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = null_to_zero("_carried") + F.sum(weight).over(partition_window)
    joined_df = join_on(
        partitioned_df,
        F.broadcast(offsets_df),
        [*by, "_range"],
        "left",
        nulls_match=True,
    )
    return joined_df.select(*df.columns, running_total.alias(name))


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return with_running_total(df, name, F.lit(1), order_by, by)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
