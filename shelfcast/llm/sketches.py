"""Mergeable quantile sketches of non-negative values, represented as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch; Masson, Rim and Lee,
2019). Sketches are merged by summing counts, so the result is independent of partitioning and row
order. A sketch has at most a few thousand rows, regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below this fall in the null bucket and are read back as 0.
_MIN_VALUE = 1e-9


def sketch(
    df: DataFrame, group_cols: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Build a sketch per group and metric as ``(*group_cols, metric, bucket, count)``, ignoring nulls."""
    metric_map = F.create_map(
        *(c for name, m in metrics.items() for c in (F.lit(name), m))
    )
    value = F.col("value")
    bucket = F.when(
        value >= _MIN_VALUE, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return (
        df.select(*group_cols, F.explode(metric_map).alias("metric", "value"))
        .where(value.isNotNull())
        .groupBy(*group_cols, "metric", bucket.alias("bucket"))
        .count()
    )


def rollup_sketches(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up sketches to every prefix of ``group_cols``, with the prefix length in ``level``."""
    grouping_sets = [
        [*group_cols[:level], "metric", "bucket"]
        for level in range(len(group_cols) + 1)
    ]
    level = len(group_cols) - F.bit_count(F.grouping_id())
    grouped = sketches_df.groupingSets(grouping_sets, *group_cols, "metric", "bucket")
    return grouped.agg(level.alias("level"), F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``count`` and the named quantiles (within ``RELATIVE_ERROR``) per group and metric."""
    window = Window.partitionBy(*group_cols, "metric")
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    cdf_df = sketches_df.withColumn("reached", cdf)
    return cdf_df.groupBy(*group_cols, "metric").agg(
        F.sum("count").alias("count"), *quantile_cols
    )
