"""Deterministic, size-limited sampling of labelled texts for training small models."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import join_lookups, group_statistics
from shelfcast.sources.scratch import stage


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count (``rows``) and total text size (``text_bytes``) of a sample."""

    rows: int = 4000
    text_bytes: int = 8 << 20


def sample_balanced_by_label(labelled_df: DataFrame, limits: SampleLimits) -> pa.Table:
    """Sample distinct, untruncated ``(text, label)`` rows, balancing labels as far as possible.

    Rows are selected by hash, so the sample is unaffected by row order or duplicates. Texts that
    would exceed the byte limit are skipped.
    """
    hashed_df = labelled_df.select(
        "text", "label", F.xxhash64("text", "label").alias("draw")
    )
    candidates_df = stage(
        hashed_df.groupBy("draw", "label").agg(
            F.max(F.octet_length("text")).alias("bytes")
        )
    )
    candidates_df = join_lookups(
        candidates_df,
        group_statistics(candidates_df, ["label"], {"count": F.count("*")}),
    )
    approx_rank_in_label = (F.col("draw").cast("double") / 2.0**64 + 0.5) * F.col(
        "count"
    )
    ranked_df = candidates_df.orderBy(approx_rank_in_label, "draw")
    selected_hashes = []
    remaining_bytes = limits.text_bytes
    for row in ranked_df.limit(limits.rows).collect():
        if row["bytes"] <= remaining_bytes:
            selected_hashes.append(row["draw"])
            remaining_bytes -= row["bytes"]
    selected_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample_df = hashed_df.join(
        F.broadcast(selected_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    return sample_df.toArrow().sort_by("draw").drop_columns("draw")
