"""Detect benchmark passages in documents to keep evaluation data out of the training set.

The search uses ``wu_manber``. Its two tables are bounded in size and broadcast, so documents are
scanned without a shuffle. The pattern buckets grow with the benchmark and stay in a DataFrame:
the few candidate windows found by the scan are joined to their bucket and verified there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import map_chunks, concat_ranges, struct_array
from shelfcast.llm.staging import join_lookup, stage_and_release
from shelfcast.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from shelfcast.llm.wu_manber import (
    NO_BLOCK,
    WINDOW,
    SearchTables,
    describe_windows,
    build_table_entries,
)

_CHUNK_BYTES = 1 << 21
_SLOTS_PER_PATTERN = 32
# The tables are built in slices of this many slots, each by a single task.
_SLICE_SLOTS = 1 << 16


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for the contamination search.

    Patterns are an item's sliding windows of ``window_words`` words; a shorter item is one pattern.

    The broadcast tables have at most ``most_slots`` two-byte slots. With millions of patterns, this
    cap shortens the shifts the search can make, but never changes its results.
    """

    window_words: int = 10
    most_slots: int = 1 << 25

    def __post_init__(self) -> None:
        if min(self.window_words, self.most_slots) < 1:
            raise ValueError(f"a window needs a word and a table a slot, got {self}")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Search documents (``doc_id, text``) for benchmark items (``item_id, text``).

    Returns one row per input document with its ``doc_id``, ``n_words``, the word ``spans`` covered
    by pattern matches (0-based ``start``, exclusive ``end``, adjacent spans merged), and the sorted
    ``item_ids`` of the matched patterns. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased.

    Null and empty texts have no words, and long texts are never truncated. Rows with a null or
    duplicate ``doc_id`` each get their own result. Duplicate ``item_id`` values are listed once; an
    item with a null ID contributes spans but isn't listed. An empty benchmark produces no matches,
    and other columns are ignored.
    """
    patterns_df = stage_and_release(
        _extract_patterns(benchmark_df, settings.window_words)
    )
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        vars(_build_search_tables(patterns_df, settings.most_slots))
    )

    def scan_chunk(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts, ALPHANUMERIC_TRANSLATION)
        windows = describe_windows(
            words, *SearchTables(**broadcast_tables.value).candidates(words)
        )
        return struct_array(n_words=words.counts, windows=windows)

    @F.arrow_udf(f"n_words long, windows array<{WINDOW}>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, _CHUNK_BYTES, scan_chunk)

    row_id = F.monotonically_increasing_id().alias("row")
    scanned_df = docs_df.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", row_id, "found.*"
    )
    scanned_df = stage_and_release(scanned_df)
    doc_keys = ["doc_id", "row", "n_words"]
    buckets_df = patterns_df.select(
        "suffix", "prefix", F.col("phrase").alias("pattern"), "item_ids"
    )
    candidates_df = scanned_df.select(*doc_keys, F.inline("windows"))
    is_match = F.col("phrase") == F.col("pattern")
    start = F.col("start")
    word_positions = F.sequence(start, start + F.col("length") - 1)
    verified_df = (
        join_lookup(candidates_df, buckets_df, "suffix", "prefix", how="left")
        .groupBy(*doc_keys)
        .agg(
            _collect_distinct_sorted(F.when(is_match, word_positions)).alias("hit"),
            _collect_distinct_sorted(F.when(is_match, F.col("item_ids"))).alias(
                "item_ids"
            ),
        )
        .select(
            "doc_id",
            "n_words",
            _positions_to_spans(F.col("hit")).alias("spans"),
            "item_ids",
        )
    )
    empty_cols = (F.array().alias(name) for name in ("spans", "item_ids"))
    no_candidates_df = scanned_df.where(F.size("windows") == 0).select(
        "doc_id", "n_words", *empty_cols
    )
    return verified_df.unionByName(no_candidates_df)


def _extract_patterns(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct pattern with its bucket key and the ``item_ids`` that contain it."""

    def extract_chunk_windows(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts, ALPHANUMERIC_TRANSLATION)
        lengths = np.minimum(words.counts, window_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        return describe_windows(
            words, concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )

    @F.arrow_udf(f"array<{WINDOW}>")
    def extract_windows_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, _CHUNK_BYTES // window_words, extract_chunk_windows)

    return (
        benchmark_df.select("item_id", F.inline_outer(extract_windows_udf("text")))
        .where(F.isnotnull("phrase"))
        .groupBy("suffix", "prefix", "length", "phrase")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _build_search_tables(patterns_df: DataFrame, max_slots: int) -> SearchTables:
    """Build the search tables on the executors, collecting only finished slices to the driver."""
    counts_by_length = dict(patterns_df.groupBy("length").count().collect())
    num_slots = min(_SLOTS_PER_PATTERN * sum(counts_by_length.values()) + 1, max_slots)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from build_table_entries(
                TokenizedTexts.split(batch["phrase"], ALPHANUMERIC_TRANSLATION),
                num_slots,
            )

    def init_tables(size: int) -> np.ndarray:
        return np.repeat(np.array([[NO_BLOCK], [0]], np.uint8), size, axis=1)

    def build_slice(key: tuple, entries: pa.Table) -> pa.Table:
        offset = key[0].as_py()
        table_slice = init_tables(min(_SLICE_SLOTS, num_slots - offset))
        table_slice[:, entries["slot"].to_numpy() - offset] = (
            entries["shift"],
            entries["flags"],
        )
        return pa.table({"first": [offset], "part": [table_slice.tobytes()]})

    slices_df = (
        patterns_df.select("phrase")
        .mapInArrow(generate_entries, "slot long, shift long, flags long")
        .groupBy("slot")
        .agg(F.min("shift").alias("shift"), F.bit_or("flags").alias("flags"))
        .withColumn("first", F.col("slot") - F.col("slot") % _SLICE_SLOTS)
        .groupBy("first")
        .applyInArrow(build_slice, "first long, part binary")
    )
    tables = init_tables(num_slots)
    for offset, slice_bytes in slices_df.collect():
        tables[:, offset : offset + _SLICE_SLOTS] = np.frombuffer(
            slice_bytes, np.uint8
        ).reshape(2, -1)
    return SearchTables(sorted(counts_by_length), *tables)


def _collect_distinct_sorted(array_col: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into half-open spans of consecutive values."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.equal_null(F.get(positions, i - 1), pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.equal_null(F.get(positions, i + 1), pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
