"""Exact substring deduplication across documents, using sharded suffix arrays.

Texts are split into fragments and partitioned into shards by seed, so identical substrings are
co-located after one shuffle. Shard size is bounded, and the number of shards grows with the corpus.
Each shard adds its fragments in batches to a tiered suffix array index.

This module processes a whole corpus at once. ``repeat_index`` persists the index for incremental use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import struct_array
from shelfcast.llm.shards import ShardLayout, read_texts
from shelfcast.llm.staging import stage_and_release
from shelfcast.llm.suffix_arrays import SORT_DEPTH, SPAN_DTYPE
from shelfcast.operators.lookups import Lookup, find_hot_keys, join_as_planned

SHARD_BYTES = 6 << 20
SPAN_SCHEMA = "doc_id long, version long, start int, end int"

_MAX_WINDOW_BYTES = 10_000


def remove_repeats(
    docs_df: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Texts are compared exactly, as UTF-8 bytes of the original input. Adds the columns ``removed``
    (the maximal removed byte ranges, sorted), ``kept_bytes`` (the remaining bytes) and ``kept_text``
    (the remaining text, without any characters split by a removal).

    Duplicates within a document are retained. Rows with the same id are not deduplicated against
    each other, and each is trimmed based on its own text. Rows with a null id are not compared and
    are left intact. Task memory depends on ``shard_bytes`` and the longest text, not on corpus size.
    """
    texts = select_eligible_texts(docs_df, length)
    layout = ShardLayout.for_texts(texts, length, shard_bytes)
    spans_df = layout.index(
        texts,
        read_texts,
        lambda shard, index, spans: spans_to_record_batch(spans),
        SPAN_SCHEMA,
    )
    return remove_spans(docs_df, spans_df)


def select_eligible_texts(docs_df: DataFrame, length: int) -> DataFrame:
    """Select ``doc_id``, ``version`` and binary text for rows with an id and a full window of text."""
    if not SORT_DEPTH <= length <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"length must be from {SORT_DEPTH} to {_MAX_WINDOW_BYTES} bytes"
        )
    eligible_df = docs_df.where(
        F.isnotnull("doc_id") & (F.octet_length("text") >= length)
    )
    return eligible_df.select(
        _key().alias("key"), _text_as_binary().alias("text")
    ).select("key.*", "text")


def spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    """Convert an array of spans to a record batch matching ``SPAN_SCHEMA``."""
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )


def remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte ranges from the texts. ``spans_df`` is evaluated eagerly."""
    join_key, text_bytes = _key(), _text_as_binary()
    packed_span = F.expr("shiftleft(bigint(start), 32) + end - start")
    doc_spans_df = (
        stage_and_release(spans_df)
        # Partial aggregation doesn't shrink collected lists, so shuffle the raw rows instead.
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set(packed_span)).alias("spans"))
    )
    merge_ranges_udf = F.arrow_udf(_merge_ranges, "array<struct<start: int, end: int>>")
    doc_spans_df = doc_spans_df.select(
        F.struct("doc_id", "version"), merge_ranges_udf("spans")
    ).toDF("_key", "removed")
    keyed_df = docs_df.drop(*doc_spans_df.columns).withColumn("_key", join_key)
    # The spans grow with the corpus, so never broadcast them. Hot keys are salted.
    lookup = Lookup(stage_and_release(doc_spans_df).hint("merge"), ["_key"])
    joined_df = join_as_planned(
        keyed_df, lookup, find_hot_keys(keyed_df, lookup.on)
    ).drop("_key")
    return joined_df.withColumn(
        "removed", F.coalesce("removed", F.array())
    ).withColumns(
        {
            "kept_bytes": F.arrow_udf(_retained_bytes, "binary")(text_bytes, "removed"),
            "kept_text": F.arrow_udf(_retained_text, "string")(text_bytes, "removed"),
        }
    )


def _text_as_binary() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _key() -> Column:
    """Build the join key: ``doc_id`` plus a checksum that distinguishes texts with the same id."""
    version = F.crc32(_text_as_binary()).alias("version")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), version)


def _merge_ranges(lists: pa.Array) -> pa.Array:
    """Merge the overlapping and adjacent ranges in each list. Lists must be sorted and non-empty.

    Each range is packed into one integer: its start in the high 32 bits and its length in the low 32.
    """
    row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    starts, lengths = np.array(np.divmod(lists.flatten().to_numpy(), 1 << 32), np.int32)
    ends = starts + lengths
    running_max_end = np.maximum.accumulate((row_ids << 32) + ends)
    group_starts = np.flatnonzero(
        (row_ids << 32) + starts > np.concatenate([[-1], running_max_end[:-1]])
    )
    merged = struct_array(
        start=starts[group_starts], end=np.maximum.reduceat(ends, group_starts)
    )
    offsets = np.searchsorted(row_ids[group_starts], np.arange(len(lists) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, merged)


def _iter_retained_segments(
    texts: pa.Array, removed: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, removed):
        text_bytes = text.as_py()
        bounds = [
            0,
            *(bound for span in spans.as_py() for bound in span.values()),
            len(text_bytes),
        ]
        yield [text_bytes[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _retained_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_segments(texts, removed)), pa.binary())


def _retained_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    segments = _iter_retained_segments(texts, removed)
    return pa.array(
        ("".join(s.decode(errors="ignore") for s in row) for row in segments),
        pa.string(),
    )
