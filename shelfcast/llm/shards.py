"""Partition fragments into bounded-size shards so that identical windows are co-located.

Two steps prevent frequent passages from causing skew. First, passages that occur in many texts of
the same input chunk are deduplicated map-side, before the shuffle; all other duplicates are left to
the shards' suffix arrays. Second, the windows around a hot seed, which vary between documents, are
partitioned individually by a hash of their full content.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.llm.arrays import (
    RaggedArray,
    batch_by_size,
    iter_chunk_slices,
    releasing_memory,
    run_starts,
)
from shelfcast.llm.fragments import (
    SEED_BYTES,
    Fragments,
    concat_fragments,
    split_into_fragments,
    decode,
    encode,
)
from shelfcast.llm.suffix_arrays import SPAN_DTYPE, TieredSuffixIndex, extend_matches
from shelfcast.llm.text import span_hashes

# Maps (record batches, window length) to bounded chunks of fragments and the spans found so far.
FragmentReader = Callable[
    [Iterator[pa.RecordBatch], int], Iterator[tuple[Fragments, np.ndarray]]
]
# Maps (shard id, suffix index, duplicate spans) to the shard's output rows.
ShardFinalizer = Callable[[int, TieredSuffixIndex, np.ndarray], pa.RecordBatch]

_READ_BYTES = 4 << 20
_READ_FRAGMENTS = 1 << 18
_BATCHES_PER_SHARD = 8
_THINNED_FROM = 8
# Maximum number of parts per input chunk. Beyond this, an extra shuffle is cheaper than smaller
# parts, which are slower to process and compress worse.
_MOST_PARTS = 4096
# Hot seeds are detected by sampling. They only affect partitioning, never the result.
_HOT_SHARE_OF_SHARD = 0.25
_HOT_AT_LEAST = 256
_HOT_HITS_IN_SAMPLE = 32
_MOST_HOT_SEEDS = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """A partitioning of ``length``-byte windows into ``shards`` of up to about ``capacity`` fragments.

    Windows are partitioned by seed, or by their full content if the seed is in ``hot``.
    """

    length: int
    capacity: int
    shards: int
    hot: list[int]

    @staticmethod
    def fit(
        spark: SparkSession,
        length: int,
        capacity: int,
        fragments: float,
        sample: Callable[[float], DataFrame],
    ) -> ShardLayout:
        """Size a layout for a fragment count. ``sample(fraction)`` returns sampled ``seed`` values."""
        num_partitions = _get_shuffle_partitions(spark)
        num_shards = num_partitions * max(
            math.ceil(fragments / capacity / num_partitions), 1
        )
        return ShardLayout(
            length, capacity, num_shards, _hot_seeds(sample, fragments / num_shards)
        )

    @staticmethod
    def for_texts(texts: DataFrame, length: int, shard_bytes: int) -> ShardLayout:
        """Create a layout in which each shard holds the windows of about ``shard_bytes`` of text."""

        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for runs, _ in read_texts(batches, length):
                yield pa.record_batch({"seed": runs.seed_hashes().view(np.int64)})

        def sample_seeds(fraction: float) -> DataFrame:
            return texts.sample(fraction, seed=0).mapInArrow(extract_seeds, "seed long")

        total_bytes = texts.agg(null_to_zero(F.sum(F.octet_length("text")))).first()[0]
        windows_per_fragment = (length - SEED_BYTES + 2) / 2
        capacity = math.ceil(shard_bytes / windows_per_fragment)
        num_fragments = total_bytes / windows_per_fragment
        return ShardLayout.fit(
            texts.sparkSession, length, capacity, num_fragments, sample_seeds
        )

    def deal(self, rows: DataFrame, read: FragmentReader, stride: int = 1) -> DataFrame:
        """Assign the fragments in ``rows`` to shards and encode them as parts, without shuffling.

        Each part covers ``stride`` consecutive shards, starting at its ``shard``.
        """
        hot_seeds = rows.sparkSession.sparkContext.broadcast(
            np.array(self.hot, np.int64).view(np.uint64)
        )
        layout_kwargs = {"length": self.length, "shards": self.shards, "stride": stride}
        return rows.mapInArrow(
            partial(_partition_fragments, read=read, hot=hot_seeds, **layout_kwargs),
            "shard long, first_doc long, runs long, fragments binary, spans binary",
        )

    def index(
        self, rows: DataFrame, read: FragmentReader, finish: ShardFinalizer, schema: str
    ) -> DataFrame:
        """Build a tiered suffix index for each shard, adding its fragments in batches.

        Large shard counts use a multi-stage shuffle over progressively narrower shard ranges, so
        that parts don't get too small.
        """
        num_partitions = _get_shuffle_partitions(rows.sparkSession)
        num_stages = max(math.ceil(math.log(self.shards, _MOST_PARTS)), 1)
        fan_out = math.ceil(self.shards ** (1 / num_stages))
        for stride in (fan_out**power for power in range(num_stages - 1, 0, -1)):
            tasks_per_range = F.lit(math.ceil(num_partitions * stride / self.shards))
            salt = F.pmod(F.xxhash64("fragments"), tasks_per_range)
            rows = self.deal(rows, read, stride).repartition(
                num_partitions, "shard", salt
            )
            rows = rows.sortWithinPartitions("shard", "first_doc")
            read = _read_parts
        batch_size = math.ceil(self.capacity / _BATCHES_PER_SHARD)
        index_partition = partial(
            _index_shards, length=self.length, batch_size=batch_size, finish=finish
        )
        return (
            self.deal(rows, read)
            .drop("runs")
            .repartitionById(
                num_partitions, (F.col("shard") % num_partitions).cast("int")
            )
            .sortWithinPartitions("shard", "first_doc")
            .mapInArrow(index_partition, schema)
        )


def read_texts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[Fragments, np.ndarray]]:
    """For each chunk of distinct rows, yield the remaining fragments and the spans found map-side."""
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in iter_chunk_slices(batch["text"], _READ_BYTES, len(batch))
        ):
            keys, first_indices = np.unique(
                chunk.columns[:2], axis=1, return_index=True
            )
            runs = split_into_fragments(
                RaggedArray.from_binary(chunk["text"].take(first_indices)),
                *keys,
                length,
            )
            seeds = runs.seed_hashes()
            order = np.argsort(seeds)
            counts = np.diff(run_starts(seeds[order]), append=len(order))
            frequent_indices = order[np.repeat(counts >= _THINNED_FROM, counts)]
            spans, is_redundant = extend_matches(
                runs.take(frequent_indices), seeds[frequent_indices], length
            )
            yield runs.take(
                np.delete(np.arange(runs.size), frequent_indices[is_redundant])
            ), spans


def _decode_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    for batch in batches:
        for shard, runs, spans in zip(
            batch["shard"], batch["fragments"], batch["spans"]
        ):
            yield shard.as_py(), decode(runs.as_py(), length), np.frombuffer(
                spans.as_py(), SPAN_DTYPE
            )


def _batch_parts(
    parts: Iterator[tuple], size: int
) -> Iterator[tuple[Fragments, np.ndarray]]:
    for batch in batch_by_size(parts, lambda part: part[1].size, size):
        _, fragments, known_spans = zip(*batch)
        yield concat_fragments(fragments), np.concatenate(known_spans)


def _read_parts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[Fragments, np.ndarray]]:
    for _, parts in groupby(_decode_parts(batches, length), itemgetter(0)):
        yield from _batch_parts(parts, _READ_FRAGMENTS)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_seeds(
    sample: Callable[[float], DataFrame], fragments_per_shard: float
) -> list[int]:
    """Return up to ``_MOST_HOT_SEEDS`` seed hashes that would each fill a large part of a shard."""
    threshold = max(_HOT_SHARE_OF_SHARD * fragments_per_shard, _HOT_AT_LEAST)
    counts_df = sample(_HOT_HITS_IN_SAMPLE / threshold).groupBy("seed").count()
    hot_df = counts_df.where(F.col("count") >= _HOT_HITS_IN_SAMPLE).orderBy(
        F.desc("count"), "seed"
    )
    return [row["seed"] for row in hot_df.limit(_MOST_HOT_SEEDS).collect()]


@releasing_memory
def _partition_fragments(
    batches: Iterator[pa.RecordBatch],
    read: FragmentReader,
    length: int,
    shards: int,
    stride: int,
    hot: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for runs, spans in read(batches, length):
        seeds = runs.seed_hashes()
        is_hot = np.isin(seeds, hot.value)
        hot_windows = runs.take(is_hot).singles()
        content_hashes = span_hashes(
            hot_windows.text, hot_windows.at, np.full(hot_windows.size, length)
        )
        shard_ids = (np.concatenate([seeds[~is_hot], content_hashes]) % shards).view(
            np.int64
        )
        shard_ids -= shard_ids % stride
        order = np.argsort(shard_ids, kind="stable")
        runs, shard_ids = (
            concat_fragments([runs.take(~is_hot), hot_windows]).take(order),
            shard_ids[order],
        )
        starts = run_starts(shard_ids)
        parts = [runs.take(slice(*bounds)) for bounds in pairwise([*starts, runs.size])]
        # Attach the spans found so far to a single part; it doesn't matter which one.
        encoded_spans = [b""] * len(parts)
        encoded_spans[int(seeds.sum()) % len(parts)] = spans.tobytes()
        yield pa.record_batch(
            {
                "shard": shard_ids[starts],
                "first_doc": np.minimum.reduceat(runs.doc_id, starts),
                "runs": np.diff(starts, append=runs.size),
                "fragments": [encode(part, length) for part in parts],
                "spans": encoded_spans,
            }
        )


@releasing_memory
def _index_shards(
    batches: Iterator[pa.RecordBatch],
    length: int,
    batch_size: int,
    finish: ShardFinalizer,
) -> Iterator[pa.RecordBatch]:
    for shard_id, parts in groupby(_decode_parts(batches, length), itemgetter(0)):
        index, spans = TieredSuffixIndex(length), []
        for fragments, known_spans in _batch_parts(parts, batch_size):
            spans += [index.add(fragments), known_spans]
        yield finish(shard_id, index, np.concatenate(spans))
