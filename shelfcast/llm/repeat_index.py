"""A persistent, tiered suffix array index for incremental deduplication of a growing corpus.

Each level is a Parquet table with one suffix array per shard, stored as its fragments and the sort
order of their suffixes. A new batch of documents is compacted into one level with the stored levels
that are no larger than it, and is merge-scanned against each remaining level. Earlier texts are
never reread, the index has O(log n) levels, and each suffix is rewritten O(log n) times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.llm.arrays import batch_by_size
from shelfcast.llm.fragments import (
    Fragments,
    anchor_at_seeds,
    concat_fragments,
    decode,
    encode,
)
from shelfcast.llm.repeats import (
    SHARD_BYTES,
    SPAN_SCHEMA,
    select_eligible_texts,
    spans_to_record_batch,
    remove_spans,
)
from shelfcast.llm.shards import ShardLayout, read_texts
from shelfcast.llm.staging import stage_result_and_cleanup, join_lookup
from shelfcast.llm.suffix_arrays import (
    ORDER_DTYPE,
    SPAN_DTYPE,
    TieredSuffixIndex,
    SuffixArray,
)
from shelfcast.sources.files import Folder

# ``spans`` holds the duplicates found within the level while it was built. Levels in the legacy
# format have no ``order``: they store every suffix explicitly, in sorted order.
_PAGES = (
    "shard long, page long, runs long, suffixes binary, `order` binary, spans binary"
)
_RUNS_PER_PAGE = 512
_RUNS_PER_READ = 1 << 17
_MANIFESTS = "family-*.json"


@dataclass(frozen=True)
class IndexLevel:
    """Metadata for one level: its table ``name``, number of window ``runs`` and shard ``layout``.

    ``size`` is the total size of the indexed texts in bytes.
    """

    name: str
    runs: int
    layout: ShardLayout
    size: int


class RepeatIndex:
    """An index of previously added documents, stored in a ``folder`` shared by all executors.

    A batch is committed when its manifest is published, so a failed run leaves the index unchanged.
    Only one writer is supported at a time; a concurrent writer fails instead of losing a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: int = 50,
        shard_bytes: int = SHARD_BYTES,
    ):
        self.spark = spark
        self.length = length
        self.shard_bytes = shard_bytes
        self._folder = Folder(spark, folder)
        manifests = self._folder.names(_MANIFESTS)
        state = (
            self._folder.read_json(manifests[-1])
            if manifests
            else {"batches": 0, "levels": []}
        )
        self.batches: int = state["batches"]
        self.levels = [
            IndexLevel(
                entry["name"],
                entry["runs"],
                ShardLayout(**entry["layout"]),
                entry.get("size", entry["runs"]),
            )
            for entry in state["levels"]
        ]
        if any(level.layout.length != length for level in self.levels):
            raise ValueError(
                f"{folder} indexes strings of {self.levels[0].layout.length} bytes"
            )

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch and remove passages that also occur in a document with a smaller ``doc_id``.

        Documents are compared with both this batch and earlier ones. Output columns and edge cases
        match ``remove_repeats``. If ids increase across batches, the combined results equal those
        of processing all documents at once. Earlier results are never updated, so a late-arriving
        document with a small id is left intact. Retrying the last batch returns the same rows. An
        empty batch adds no level.
        """
        texts = select_eligible_texts(docs_df, self.length)
        size = texts.agg(null_to_zero(F.sum(F.octet_length("text")))).first()[0]
        retained_levels, levels_to_merge = self._carry(size)
        new_level = self._build(texts, size, levels_to_merge)
        level_spans_df = (
            self._pages(new_level)
            .select("spans")
            .mapInArrow(_unpack_spans, SPAN_SCHEMA)
        )
        spans_df = reduce(
            DataFrame.union,
            (self._scan(texts, level) for level in retained_levels),
            level_spans_df,
        )
        deduped_df = remove_spans(docs_df, spans_df)
        self._publish([*retained_levels, new_level] if new_level.runs else self.levels)
        return deduped_df

    def superseded(self) -> list[str]:
        """Return the paths of obsolete levels written by other runs."""
        active_names = {level.name for level in self.levels}
        return [
            self._folder.child(n)
            for n in self._folder.names("level-*")
            if n not in active_names
        ]

    def _pages(self, *levels: IndexLevel) -> DataFrame:
        paths = (self._folder.child(level.name) for level in levels)
        return self.spark.read.schema(_PAGES).parquet(*paths)

    def _carry(self, size: int) -> tuple[list[IndexLevel], list[IndexLevel]]:
        """Return the levels to retain and the levels to merge with a batch of ``size`` bytes.

        A level is merged if the bit length of its size is at most that of the accumulated size, so
        merges cascade like carries in binary addition.
        """
        retained_levels = list(self.levels)
        levels_to_merge = []
        while (
            retained_levels
            and retained_levels[-1].size.bit_length() <= size.bit_length()
        ):
            levels_to_merge.append(retained_levels.pop())
            size += levels_to_merge[-1].size
        return retained_levels, levels_to_merge

    def _build(
        self, texts: DataFrame, size: int, levels_to_merge: Sequence[IndexLevel]
    ) -> IndexLevel:
        """Write one level from ``texts`` and ``levels_to_merge``, with the duplicates among them."""
        input_df, reader, length = texts, read_texts, self.length
        layout = ShardLayout.for_texts(texts, length, self.shard_bytes)

        def sample_seeds(share: float) -> DataFrame:
            return input_df.mapInArrow(
                partial(_sample_seeds, length=length, share=share), "seed long"
            )

        if levels_to_merge:
            stored_df = self._pages(*levels_to_merge).select("suffixes")
            input_df, reader = (
                texts.unionByName(stored_df, allowMissingColumns=True),
                _read_texts_and_pages,
            )
            num_runs = layout.capacity * size / self.shard_bytes + sum(
                level.runs for level in levels_to_merge
            )
            layout = ShardLayout.fit(
                self.spark, length, layout.capacity, num_runs, sample_seeds
            )
        name = self._folder.new_name("level")
        layout.index(input_df, reader, _to_pages, _PAGES).write.parquet(
            self._folder.child(name)
        )
        pages_df = self.spark.read.schema(_PAGES).parquet(self._folder.child(name))
        num_runs = pages_df.agg(null_to_zero(F.sum("runs"))).first()[0]
        return IndexLevel(
            name, num_runs, layout, size + sum(level.size for level in levels_to_merge)
        )

    def _scan(self, texts: DataFrame, level: IndexLevel) -> DataFrame:
        """Find the duplicate spans between new texts and a stored level.

        The texts' fragments are partitioned by the level's shard layout. Skewed shards are salted:
        the stored shard is replicated and each replica scans a subset of the fragments. Fragments
        are several times larger than the texts, so they are computed twice (once to count and once
        to scan) instead of being materialized.
        """
        parts_df = level.layout.deal(texts, read_texts).select(
            "shard", "runs", "fragments"
        )
        num_replicas = F.ceil(F.sum("runs") / level.layout.capacity)
        replicas_df = parts_df.groupBy("shard").agg(num_replicas.alias("copies"))
        salt = F.pmod(F.xxhash64("fragments"), "copies")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        probes_df = join_lookup(parts_df, replicas_df, "shard").withColumn("copy", salt)
        pages_df = self._pages(level).select("shard", "page", "suffixes", "order")
        stored_df = join_lookup(pages_df, replicas_df, "shard").withColumn(
            "copy", all_salts
        )
        cogrouped = stored_df.groupBy("shard", "copy").cogroup(
            probes_df.groupBy("shard", "copy")
        )
        length = self.length
        return cogrouped.applyInArrow(
            lambda pages, probes: _scan_shard(pages, probes, length), SPAN_SCHEMA
        )

    def _publish(self, levels: Sequence[IndexLevel]) -> None:
        num_batches = self.batches + 1
        name = _MANIFESTS.replace("*", f"{num_batches:012}")
        if any(existing >= name for existing in self._folder.names(_MANIFESTS)):
            raise FileExistsError(f"another run has added to {self._folder.uri}")
        self._folder.publish_json(
            name, {"batches": num_batches, "levels": list(map(asdict, levels))}
        )
        self.batches, self.levels = num_batches, list(levels)
        self._folder.discard_own(but=[name, *(level.name for level in levels)])


def add_in_batches(
    index: RepeatIndex,
    docs_df: DataFrame,
    batches: int,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``docs_df`` to ``index`` in at most ``batches`` similar-sized batches, in id order.

    For an empty index, the result matches ``remove_repeats`` regardless of the batch boundaries.
    Rows with the same id go in the same batch, and rows with a null id go in the first. ``finish``
    is applied to each batch before staging, so any columns it drops are never written.
    """

    def add_batch(id_filter: Column) -> DataFrame:
        return finish(index.add(docs_df.where(id_filter)))

    if batches < 1:
        raise ValueError("there must be at least one batch")
    doc_id = F.col("doc_id").cast("long")
    quantiles = [(i + 1) / batches for i in range(batches)]
    bounds = sorted(
        set(docs_df.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [])
    )[:-1]
    # The boundaries are approximate, so the first and last ranges are open-ended.
    above_bounds = [
        F.lit(True),
        *(doc_id.isNotNull() & (doc_id > bound) for bound in bounds),
        F.lit(False),
    ]
    id_filters = [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]
    deduped_dfs = [
        stage_result_and_cleanup(index.spark, partial(add_batch, id_filter))
        for id_filter in id_filters
    ]
    return reduce(DataFrame.union, deduped_dfs)


def _to_pages(
    shard: int, family: TieredSuffixIndex, spans: np.ndarray
) -> pa.RecordBatch:
    """Merge a shard's index into one suffix array and split it into rows sized for Parquet."""
    runs, order = SuffixArray.merge(family.levels).folded()
    page_starts = range(0, runs.size, _RUNS_PER_PAGE)
    pages = [runs.take(slice(start, start + _RUNS_PER_PAGE)) for start in page_starts]
    return pa.record_batch(
        {
            "shard": np.full(len(pages), shard),
            "page": np.arange(len(pages)),
            "runs": [page.size for page in pages],
            "suffixes": [encode(page, family.length) for page in pages],
            "order": [
                _encode_order(chunk) for chunk in np.array_split(order, len(pages))
            ],
            "spans": [chunk.tobytes() for chunk in np.array_split(spans, len(pages))],
        }
    )


def _encode_order(order: np.ndarray) -> bytes:
    """Compress ``order`` after splitting it into byte planes, since the high bytes compress well."""
    return zstandard.compress(
        order.view(np.uint8).reshape(-1, ORDER_DTYPE.itemsize).T.tobytes()
    )


def _decode_order(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(
        ORDER_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), ORDER_DTYPE)


def _decode_fragments(column: Iterable[pa.Scalar], length: int) -> Iterator[Fragments]:
    return (decode(encoded.as_py(), length) for encoded in column)


def _read_texts_and_pages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[Fragments, np.ndarray]]:
    for batch in batches:
        yield from read_texts([batch.filter(batch["suffixes"].is_null())], length)
        pages = _decode_fragments(batch["suffixes"].drop_null(), length)
        for page_batch in batch_by_size(pages, lambda page: page.size, _RUNS_PER_READ):
            yield anchor_at_seeds(concat_fragments(page_batch), length), np.empty(
                0, SPAN_DTYPE
            )


def _sample_seeds(
    batches: Iterator[pa.RecordBatch], length: int, share: float
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(0)
    for runs, _ in _read_texts_and_pages(batches, length):
        seeds = runs.seed_hashes()[rng.random(runs.size) < share]
        yield pa.record_batch({"seed": seeds.view(np.int64)})


def _unpack_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield spans_to_record_batch(
            np.frombuffer(b"".join(batch["spans"].to_pylist()), SPAN_DTYPE)
        )


def _load_suffix_array(pages: pa.Table, length: int) -> SuffixArray:
    pages = pages.sort_by("page")
    runs = concat_fragments(list(_decode_fragments(pages["suffixes"], length)))
    if pages["order"].null_count:
        return SuffixArray.of(runs)
    order = np.concatenate(list(map(_decode_order, pages["order"].to_pylist())))
    return SuffixArray.unfolded(runs, order, length)


def _scan_shard(pages: pa.Table, probes: pa.Table, length: int) -> pa.Table:
    if not (len(pages) and len(probes)):
        return pa.table(spans_to_record_batch(np.empty(0, SPAN_DTYPE)))
    probe_array = SuffixArray.build(
        concat_fragments(list(_decode_fragments(probes["fragments"], length))), length
    )
    spans, _ = probe_array.repeats([_load_suffix_array(pages, length)], length)
    return pa.table(spans_to_record_batch(spans))
