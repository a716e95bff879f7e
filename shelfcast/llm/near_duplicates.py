"""Groups of near-duplicate documents: SuperMinHash, banding, verification and union-find.

Documents with equal shingle sets are linked at once, and one of them stands for all. Band buckets
that have the same least document are united into its *star*, so that a text travels once per star
rather than once per band or pair. A star is verified in bounded blocks, each of which returns a
spanning forest of its true links. Links between the blocks of a large star are settled afterwards,
only among documents that could still join two groups. Nothing is capped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import RaggedArray, map_chunks, mix64, struct_array
from shelfcast.llm.components import connected_components
from shelfcast.llm.staging import join_lookup, stage_and_release
from shelfcast.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_signatures,
)
from shelfcast.llm.text import distinct, shingle_hashes, word_hashes
from shelfcast.operators.lookups import comparable_columns

_SKETCH = "n_shingles long, digest_1 long, digest_2 long, bands array<long>"
# The version tells apart the texts that share an id, so that they need not meet in one task.
_TEXT = ["doc_id", "version"]
_CHUNK_BYTES = 1 << 18
# What a document weighs in a block besides its shingles. This bounds a block's documents too.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if ``percent`` of their distinct shingles, or more, are in both.

    Bands are as wide as they can be while a pair right at the threshold is missed with a
    probability of at most ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_size: int = 256
    miss_rate: float = 1e-5

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Each text's distinct shingles as 64-bit hashes, with A-Z read as a-z."""
        return distinct(
            shingle_hashes(word_hashes(texts, fold_case=True), self.shingle_words)
        )

    def reached(self, common: np.ndarray, both_sizes: np.ndarray) -> np.ndarray:
        """Whether two sets are linked, given their intersection and the sum of their sizes."""
        return 100 * common >= self.percent * (both_sizes - common)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id that links reach, and that document is ``kept``. A text with
    fewer words than a shingle is one shingle, and one without words is linked with nothing. Rows
    that share an id are one document, linked through any of its texts. A row without an id is not
    compared: it has no component and is kept. Blocks stay bounded however often an id repeats.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids_repeat = not texts.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    texts = texts.withColumn("version", F.xxhash64("text") if ids_repeat else F.lit(0))

    @F.arrow_udf(_SKETCH)
    def sketch(batch: pa.Array) -> pa.Array:
        return map_chunks(
            batch, _CHUNK_BYTES, partial(_compute_sketches, similarity=similarity)
        )

    sketches = texts.select(*_TEXT, sketch("text").alias("sketch")).select(
        *_TEXT, "sketch.*"
    )
    sketches = stage_and_release(sketches)
    sets = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    same_set = ["n_shingles", "digest_1", "digest_2"]
    repeated = _min_per_multivalued_key(sets, same_set, "doc_id")
    copies = join_lookup(sets.drop("bands"), repeated, *same_set).select(
        "doc_id", "least"
    )
    classes = sets.groupBy(*same_set).agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("version", "doc_id").alias("version"),
        F.any_value("bands").alias("bands"),
    )

    members = _build_stars(classes, block_shingles)
    texts = _stage_member_texts(members, texts)
    if ids_repeat:
        texts = stage_and_release(texts.distinct()).hint("merge")
    # The least document joins every block of its star, which usually connects the blocks.
    everywhere = F.when(F.col("central"), F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.explode(everywhere.otherwise(F.array(_assign_block("blocks"))))
    tiles = members.select(
        "star", block.alias("tile"), *_TEXT, F.col("doc_id").alias("group")
    )
    roots = connected_components(_verify(tiles, texts, similarity).union(copies))

    result = _relabel_groups(sketches.withColumn("group", F.col("doc_id")), roots)
    divided = members.where(F.col("blocks") > 1).withColumn("group", F.col("doc_id"))
    if not divided.isEmpty():
        texts = _stage_member_texts(divided, texts)
        hopeful = _prune_candidates(
            _relabel_groups(divided.drop("blocks", "central"), roots), texts, similarity
        )
        if not hopeful.isEmpty():
            links = _verify(
                _cross_group_block_pairs(hopeful, block_shingles), texts, similarity
            )
            result = _relabel_groups(result, connected_components(links))
    return result.select(
        "doc_id",
        "n_shingles",
        F.col("group").alias("component_id"),
        F.equal_null("doc_id", "group").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """One row of each group, that with the least id.

    Repeated rows stay once. Maps and variants can't be compared, so they don't tell rows apart.
    Only rows that share an id are shuffled to find such repeats.
    """
    stays = f"stays_{uuid.uuid4().hex}"
    per_id = (
        find_near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    special = per_id.where(~F.col("kept") | (F.col("count") > 1))
    special = stage_and_release(special.select("doc_id", F.col("kept").alias(stays)))
    marked = join_lookup(docs, special, "doc_id", how="left", nulls_match=True)
    kept = marked.where(F.isnull(stays))
    if not special.where(stays).isEmpty():
        kept = kept.union(marked.where(stays).dropDuplicates(comparable_columns(docs)))
    return kept.drop(stays)


def _compute_sketches(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    sets = similarity.sets(texts)
    size = similarity.signature_size
    width = choose_band_width(size, similarity.percent / 100, similarity.miss_rate)
    keys = compute_band_keys(compute_signatures(sets, size), width)
    return struct_array(
        n_shingles=sets.sizes,
        digest_1=sets.sums(sets.values).view(np.int64),
        digest_2=sets.sums(mix64(sets.values)).view(np.int64),
        bands=pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        ),
    )


def _min_per_multivalued_key(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """The keys under which a column has more than one value, with the ``least`` of them."""
    extremes = rows.groupBy(*by).agg(
        F.min(name).alias("least"), F.max(name).alias("greatest")
    )
    return extremes.where(F.col("least") < F.col("greatest")).drop("greatest")


def _weight() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)


def _assign_block(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("star", *_TEXT), blocks)


def _build_stars(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Each star's texts, with the ``blocks`` that the star needs. One of them is ``central``."""
    entries = sets.select(*_TEXT, "n_shingles", F.explode("bands").alias("bucket"))
    members = join_lookup(
        entries, _min_per_multivalued_key(entries, ["bucket"], "doc_id"), "bucket"
    )
    members = stage_and_release(members.drop("bucket").distinct())
    members = members.withColumnRenamed("least", "star")
    own_version = F.when(F.col("doc_id") == F.col("star"), F.col("version"))
    stars = members.groupBy("star").agg(
        F.ceil(_weight() / block_shingles).alias("blocks"),
        F.min(own_version).alias("centre"),
    )
    central = F.equal_null(own_version, "centre")
    return (
        join_lookup(members, stars, "star")
        .withColumn("central", central)
        .drop("centre")
    )


def _stage_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of ``members``, set aside so that later joins shuffle no others.

    They grow with the corpus, so neither side of those joins is broadcast on an estimate.
    """
    wanted = members.select(*_TEXT).distinct()
    return stage_and_release(join_lookup(texts, wanted, *_TEXT)).hint("merge")


def _relabel_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with the root of that node."""
    joined = join_lookup(rows, roots.toDF("group", "root"), "group", how="left")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _filter_multi_group_stars(members: DataFrame) -> DataFrame:
    """The members of the stars that hold more than one group."""
    members = stage_and_release(members)
    return join_lookup(
        members,
        _min_per_multivalued_key(members, ["star"], "group").drop("least"),
        "star",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """The members that share enough of their shingles with other groups to be linked to one.

    This is exact and takes linear work. It removes the crowds that meet in a bucket only because
    they quote the same passage.
    """

    @F.arrow_udf("array<long>")
    def shingles_of(batch: pa.Array) -> pa.Array:
        def lists(part: pa.Array) -> pa.Array:
            sets = similarity.sets(part)
            return pa.ListArray.from_arrays(
                sets.bounds.astype("i4"), sets.values.view(np.int64)
            )

        return map_chunks(batch, _CHUNK_BYTES, lists)

    members = _filter_multi_group_stars(members)
    if members.isEmpty():
        return members
    open_texts = members.select(*_TEXT, "group").distinct().join(texts, _TEXT)
    shingles = stage_and_release(open_texts).select(
        *_TEXT, "group", F.explode(shingles_of("text")).alias("shingle")
    )
    crossing = _min_per_multivalued_key(shingles, ["shingle"], "group").drop("least")
    counts = join_lookup(shingles, crossing, "shingle").groupBy(*_TEXT).count()
    enough = 100 * F.col("count") >= similarity.percent * F.col("n_shingles")
    return _filter_multi_group_stars(
        members.join(counts, _TEXT).where(enough).drop("count")
    )


def _cross_group_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pairs of blocks in which any two members of a star's different groups meet.

    The star's largest group gets blocks of its own, which need not meet each other.
    """
    layout = (
        members.groupBy("star", "group")
        .agg(_weight().alias("weight"))
        .groupBy("star")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("largest"),
            F.ceil(F.max("weight") / block_shingles).alias("major"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("minor"),
        )
    )
    in_largest = F.col("group") == F.col("largest")
    minor = F.col("minor")
    own = F.when(in_largest, minor + _assign_block("major")).otherwise(
        _assign_block(minor)
    )
    partners = F.when(in_largest, minor).otherwise(minor + F.col("major"))
    return (
        members.join(layout, "star")
        .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumn("tile", F.greatest(own, "other") * minor + F.least(own, "other"))
        .select("star", "tile", *_TEXT, "group")
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Links ``(a, b)`` that connect the groups of each tile exactly as all true links would."""

    def links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("group")
        sets = similarity.sets(tile["text"].combine_chunks())
        found = _find_spanning_edges(sets, tile["group"].to_numpy(), similarity)
        return pa.table(list(np.array(found, np.int64).reshape(-1, 2).T), ["a", "b"])

    rows = tiles.join(texts, _TEXT).drop(*_TEXT)
    return rows.groupBy("star", "tile").applyInArrow(links, "a long, b long")


def _find_spanning_edges(
    sets: RaggedArray, groups: np.ndarray, similarity: SimilaritySettings
) -> list[tuple]:
    """Compare whole sets, skipping pairs that are connected already or share too little at best."""
    _, codes, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    shared = RaggedArray(codes, sets.bounds).where(counts[codes] > 1)
    sizes, at_best, groups = sets.sizes, shared.sizes, groups.copy()
    present, links = np.zeros(len(counts), bool), []
    for one in range(len(sets) - 1):
        others = one + 1 + np.flatnonzero(groups[one + 1 :] != groups[one])
        most = np.minimum(at_best[one], at_best[others])
        others = others[similarity.reached(most, sizes[one] + sizes[others])]
        if not len(others):
            continue
        candidates = shared.take(others)
        present[shared.row(one)] = True
        common = candidates.sums(present[candidates.values])
        present[shared.row(one)] = False
        linked = np.unique(
            groups[others[similarity.reached(common, sizes[one] + sizes[others])]]
        )
        links += [(groups[one], other) for other in linked]
        groups[np.isin(groups, linked)] = groups[one]
    return links
