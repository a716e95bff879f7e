"""Exact top-k inner product search using tiled matrix multiplication and a tree merge.

Either side may be arbitrarily large, so neither is broadcast. Vectors are packed into the smallest
dtype that fits. Queries are hash-partitioned into blocks and candidates into shards, each of
bounded size. Each block-shard pair is processed in one task, which multiplies them tile by tile and
returns only the top ``k`` per query. These partial results are merged ``fan_in`` at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.llm.arrays import RaggedArray, struct_array

_TILE_QUERIES, _TILE_CANDIDATES = 256, 8192
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TilingSettings:
    """Tiling settings. ``part_bytes`` roughly caps the packed vector bytes per block or shard."""

    part_bytes: int = 32 << 20
    fan_in: int = 32


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties are broken by the smaller id. If
    both embeddings are integral, scores are exact longs and overflow raises an error; otherwise
    scores are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids and duplicate rows are preserved: each query row gets its
    own result list, and each candidate row is ranked separately.
    """
    if k < 1 or tiling.fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    sql_type = (
        "long"
        if all(isinstance(data_type, IntegralType) for data_type in element_types)
        else "double"
    )
    valid_dfs = _select_valid_vectors(queries, sql_type), _select_valid_vectors(
        candidates, sql_type
    )
    min_max_exprs = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    stats_dfs = (
        df.agg(F.count("*"), F.max(F.size("vector")), *min_max_exprs)
        for df in valid_dfs
    )
    counts, dims, minima, maxima = zip(
        *([value or 0 for value in stats_df.first()] for stats_df in stats_dfs)
    )
    max_abs = max(-min(minima), *maxima, 1)
    dim = max(*dims, 1)
    storage_dtype = (
        np.dtype(float)
        if sql_type == "double"
        else np.min_scalar_type(-min(max_abs + 1, 2**63))
    )
    # Doubles are exact for integer scores below 2**53. Larger ones need arbitrary-precision ints.
    compute_dtype = (
        float if sql_type == "double" or max_abs * max_abs * dim < 2**53 else object
    )

    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks, num_shards = (
        n * dim * storage_dtype.itemsize // tiling.part_bytes + 1 for n in counts
    )
    num_shards = max(
        num_shards,
        min(num_partitions // num_blocks, math.ceil(counts[1] / _TILE_CANDIDATES)),
    )

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_shard(
            block, shard, k, exclude_self, (storage_dtype, dim), compute_dtype
        )
        return results.append_column("part", pa.repeat(key[1], len(results)))

    left, right = (_pack_vectors(df, storage_dtype, dim) for df in valid_dfs)
    left = left.select(
        "*",
        assign_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    right = right.select(
        "*",
        explode_buckets(num_blocks).alias("block"),
        assign_bucket(num_shards).alias("shard"),
    )
    group_keys = ["block", "shard"]
    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (left, right)
    )
    query_schema = "query_id long, copies long, block int, place long"
    best_schema = f"best array<struct<cost: {sql_type}, vec_id: long, copies: long>>"
    top_k_df = left.cogroup(right).applyInArrow(
        search_cogroup, f"{query_schema}, {best_schema}, part int"
    )
    while num_shards > 1:
        parent_part = F.floor(F.col("part") / tiling.fan_in).alias("part")
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
            "best"
        )
        top_k_df = top_k_df.groupBy(
            "query_id", "copies", "block", "place", parent_part
        ).agg(merged)
        num_shards = math.ceil(num_shards / tiling.fan_in)

    def expand_duplicates(candidate: Column) -> Column:
        return F.array_repeat(
            candidate, F.least(candidate["copies"], F.lit(k)).cast("int")
        )

    ranked = F.slice(F.flatten(F.transform("best", expand_duplicates)), 1, k)
    query_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        top_k_df.select("query_id", ranked.alias("best"), query_copies)
        .select("query_id", F.posexplode("best"))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
        )
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def _select_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    vector = F.col("embedding")
    return df.where(F.isnotnull("vec_id") & is_finite_vector(vector)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.cast(f"array<{sql_type}>").alias("vector"),
    )


def _pack_vectors(df: DataFrame, storage_dtype: np.dtype, dim: int) -> DataFrame:
    """Pack vectors as binary and collapse duplicate rows into a ``copies`` count to avoid skew."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = np.zeros((len(vectors), dim), storage_dtype)
        matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten()
        )
        return RaggedArray(
            matrix.ravel(), dim * np.arange(len(vectors) + 1)
        ).to_binary()

    packed_df = df.select("vec_id", pack("vector").alias("vector"))
    return packed_df.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    exclude_self: bool,
    layout: tuple,
    compute_dtype: type,
) -> pa.Table:
    """Return each query's top candidates in one shard, best first, with negated scores as costs.

    ``place`` is the query's index in its sorted block. It is the same for every shard and
    distinguishes queries that share an id.
    """
    storage_dtype, dim = layout
    sort_keys = [("vec_id", "ascending"), ("vector", "ascending")]
    block, shard = block.sort_by(sort_keys), shard.sort_by(sort_keys)
    queries, candidates = (
        RaggedArray.from_binary(
            table["vector"].combine_chunks(), storage_dtype
        ).values.reshape(-1, dim)
        for table in (block, shard)
    )
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    top_indices = np.zeros((len(queries), min(k, len(candidate_ids))), np.int64)
    top_costs = np.zeros(top_indices.shape, compute_dtype)
    for tile_start in range(0, len(candidates), _TILE_CANDIDATES):
        tile = np.arange(
            tile_start, min(tile_start + _TILE_CANDIDATES, len(candidates))
        )
        negated_tile = -candidates[tile].astype(compute_dtype).T
        prev_k = min(k, tile_start)
        next_k = min(k, tile[-1] + 1)
        for rows in (
            slice(n, n + _TILE_QUERIES) for n in range(0, len(queries), _TILE_QUERIES)
        ):
            cost = queries[rows].astype(compute_dtype) @ negated_tile
            if exclude_self:
                cost[query_ids[rows, None] == candidate_ids[tile]] = math.inf
            selected = _argsort_smallest_k(cost, min(k, len(tile)))
            # Earlier tiles have smaller ids, so stack their results first to win ties.
            cost = np.hstack(
                [top_costs[rows, :prev_k], np.take_along_axis(cost, selected, axis=1)]
            )
            merged_indices = np.hstack([top_indices[rows, :prev_k], tile[selected]])
            selected = _argsort_smallest_k(cost, next_k)
            top_costs[rows, :next_k] = np.take_along_axis(cost, selected, axis=1)
            top_indices[rows, :next_k] = np.take_along_axis(
                merged_indices, selected, axis=1
            )

    keep_mask = (candidate_ids[top_indices] != query_ids[:, None]) | (not exclude_self)
    top_costs, top_indices = top_costs[keep_mask], top_indices[keep_mask]
    if compute_dtype is object and any(abs(cost) > _INT64_MAX for cost in top_costs):
        raise OverflowError(
            "a score is beyond the range of a long; pass the vectors as doubles"
        )
    top_candidates = struct_array(
        cost=top_costs.astype(float if storage_dtype.kind == "f" else np.int64),
        vec_id=candidate_ids[top_indices],
        copies=shard["copies"].to_numpy()[top_indices],
    )
    offsets = np.append(0, keep_mask.sum(axis=1).cumsum()).astype(np.int32)
    result_columns = {
        "place": np.arange(len(block)),
        "best": pa.ListArray.from_arrays(offsets, top_candidates),
    }
    query_columns = {
        "query_id": query_ids,
        "copies": block["copies"],
        "block": block["block"],
    }
    return pa.table(query_columns | result_columns)


def _argsort_smallest_k(cost: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest costs, in ascending cost order.

    Uses partial selection instead of a full sort. Ties are broken by the lower index.
    """
    kth_cost = np.partition(cost, k - 1, axis=1)[:, k - 1 : k]
    is_selected = cost <= kth_cost
    excess_ties = is_selected.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        is_selected[
            row, np.flatnonzero(cost[row] == kth_cost[row])[-excess_ties[row] :]
        ] = False
    columns = np.nonzero(is_selected)[1].reshape(len(cost), k)
    order = np.argsort(np.take_along_axis(cost, columns, axis=1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, axis=1)
