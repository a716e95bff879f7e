"""Connected components for graphs of any size, using per-task union-find and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import batch_by_size
from shelfcast.llm.staging import join_lookup, stage_and_release

_EDGES_PER_UNION = 1 << 19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration repoints every edge to its target's smallest
    parent (pointer jumping), then contracts bounded batches of edges with union-find. Edges are
    only ever partitioned by their larger endpoint, so a component never has to fit in one task.
    Every iteration is staged, and the iteration count is logarithmic in the longest path length.
    """
    forest_df = stage_and_release(
        edges_df.where(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while True:
        parents_df = forest_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        repointed_df = join_lookup(forest_df, parents_df, "root", how="left").select(
            "node",
            F.coalesce("above", "root").alias("root"),
            F.isnotnull("above").alias("moved"),
        )
        sorted_df = repointed_df.repartition("node").sortWithinPartitions("node")
        contracted_df = stage_and_release(
            sorted_df.mapInArrow(_contract_edges, "node long, root long, moved boolean")
        )
        forest_df = contracted_df.drop("moved")
        if not contracted_df.agg(F.bool_or("moved")).first()[0]:
            return forest_df


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges ``(src[i], dst[i])`` and each one's component minimum."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    left = endpoint_indices[: len(src)]
    right = endpoint_indices[len(src) :]
    while (needs_union := left != right).any():
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges, sorted by node, into star graphs.

    ``moved`` is true if the input edges did not already form stars, i.e. had not converged.
    """
    prev_node = None
    for batch_group in batch_by_size(batches, len, _EDGES_PER_UNION):
        src, dst, was_repointed = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group)
        )
        moved = (
            was_repointed.any() or src[0] == prev_node or (src[1:] == src[:-1]).any()
        )
        prev_node = src[-1]
        nodes, roots = union_find(src, dst)
        is_non_root = nodes != roots
        yield pa.record_batch(
            {
                "node": nodes[is_non_root],
                "root": roots[is_non_root],
                "moved": np.full(is_non_root.sum(), moved),
            }
        )
