"""A per-shard tiered index of sparse suffix arrays (logarithmic method; Bentley and Saxe, 1980).

Suffixes are sampled by content, so two identical windows contain a sampled suffix at the same offset
with at least ``SORT_DEPTH`` bytes remaining. Suffixes are sorted to that depth, and matches are then
extended to full windows by byte comparison. Hash collisions therefore cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    duplicate_key_mask,
    concat_ranges,
    run_starts,
)
from shelfcast.llm.fragments import Fragments, anchor_at_seeds, concat_fragments
from shelfcast.llm.text import sliding_view

SORT_DEPTH = 32
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
ORDER_DTYPE = np.dtype("<u4")

_RUNS_PER_EXTENSION = 256


def extend_matches(
    runs: Fragments, keys: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that also occur under a smaller ``doc_id``, among runs with equal sorted keys.

    Returns the spans covered by those windows and a mask of the runs that contain only duplicates.
    """
    duplicate_mask = RaggedArray(
        np.zeros(runs.windows.sum(), bool), sizes_to_offsets(runs.windows)
    )
    key_starts = run_starts(keys)
    chunk_bounds = [
        *key_starts[run_starts(key_starts // _RUNS_PER_EXTENSION)],
        runs.size,
    ]
    substrings = sliding_view(runs.text, f"S{length}")
    for low, high in pairwise(chunk_bounds):
        chunk = runs.take(slice(low, high))
        if chunk.doc_id.min() == chunk.doc_id.max():
            continue
        windows = substrings[concat_ranges(chunk.at, chunk.windows)]
        order = np.argsort(windows, kind="stable")
        doc_ids = np.repeat(chunk.doc_id, chunk.windows)[order]
        group_starts = run_starts(windows[order])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(order)),
        )
        duplicate_mask.values[duplicate_mask.bounds[low] + order] = (
            doc_ids > min_doc_ids
        )

    duplicate_indices = np.flatnonzero(duplicate_mask.values)
    run_ids = duplicate_mask.owners[duplicate_indices]
    span_starts = run_starts(
        run_ids, duplicate_indices - np.arange(len(duplicate_indices))
    )
    run_ids = run_ids[span_starts]
    spans = np.empty(len(span_starts), SPAN_DTYPE)
    spans["doc_id"], spans["version"] = runs.doc_id[run_ids], runs.version[run_ids]
    spans["start"] = (
        runs.start[run_ids]
        + duplicate_indices[span_starts]
        - duplicate_mask.bounds[run_ids]
    )
    spans["end"] = (
        spans["start"]
        + np.diff(span_starts, append=len(duplicate_indices))
        + length
        - 1
    )
    return spans, duplicate_mask.sums(duplicate_mask.values) == runs.windows


def _sample_suffixes(fragments: Fragments, length: int) -> Fragments:
    """Sample the suffix at each seed, plus earlier ones for windows that end too close to the seed."""
    stride = length - SORT_DEPTH + 1
    first_step = (fragments.lead - fragments.windows + 1) // stride
    num_samples = fragments.lead // stride - first_step + 1
    runs = fragments.take(np.repeat(np.arange(fragments.size), num_samples))
    runs = runs._replace(
        lead=(runs.lead - stride * concat_ranges(first_step, num_samples)).astype(
            np.int16
        )
    )
    num_skipped = np.maximum(runs.lead - stride + 1, 0)
    return runs.narrow(
        num_skipped, np.minimum(runs.windows, runs.lead + 1) - num_skipped
    )


@dataclass(frozen=True)
class SuffixArray:
    """Sampled suffixes in lexicographic order, each representing the run of windows anchored on it."""

    suffixes: Fragments
    prefixes: np.ndarray
    batches: int = 1

    @staticmethod
    def of(runs: Fragments) -> SuffixArray:
        """Create an array from the suffixes at the anchors of ``runs``, preserving their order."""
        return SuffixArray(
            runs, sliding_view(runs.text, f"S{SORT_DEPTH}")[runs.at + runs.lead]
        )

    @staticmethod
    def build(fragments: Fragments, length: int) -> SuffixArray:
        """Sample and sort the suffixes of ``fragments``."""
        return SuffixArray.of(_sample_suffixes(fragments, length))._sorted()

    @staticmethod
    def unfolded(fragments: Fragments, order: np.ndarray, length: int) -> SuffixArray:
        """Reconstruct an array from the fragments and sort order returned by ``folded``."""
        runs = _sample_suffixes(anchor_at_seeds(fragments, length), length)
        return SuffixArray.of(runs.take(np.argsort(runs.at, kind="stable")[order]))

    def folded(self) -> tuple[Fragments, np.ndarray]:
        """Return a compact representation as unanchored fragments and a sort order.

        Adjacent suffixes share their bytes in the fragments, and the order maps each rank to the
        index of its suffix. The array must have been built from fragments that don't share bytes,
        such as decoded ones.
        """
        offset_order = np.argsort(self.suffixes.at)
        runs = self.suffixes.take(offset_order)
        order = np.empty(len(offset_order), ORDER_DTYPE)
        order[offset_order] = np.arange(runs.size)
        fragment_starts = run_starts(runs.at - sizes_to_offsets(runs.windows)[:-1])
        window_counts = np.add.reduceat(runs.windows, fragment_starts).astype(np.int16)
        return (
            runs.take(fragment_starts)._replace(
                windows=window_counts, lead=np.zeros_like(window_counts)
            ),
            order,
        )

    @staticmethod
    def merge(arrays: Sequence[SuffixArray]) -> SuffixArray:
        """Merge suffix arrays into one. The stable sort merges the presorted inputs in linear time."""
        return SuffixArray(
            concat_fragments([array.suffixes for array in arrays]),
            np.concatenate([array.prefixes for array in arrays]),
            sum(array.batches for array in arrays),
        )._sorted()

    def _sorted(self) -> SuffixArray:
        return self.take(np.argsort(self.prefixes, kind="stable"))

    def take(self, indexer: np.ndarray) -> SuffixArray:
        """Select suffixes by index or boolean mask, sharing the underlying text."""
        return SuffixArray(
            self.suffixes.take(indexer), self.prefixes[indexer], self.batches
        )

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks in each array whose first ``SORT_DEPTH`` bytes also occur in the other."""
        low = np.searchsorted(other.prefixes, self.prefixes)
        num_in_bounds = np.searchsorted(low, len(other.prefixes))
        self_ranks = np.flatnonzero(
            other.prefixes[low[:num_in_bounds]] == self.prefixes[:num_in_bounds]
        )
        first_ranks = self_ranks[run_starts(low[self_ranks])]
        high = np.searchsorted(other.prefixes, self.prefixes[first_ranks], "right")
        return self_ranks, concat_ranges(low[first_ranks], high - low[first_ranks])

    def repeats(
        self, levels: Sequence[SuffixArray], length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find duplicates within this array and between it and ``levels``.

        Returns the duplicate spans and a mask of the suffixes to keep.
        """
        is_matched = duplicate_key_mask(self.prefixes)
        level_matches = []
        for level in levels:
            self_ranks, level_ranks = self.scan(level)
            is_matched[self_ranks] = True
            level_matches.append(level.take(level_ranks))

        self_ranks = np.flatnonzero(is_matched)
        candidates = [self.take(self_ranks), *level_matches]
        prefixes = np.concatenate([array.prefixes for array in candidates])
        runs = concat_fragments(
            [array.suffixes.compact(length) for array in candidates]
        )
        order = np.argsort(prefixes, kind="stable")
        spans, is_redundant = extend_matches(runs.take(order), prefixes[order], length)

        # Drop runs whose windows all occur under a smaller doc_id, which yields the same matches.
        keep_mask = np.ones(len(is_matched), bool)
        keep_mask[self_ranks[order[is_redundant & (order < len(self_ranks))]]] = False
        return spans, keep_mask


class TieredSuffixIndex:
    """Suffix arrays covering 1, 2, 4, ... batches, with at most one array of each size.

    After ``n`` batches, each suffix has been merged at most ``log2(n)`` times, and a new batch is
    scanned against at most that many levels. Documents may arrive in any order across batches.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels: list[SuffixArray] = []

    def add(self, fragments: Fragments) -> np.ndarray:
        """Index a batch and return the newly found duplicate spans, in it or in earlier batches."""
        batch = SuffixArray.build(fragments, self.length)
        spans, keep_mask = batch.repeats(self.levels, self.length)
        self.levels.append(batch.take(keep_mask))
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            self.levels[-2:] = [SuffixArray.merge(self.levels[-2:])]
        return spans
