"""Find runs (maximal repetitions) using branching tandem repeats (Stoye and Gusfield, 2002).

The last square ``ww`` of a run is branching: the next symbol differs from the first symbol of
``w``. The suffixes starting at its two halves therefore fall in different children of the LCP
interval of ``w``. At least one is outside the largest child, so only suffixes in the smaller
children need an inverse suffix array lookup one period ahead and behind (Abouelhoda, Kurtz and
Ohlebusch, 2004). This takes O(n log n) checks and uses only flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import duplicate_key_mask, concat_ranges, run_starts


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the start, length and smallest period of each run, sorted by start and then period.

    A run must span at least ``min_length`` symbols and ``min_repeats`` periods. Symbols must be
    non-negative.
    """
    run_batches = [np.zeros((3, 0), np.int64)]
    if not len(symbols):
        return run_batches[0]
    # One sentinel marks both ends of the text, since index -1 wraps around to it.
    text = np.append(symbols, -1)
    sa, inverse_sa = suffix_array(symbols)
    longest_ending_at = np.zeros(len(text), np.int64)
    lcp = lcp_array(text, sa, inverse_sa)
    for start, period in _branching_squares(
        sa, inverse_sa, lcp, min_length, min_repeats
    ):
        # Skip squares at the end of a known run: their period is a multiple of that run's period.
        is_new = longest_ending_at[start + 2 * period] < 2 * period
        start, period = start[is_new], period[is_new]
        rotations = _match_lengths(text, start - 1, start + period - 1, step=-1)
        start = start - rotations
        length = 2 * period + rotations
        np.maximum.at(longest_ending_at, start + length, length)
        is_long_enough = length >= np.maximum(min_length, min_repeats * period)
        run_batches.append(np.stack([start, length, period])[:, is_long_enough])
    runs = np.concatenate(run_batches, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. The empty suffix has rank -1."""
    sa = np.argsort(symbols)
    inverse_sa = np.full(len(symbols) + 1, -1)
    tied = np.arange(len(symbols))
    keys = symbols[sa]
    depth = 1
    while len(tied):
        group_starts = run_starts(keys)
        inverse_sa[sa[tied]] = np.repeat(
            tied[group_starts], np.diff(group_starts, append=len(tied))
        )
        tied = tied[duplicate_key_mask(keys)]
        suffixes = sa[tied]
        keys = inverse_sa[suffixes] * len(inverse_sa) + inverse_sa[suffixes + depth]
        sort_order = np.argsort(keys)
        sa[tied], keys, depth = suffixes[sort_order], keys[sort_order], 2 * depth
    return sa, inverse_sa


def lcp_array(text: np.ndarray, sa: np.ndarray, inverse_sa: np.ndarray) -> np.ndarray:
    """Build the longest common prefix (LCP) array, with a trailing 0.

    If a suffix and its suffix array predecessor are preceded by the same symbol, their match ends
    where the match of the previous text position ends. Only the remaining (irreducible) values are
    computed directly, in O(n log n) symbol comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.append(len(sa), sa)[inverse_sa[:-1]]
    irreducible = np.flatnonzero(np.roll(text, 1)[:-1] != text[predecessors - 1])
    match_ends = np.zeros(len(sa), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible], step=1
    )
    return np.append(np.maximum.accumulate(match_ends)[sa] - sa, 0)


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of positions, comparing windows of doubling size."""
    lengths = (text[left] == text[right]).astype(np.int64)
    active_pairs, num_compared = np.flatnonzero(lengths), 1
    while len(active_pairs):
        offsets = step * np.arange(num_compared, 2 * num_compared)
        left_window, right_window = (
            text[np.clip(positions[active_pairs, None] + offsets, -1, len(text) - 1)]
            for positions in (left, right)
        )
        lengths[active_pairs] += np.logical_and.accumulate(
            left_window == right_window, axis=1
        ).sum(axis=1)
        num_compared *= 2
        active_pairs = active_pairs[lengths[active_pairs] == num_compared]
    return lengths


def _previous_not_greater(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each index, find the nearest earlier index with a smaller or equal value.

    ``values[0]`` must be 0. The search skips increasingly wide nodes of a range-minimum segment
    tree, then descends into the first node that contains a match.
    """
    num_leaves = 1 << (len(values) - 1).bit_length()
    min_tree = np.zeros(2 * num_leaves, values.dtype)
    min_tree[num_leaves : num_leaves + len(values)] = values
    for level in range(num_leaves.bit_length() - 2, -1, -1):
        children = min_tree[2 << level : 4 << level]
        min_tree[1 << level : 2 << level] = np.minimum(children[::2], children[1::2])
    thresholds = values[indices]
    nodes = num_leaves + indices - 1
    active = np.flatnonzero(min_tree[nodes] > thresholds)
    while len(active):
        prev_nodes = nodes[active] - 1
        nodes[active] = prev_nodes = prev_nodes >> (prev_nodes & 1)
        active = active[min_tree[prev_nodes] > thresholds[active]]
    active = np.flatnonzero(nodes < num_leaves)
    while len(active):
        right_children = 2 * nodes[active] + 1
        nodes[active] = right_children - (min_tree[right_children] > thresholds[active])
        active = active[right_children < num_leaves]
    return nodes - num_leaves


def _child_intervals(
    lcp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each LCP interval's depth and first child, and each child's start and stop.

    Intervals are sorted by ascending depth.
    """
    boundaries = np.flatnonzero(lcp)
    last_index = len(lcp) - 1
    boundaries = boundaries[np.argsort(lcp[boundaries], kind="stable")]
    left_bounds = _previous_not_greater(lcp, boundaries)
    right_bounds = last_index - _previous_not_greater(
        lcp[::-1], last_index - boundaries
    )
    first_splits = np.flatnonzero(lcp[left_bounds] < lcp[boundaries])
    starts = np.insert(boundaries, first_splits, left_bounds[first_splits])
    stops = np.insert(right_bounds, first_splits, boundaries[first_splits])
    return (
        lcp[boundaries[first_splits]],
        first_splits + np.arange(len(first_splits)),
        starts,
        stops,
    )


def _branching_squares(
    sa: np.ndarray,
    inverse_sa: np.ndarray,
    lcp: np.ndarray,
    min_length: int,
    min_repeats: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and periods of branching squares, batched by period: 1, 2-3, 4-7 and so on.

    An LCP interval is skipped if its substring occurs too few times to form a qualifying run.
    """
    depths, first_child, starts, stops = _child_intervals(lcp)
    child_counts = np.diff(first_child, append=len(starts))
    sizes = stops - starts
    last_child = first_child + child_counts - 1
    size_keys = sizes * len(sizes) + np.arange(len(sizes))
    largest_child = np.maximum.reduceat(size_keys, first_child) % max(len(sizes), 1)
    min_occurrences = np.maximum(min_repeats, min_length // depths)
    frequent = np.flatnonzero(
        stops[last_child] - starts[first_child] >= min_occurrences
    )

    def in_child_range(
        ranks: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        return (ranks >= starts[first]) & (ranks < stops[last])

    for intervals in np.split(frequent, run_starts(np.frexp(depths[frequent])[1])[1:]):
        child = concat_ranges(first_child[intervals], child_counts[intervals])
        parent = np.repeat(intervals, child_counts[intervals])
        num_checks = np.where(child == largest_child[parent], 0, sizes[child])
        suffix = sa[concat_ranges(starts[child], num_checks)]
        child = np.repeat(child, num_checks)
        parent = np.repeat(parent, num_checks)
        depth = depths[parent]
        rank_ahead = inverse_sa[suffix + depth]
        rank_behind = inverse_sa[np.maximum(suffix - depth, -1)]
        is_first_half = in_child_range(
            rank_ahead, first_child[parent], last_child[parent]
        ) & ~in_child_range(rank_ahead, child, child)
        is_second_half = in_child_range(
            rank_behind, largest_child[parent], largest_child[parent]
        )
        yield (
            np.append(
                suffix[is_first_half], suffix[is_second_half] - depth[is_second_half]
            ),
            np.append(depth[is_first_half], depth[is_second_half]),
        )
