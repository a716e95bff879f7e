"""Lookup tables and scan for word-level multi-pattern search (Wu and Manber, 1994).

A cursor hashes only the block of words immediately before it. The shift table gives the distance it
can advance before that block could be the end of a pattern. When the shift is zero, the block hash
selects a bucket of patterns, which is filtered by the hash of the prefix (the words before the
block). Each pattern length is searched separately, so short patterns don't limit the shifts of
longer ones.

Hash collisions can only reduce a shift or add a false positive, so any table size is correct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import mix64, concat_ranges
from shelfcast.llm.words import TokenizedTexts

# Sentinel shift for slots that no pattern block hashes to.
NO_BLOCK = 255
WINDOW = "struct<start: long, length: long, suffix: long, prefix: long, phrase: string>"

_BLOCK_WORDS = 3
# Cursors start this many words apart and advance together in one vectorized step.
_LANE_WORDS = 128


def _block_sizes(lengths: np.ndarray | int) -> np.ndarray:
    """Return the block size, in words, for each pattern length."""
    return np.minimum((lengths + 1) // 2, _BLOCK_WORDS)


def _block_hashes(
    words: TokenizedTexts, ends: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    block_sizes = _block_sizes(lengths)
    return mix64(
        words.hashes(ends - block_sizes, block_sizes) + np.asarray(lengths, np.uint64)
    ).view(np.int64)


def _window_hashes(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window's suffix (its last block) and prefix (the words before that block)."""
    prefix_hashes = words.hashes(starts, lengths - _block_sizes(lengths)).view(np.int64)
    return _block_hashes(words, starts + lengths, lengths), prefix_hashes


def _prefix_flags(
    hashes: tuple[np.ndarray, np.ndarray], num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and bit mask that flag whether a bucket has a pattern with this prefix."""
    combined_hash = hashes[0] ^ hashes[1]
    return (combined_hash >> 3) % num_slots, 1 << (combined_hash & 7)


def describe_windows(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build a ``WINDOW`` struct for each of the sorted ``starts``, grouped by text."""
    suffix, prefix = _window_hashes(words, starts, lengths)
    phrase = words.phrases(starts, lengths)
    return words.by_text(
        starts, length=lengths, suffix=suffix, prefix=prefix, phrase=phrase
    )


def build_table_entries(
    patterns: TokenizedTexts, num_slots: int
) -> Iterator[pa.RecordBatch]:
    """Yield table entries, each with an upper bound on a ``slot``'s ``shift`` and ``flags`` to set."""
    starts = patterns.bounds[:-1]
    lengths = patterns.counts
    block_counts = lengths - _block_sizes(lengths) + 1
    shift = concat_ranges(np.zeros_like(block_counts), block_counts)
    ends = np.repeat(starts + lengths, block_counts) - shift
    slot = _block_hashes(patterns, ends, np.repeat(lengths, block_counts)) % num_slots
    yield pa.record_batch({"slot": slot, "shift": shift, "flags": np.zeros_like(slot)})
    slot, flags = _prefix_flags(_window_hashes(patterns, starts, lengths), num_slots)
    yield pa.record_batch(
        {"slot": slot, "shift": np.full_like(slot, NO_BLOCK), "flags": flags}
    )


@dataclass(frozen=True)
class SearchTables:
    """The shift table and prefix flags (one byte per slot each) for a set of pattern lengths."""

    lengths: Sequence[int]
    shifts: np.ndarray
    flags: np.ndarray

    def candidates(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of all windows that may match, sorted by start."""
        ends_by_length = [self._stops(words, length) for length in self.lengths]
        lengths = np.repeat(
            np.array(self.lengths, np.int64), [len(ends) for ends in ends_by_length]
        )
        starts = np.concatenate([lengths[:0], *ends_by_length]) - lengths
        slot, flags = _prefix_flags(
            _window_hashes(words, starts, lengths), len(self.flags)
        )
        in_same_text = words.text_of(starts) == words.text_of(starts + lengths - 1)
        selected = np.flatnonzero(in_same_text & (self.flags[slot] & flags > 0))
        selected = selected[np.argsort(starts[selected], kind="stable")]
        return starts[selected], lengths[selected]

    def _stops(self, words: TokenizedTexts, length: int) -> np.ndarray:
        """Scan the words and return the end positions of the visited windows with a zero shift."""
        cursors = np.arange(length, len(words) + 1, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        window_ends = [cursors[:0]]
        while len(cursors):
            shift = self.shifts[
                _block_hashes(words, cursors, length) % len(self.shifts)
            ]
            window_ends.append(cursors[shift == 0])
            cursors = cursors + np.clip(
                shift.astype(np.int64), 1, length - _block_sizes(length) + 1
            )
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(window_ends)
