"""Split texts into fragments so that identical windows always fall in fragments with the same seed.

A window is a substring of the minimum length that counts as a duplicate. Its seed is its minimizer:
the ``SEED_BYTES``-byte substring with the smallest hash, leftmost on ties. The seed depends only on
the window's bytes. Adjacent windows usually share a seed and are then shuffled as one fragment.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from shelfcast.llm.text import sliding_view, span_hashes

SEED_BYTES = 16

# Windows processed per block when computing seeds; small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_STORAGE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<u4"),
        ("start", "<i4"),
        ("windows", "<i2"),
        ("lead", "<i2"),
    ]
)


class Fragments(NamedTuple):
    """Runs of consecutive windows, stored as one array per field.

    ``windows`` is the number of windows in a run. The first is at offset ``at`` in the shared
    ``text`` buffer and offset ``start`` in its document. The run's anchor is ``lead`` bytes later.
    """

    text: np.ndarray
    at: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray

    @property
    def size(self) -> int:
        """The number of runs."""
        return len(self.at)

    def take(self, indices: np.ndarray | slice) -> Fragments:
        """Return the selected runs, sharing the same text buffer."""
        return Fragments(self.text, *(column[indices] for column in self[1:]))

    def narrow(self, offsets: np.ndarray, window_counts: np.ndarray) -> Fragments:
        """Slice each run to ``window_counts`` windows, skipping the first ``offsets`` windows."""
        offsets = offsets.astype(np.int16)
        window_counts = window_counts.astype(np.int16)
        shifted = self._replace(at=self.at + offsets, start=self.start + offsets)
        return shifted._replace(windows=window_counts, lead=self.lead - offsets)

    def singles(self) -> Fragments:
        """Explode the runs into one run per window."""
        offsets = concat_ranges(np.zeros(self.size, np.int64), self.windows)
        repeated = self.take(np.repeat(np.arange(self.size), self.windows))
        return repeated.narrow(offsets, np.ones_like(offsets))

    def compact(self, length: int) -> Fragments:
        """Return the same runs with a text buffer that holds only their bytes, in run order."""
        sizes = self.windows + (length - 1)
        return self._replace(
            text=self.text[concat_ranges(self.at, sizes)],
            at=sizes_to_offsets(sizes)[:-1],
        )

    def seed_hashes(self) -> np.ndarray:
        """Return the hash of each run's seed."""
        return span_hashes(
            self.text, self.at + self.lead, np.full(self.size, SEED_BYTES)
        )


def concat_fragments(parts: Sequence[Fragments]) -> Fragments:
    """Concatenate the runs and text buffers of ``parts``."""
    offsets = sizes_to_offsets(np.array([len(part.text) for part in parts]))
    shifted = [
        part._replace(at=part.at + offset) for part, offset in zip(parts, offsets)
    ]
    return Fragments(*(np.concatenate(columns) for columns in zip(*shifted)))


def encode(fragments: Fragments, length: int) -> bytes:
    """Serialize fragments to compressed bytes, column by column and followed by their text."""
    stream = io.BytesIO()
    with zstandard.ZstdCompressor(level=3).stream_writer(
        stream, closefd=False
    ) as writer:
        writer.write(fragments.size.to_bytes(8, "little"))
        for name in _STORAGE_DTYPE.names:
            writer.write(
                getattr(fragments, name).astype(_STORAGE_DTYPE[name]).tobytes()
            )
            # The columns and the text compress better when each gets its own entropy table.
            writer.flush(zstandard.FLUSH_BLOCK)
        writer.write(fragments.compact(length).text)
    return stream.getvalue()


def decode(encoded: bytes, length: int) -> Fragments:
    """Deserialize fragments written by ``encode``."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(encoded)
    size = int.from_bytes(raw[:8], "little")
    offset = 8
    columns = {}
    for name in _STORAGE_DTYPE.names:
        columns[name] = np.frombuffer(raw, _STORAGE_DTYPE[name], size, offset)
        offset += columns[name].nbytes
    text_offsets = sizes_to_offsets(columns["windows"] + (length - 1))[:-1]
    return Fragments(
        np.frombuffer(raw, np.uint8, offset=offset), text_offsets, **columns
    )


def _find_seed_changes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the seed changes, and the positions of the new seeds."""
    num_candidates = length - SEED_BYTES + 1
    uint64_view = sliding_view(data, "<u8")
    positions = np.arange(_BLOCK_SIZE + num_candidates, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    seed_positions = [np.zeros(0, np.int64)]
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        half_hashes = (
            uint64_view[block_start : block_start + _BLOCK_SIZE + num_candidates + 7]
            * GOLDEN_GAMMA
        )
        min_hashes = ((half_hashes[:-8] >> 29) ^ half_hashes[:-8]) + half_hashes[8:]
        min_hashes = (min_hashes * GOLDEN_GAMMA & ~_POSITION_MASK) | positions[
            : len(min_hashes)
        ]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        block_changes = run_starts(min_hashes)
        change_points.append(block_start + block_changes)
        seed_positions.append(
            block_start + (min_hashes[block_changes] & _POSITION_MASK).view(np.int64)
        )
    return np.concatenate(change_points), np.concatenate(seed_positions)


def _seed_offsets(
    starts: np.ndarray, change_points: np.ndarray, seed_positions: np.ndarray
) -> np.ndarray:
    return (
        seed_positions[np.searchsorted(change_points, starts, "right") - 1] - starts
    ).astype(np.int16)


def anchor_at_seeds(fragments: Fragments, length: int) -> Fragments:
    """Reset each run's anchor to the position of its seed."""
    return fragments._replace(
        lead=_seed_offsets(fragments.at, *_find_seed_changes(fragments.text, length))
    )


def split_into_fragments(
    texts: RaggedArray, doc_ids: np.ndarray, versions: np.ndarray, length: int
) -> Fragments:
    """Split texts into fragments that contain every window exactly once."""
    change_points, seed_positions = _find_seed_changes(texts.values, length)
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    boundaries = np.sort(np.concatenate([change_points, texts.bounds, start_limits]))
    boundaries = boundaries[run_starts(boundaries)]
    rows = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    rows = rows[in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    return Fragments(
        text=texts.values,
        at=starts,
        doc_id=doc_ids[rows],
        version=versions[rows].astype(np.uint32),
        start=(starts - texts.bounds[rows]).astype(np.int32),
        windows=window_counts.astype(np.int16),
        lead=_seed_offsets(starts, change_points, seed_positions),
    )
