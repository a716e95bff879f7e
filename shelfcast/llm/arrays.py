"""NumPy and Arrow helpers for processing record batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across the same-length ``keys`` arrays."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def duplicate_key_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the sorted keys that occur more than once."""
    equals_prev = np.zeros(len(sorted_keys) + 1, bool)
    equals_prev[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    return equals_prev[1:] | equals_prev[:-1]


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in that order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving every row."""
        return RaggedArray(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` (one per value) by row. Booleans are counted, and empty rows sum to 0."""
        dtype = np.int64 if terms.dtype == bool else terms.dtype
        totals = np.zeros(len(self), dtype)
        nonempty_rows = np.flatnonzero(self.sizes)
        totals[nonempty_rows] = np.add.reduceat(
            terms, self.bounds[nonempty_rows], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    @staticmethod
    def of(rows: Sequence[np.ndarray]) -> RaggedArray:
        """Build a ragged array from one or more row arrays."""
        return RaggedArray(
            np.concatenate(rows), sizes_to_offsets(np.array([len(row) for row in rows]))
        )

    @staticmethod
    def from_binary(array: pa.Array, dtype: np.dtype | type = np.uint8) -> RaggedArray:
        """Read an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2048
) -> Iterator[slice]:
    """Yield slices within ``max_bytes`` and ``max_rows``. An oversized value gets its own slice."""
    offsets = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_chunks(
    texts: pa.Array, max_bytes: int, func: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``func`` to one size-limited chunk at a time to keep intermediate arrays small."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes)]
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding a batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def releasing_memory(
    task: Callable[..., Iterator[Item]],
) -> Callable[..., Iterator[Item]]:
    """Wrap a memory-intensive task to release unused memory to the OS before and after it runs.

    Python workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each
    retain their peak allocation.
    """

    def release_unused_memory() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator[Item]:
        release_unused_memory()
        yield from task(*args, **kwargs)
        release_unused_memory()

    return wrapper


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
