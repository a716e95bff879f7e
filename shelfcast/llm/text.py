"""Vectorized 64-bit hashing of words, shingles and character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == SPACE) | ((codes >= 0x09) & (codes <= 0x0D))


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view whose item ``i`` is the ``dtype`` value at byte offset ``i``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:start + size]``."""
    blocks = sliding_view(np.concatenate([data, np.zeros(8, np.uint8)]), "<u8")
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(tail_blocks) + offset.astype(np.uint64)))
    return mix64(hashes)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> RaggedArray:
    """Hash the words of each text. ``fold_case`` lowercases ASCII letters first."""
    text_bytes = RaggedArray.from_binary(texts)
    data = np.insert(text_bytes.values, text_bytes.bounds, SPACE)
    if fold_case:
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    space_mask = is_space(data)
    word_boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(starts, text_bytes.bounds + np.arange(len(text_bytes) + 1))
    return RaggedArray(span_hashes(data, starts, ends - starts), bounds)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter text with any words yields one shingle."""
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + num_windows]
    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    return RaggedArray(
        mix64(hashes[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for index in np.flatnonzero(rows.sizes > 1):
        sorted_rows.row(index).sort()
    is_first = np.ones(len(sorted_rows.values), bool)
    is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds[:-1][rows.sizes > 0]] = True
    return sorted_rows.where(is_first)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Return the Unicode code points of each text."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        values, sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def classify_code_points(
    codes: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a ``numpy.strings`` predicate, such as ``isalpha``, to every code point."""
    alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
    return predicate(alphabet.view("U1"))[codes]


def normalize_words(
    texts: Sequence[str], predicate: Callable[[np.ndarray], np.ndarray]
) -> RaggedArray:
    """Return the lowercased code points of each text, padded with one space at both ends.

    Consecutive characters that fail ``predicate`` are collapsed into a single space.
    """
    codes = code_points([f" {text.lower()} " for text in texts])
    is_word_char = classify_code_points(codes.values, predicate)
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[codes.bounds[:-1]] = True
    return RaggedArray(np.where(is_word_char, codes.values, SPACE), codes.bounds).where(
        keep_mask
    )


def ngram_buckets(
    codes: np.ndarray, orders: Sequence[int], hash_bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the n-gram hash bucket at every position. The end is space-padded."""
    padded = np.concatenate([codes, np.full(max(orders), SPACE, np.uint64)])
    hashes = np.ones(len(codes), np.uint64)
    for order in range(1, max(orders) + 1):
        hashes ^= padded[order - 1 : order - 1 + len(codes)]
        hashes *= GOLDEN_GAMMA
        if order in orders:
            yield (hashes >> (64 - hash_bits)).view(np.int64)
