"""Map documents onto a Hilbert curve so that similar documents get nearby keys."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import RaggedArray, mix64

DIMENSIONS = 5
BITS_PER_DIMENSION = 12

_FEATURE_BITS = 10
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, using Skilling's method (2004)."""
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    flip_bits = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        flip_bits ^= np.where(axes[-1] & mask, mask - 1, 0)
    index = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flip_bits:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def compute_curve_keys(tokens: RaggedArray) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts.

    Counts are square-root scaled and rounded, so the projection sums integers exactly and a
    document's key doesn't depend on the other rows in its batch.
    """
    num_features = 1 << _FEATURE_BITS
    buckets = (tokens.values.astype(np.uint32) * _HASH_MULTIPLIER) >> (
        32 - _FEATURE_BITS
    )
    counts = np.bincount(
        tokens.owners * num_features + buckets, minlength=len(tokens) * num_features
    )
    vectors = np.rint(16 * np.sqrt(counts)).reshape(len(tokens), num_features)
    sign_bits = mix64(np.arange(num_features * DIMENSIONS, dtype=np.uint64)) >> 63
    projected = vectors @ (2.0 * sign_bits - 1).reshape(num_features, DIMENSIONS)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    # Coordinates are roughly standard normal. Approximating the normal CDF with tanh spreads them
    # evenly over the grid.
    uniform = (1 + np.tanh(0.85 * projected / np.maximum(norms, 1)[:, None])) / 2
    return hilbert_index(
        np.minimum(uniform * (1 << BITS_PER_DIMENSION), (1 << BITS_PER_DIMENSION) - 1),
        BITS_PER_DIMENSION,
    )
