"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

_EMPTY = np.iinfo(np.uint64).max
# Each signature value stores a uniform fraction in these low bits and a rank in the bits above.
_FRACTION_BITS = 40
_FRACTION_MASK = (1 << _FRACTION_BITS) - 1


def compute_signatures(sets: RaggedArray, signature_size: int) -> np.ndarray:
    """Compute one signature of ``signature_size`` values for each set of hashes.

    Two signatures match at a position with probability equal to their sets' Jaccard similarity. Each
    element permutes the positions with a Fisher-Yates shuffle and gives the ``j``-th position a
    candidate value of ``j`` plus a fraction; each position keeps its minimum. A single element
    therefore determines few positions, which reduces variance. A set terminates early once all its
    positions are filled, because candidates of a higher rank cannot be smaller.
    """
    signatures = np.full((len(sets), signature_size), _EMPTY)
    rng_state, set_ids = sets.values + GOLDEN_GAMMA, sets.owners

    def draw_candidates(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's swap index and candidate value for this rank."""
        bits = mix64(rng_state)
        swap_offsets = ((bits >> _FRACTION_BITS) * (signature_size - rank)) >> (
            64 - _FRACTION_BITS
        )
        return (
            rank + swap_offsets.view(np.int64),
            bits & _FRACTION_MASK | rank << _FRACTION_BITS,
        )

    def update_signatures(positions: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Apply the candidates and return a mask of elements whose signatures are incomplete."""
        np.minimum.at(
            signatures.reshape(-1), set_ids * signature_size + positions, candidates
        )
        return (signatures.max(axis=1) == _EMPTY)[set_ids]

    # Large sets are complete after the first rank, so permutations are only stored for small sets.
    swap_indices, candidates = draw_candidates(0)
    active = update_signatures(swap_indices, candidates)
    rng_state, set_ids, row_offsets = (
        rng_state[active],
        set_ids[active],
        np.arange(active.sum()) * signature_size,
    )
    permutations = np.tile(
        np.arange(signature_size, dtype=np.min_scalar_type(signature_size - 1)),
        len(rng_state),
    )
    permutations[row_offsets + swap_indices[active]] = 0
    for rank in range(1, signature_size):
        if not len(rng_state):
            break
        rng_state += GOLDEN_GAMMA
        swap_indices, candidates = draw_candidates(rank)
        active = update_signatures(permutations[row_offsets + swap_indices], candidates)
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        rng_state, set_ids, row_offsets = (
            rng_state[active],
            set_ids[active],
            row_offsets[active],
        )
    return signatures


def choose_band_width(
    signature_size: int, similarity: float, max_miss_rate: float
) -> int:
    """Return the widest band whose false negative rate at ``similarity`` is at most ``max_miss_rate``.

    Falls back to 1 if no width qualifies.
    """
    valid_widths = (
        w
        for w in range(1, signature_size + 1)
        if (1 - similarity**w) ** (signature_size // w) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band of ``band_width`` positions."""
    num_bands = signatures.shape[1] // band_width
    position_hashes = mix64(
        signatures[:, : num_bands * band_width]
        ^ mix64(np.arange(num_bands * band_width, dtype=np.uint64))
    )
    return (
        position_hashes.reshape(len(signatures), num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )
