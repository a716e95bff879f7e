"""Deterministic random values derived from a seed and the row's key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator for rows identified by ``keys``, with an independent stream per ``salt``."""

    seed: int
    keys: Sequence[str]

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from the open interval (``low``, ``high``)."""
        key_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), *self.keys)
        fraction = (
            F.shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return low + (high - low) * fraction

    def chance(self, salt: str, probability: float) -> Column:
        """Return a Bernoulli sample that is true with the given probability."""
        return self.uniform(salt) < probability

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{salt} radius")))
        return radius * F.cos(self.uniform(f"{salt} angle", 0, 2 * math.pi))
