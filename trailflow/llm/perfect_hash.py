"""A minimal perfect hash function implemented as a cascade of bit arrays (Limasset et al., SEA 2017).

A key's bit is set at the first level where it does not collide with another remaining key. Its slot is the rank of
that bit, i.e. the number of set bits before it. The structure uses a little over three bits per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trailflow.llm.arrays import hash_to_bucket, hash_rows

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of n keys to slots 0 to n - 1 without collisions. Keys are rows of 64-bit words."""

    level_sizes: Sequence[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for ``keys``, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 256:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(64, _BITS_PER_KEY * len(keys))
            positions = hash_to_bucket(hash_rows(keys.T, seed=len(levels)), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate([*levels, [False]])).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or an arbitrary slot, so callers must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        unresolved, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + hash_to_bucket(
                hash_rows(keys[unresolved].T, seed=level), size
            )
            is_set = bits[positions]
            slots[unresolved[is_set]] = ranks[positions[is_set]]
            unresolved = unresolved[~is_set]
            level_start = level_start + size
        return slots
