"""Minimal perfect hashing: ``n`` known 64-bit keys get the slots ``0 .. n-1``, without a table of keys.

Each level hashes the keys left over into a row of bits. A key alone on its bit settles there,
the others go on to the next level. A settled key's slot is the number of settled bits before
its own, so the structure takes about four bits a key.
"""

from __future__ import annotations

import numpy as np

from gridspark.llm.text import mix

# Bits for each key of a level. With two, six keys in ten settle on the first level.
_ROOM = 2


class PerfectHash:
    """Slots for the distinct ``keys`` given. Other keys get any slot, or -1: compare the key kept there."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, settled = keys.astype(np.uint64), 0
        while len(left):
            words = len(left) * _ROOM // 64 + 1
            bit = self._bits(left, len(self.levels), words)
            alone = np.bincount(bit, minlength=words * 64) == 1
            row = np.packbits(alone, bitorder="little").view(np.uint64)
            before = np.zeros(words, np.int64)
            np.cumsum(np.bitwise_count(row[:-1]), out=before[1:])
            self.levels.append((row, before + settled))
            settled += int(alone.sum())
            left = left[~alone[bit]]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(words * 64)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (row, before) in enumerate(self.levels):
            if not len(left):
                break
            bit = self._bits(keys[left], level, len(row))
            word, place = row[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> place) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            found[left[here]] = (before[bit >> 6] + below)[here]
            left = left[~here]
        return found
