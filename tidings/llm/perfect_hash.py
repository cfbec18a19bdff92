"""A minimal perfect hash over 128-bit keys, built and probed in whole numpy arrays.

Every level hashes the keys left over into a bit array and keeps those that land alone;
the rest go on to the next level. A key's index is the number of set bits before its own,
so ``n`` keys fill the indexes 0 to ``n - 1`` in about three bits each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2
ONE = np.uint64(1)


def _positions(high: np.ndarray, low: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Slot of each key in a level of ``n_bits``: a mix of both halves that differs by level."""
    with np.errstate(over="ignore"):
        x = high + low * np.uint64(2 * level + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x % np.uint64(n_bits)


@dataclass
class PerfectHash:
    """``level_bits``: size of each level; ``words``: all levels' bits; ``ranks``: set bits before each word."""

    level_bits: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Index distinct keys given as two uint64 halves."""
        level_bits, levels = [], []
        while len(high):
            n_bits = 64 * (len(high) * BITS_PER_KEY // 64 + 1)
            at = _positions(high, low, len(levels), n_bits)
            alone = np.bincount(at.astype(np.int64), minlength=n_bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            level_bits.append(n_bits)
            left = ~alone[at]
            high, low = high[left], low[left]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        ones = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(level_bits, np.int64), words, np.cumsum(ones) - ones)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of each key; a key that was never indexed gets any index, or -1."""
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        start = 0
        for level, n_bits in enumerate(self.level_bits.tolist()):
            at = _positions(high[left], low[left], level, n_bits)
            word = start + (at >> np.uint64(6)).astype(np.int64)
            bit = at & np.uint64(63)
            bits = self.words[word]
            hit = (bits >> bit) & ONE == ONE
            before = np.bitwise_count(bits & ((ONE << bit) - ONE)).astype(np.int64)
            found[left[hit]] = (self.ranks[word] + before)[hit]
            left = left[~hit]
            start += n_bits // 64
        return found
