"""A minimal perfect hash: n distinct keys get the numbers 0 to n - 1, in about four bits a key.

Keys are thrown at a row of bits twice as long as their number. A key alone at its bit
keeps it; the others go on to a shorter row. A key's number is how many set bits come
before its own. A key that was not there at building gets some number or -1, so callers
keep the keys in the order of their numbers and compare.
"""

from __future__ import annotations

import numpy as np

from fieldcensus.llm.words import mixed


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct 64-bit integers."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys.astype(np.uint64), 0
        while len(left):
            words = len(left) // 32 + 1
            slots = self._slots(left, len(self.levels), words)
            alone = np.bincount(slots, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, before + np.append(0, ones[:-1])))
            before += int(ones[-1])
            left = left[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mixed(keys + mixed(np.array([level + 1], np.uint64))) % np.uint64(64 * words)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        keys, found, left = keys.astype(np.uint64), np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(bits))
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            ones = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (before[slots >> 6] + ones)[hit]
            left = left[~hit]
        return found
