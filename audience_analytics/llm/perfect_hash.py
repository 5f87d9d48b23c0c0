"""Minimal perfect hashing of 64-bit keys: n keys get the numbers 0 to n - 1, each one once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits of a level for each key that is placed in it.
ROOM = 2


def spread(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well mixed 64-bit numbers of the keys, other ones for each seed."""
    values = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class PerfectHash:
    """Levels of bits, one behind the other.

    A key owns the first bit on which no other key falls that has come as far. The number of
    the key is the number of owned bits before its own.
    """

    words: np.ndarray  # all levels, 64 bits to a word
    starts: np.ndarray  # first word of each level, and the end of the last
    before: np.ndarray  # owned bits before each word
    keys: np.ndarray  # the key of each number, to tell others apart

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """A hash function of the distinct keys among ``keys``."""
        left = keys = np.unique(keys)
        levels, starts = [np.empty(0, np.uint64)], [0]
        while len(left):
            size = ROOM * len(left) // 64 + 1
            place = (spread(left, len(starts)) % np.uint64(64 * size)).astype(np.int64)
            alone = np.bincount(place, minlength=64 * size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            starts.append(starts[-1] + size)
            left = left[~alone[place]]
        words = np.concatenate(levels)
        owned = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        function = cls(words, np.array(starts), owned, keys)
        ordered = np.empty_like(keys)
        ordered[function._numbers(keys)] = keys
        return cls(words, function.starts, owned, ordered)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:]), 1):
            place = spread(keys[waiting], level) % np.uint64(64 * (end - start))
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
            content = self.words[word]
            owned = (content & bit) != 0
            rank = self.before[word] + np.bitwise_count(content & (bit - np.uint64(1)))
            numbers[waiting[owned]] = rank[owned]
            waiting = waiting[~owned]
            if not len(waiting):
                break
        return numbers

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that the function was not made for."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        numbers = self._numbers(keys)
        return np.where(self.keys[numbers] == keys, numbers, -1)
