"""Token IDs of text pieces in flat arrays, so that a repeated piece costs one lookup."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Pieces and tokens that a worker remembers, at most about 200 MB.
MOST_PIECES = 700_000
MOST_TOKENS = 8_000_000


class PieceTable(dict):
    """Slots of pieces. Pieces not met before are collected and encoded together.

    ``encode`` gets a list of new pieces and returns their token IDs end to end, and how many
    each has. When the table is full it is emptied before the next texts, so its size does
    not change the result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[Sequence[int], Sequence[int]]]) -> None:
        super().__init__()
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.tokens = np.empty(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[slot + 1] closes the tokens of a slot

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.new.append(piece)
        return slot

    def _learn(self) -> None:
        known = len(self) - len(self.new)
        ids, counts = self.encode(self.new)
        used = self.ends[known]
        self.tokens = _room(self.tokens, used + len(ids))
        self.ends = _room(self.ends, len(self) + 1)
        self.tokens[used : used + len(ids)] = ids
        self.ends[known + 1 : len(self) + 1] = used + np.cumsum(counts)
        self.new = []

    def token_lists(self, texts: list[list[str]]) -> pa.ListArray:
        """The token IDs of each text, given as its pieces."""
        if len(self) > MOST_PIECES or self.ends[len(self)] > MOST_TOKENS:
            self.forget()
        pieces = np.cumsum([0, *map(len, texts)])
        slots = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, pieces[-1])
        if self.new:
            self._learn()
        first = self.ends[slots]
        counts = self.ends[slots + 1] - first
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends[pieces], pa.int32()), pa.array(self.tokens[places]))


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, or a longer copy of it where ``size`` does not fit."""
    if size <= len(values):
        return values
    longer = np.zeros(max(size, 2 * len(values)), values.dtype)
    longer[: len(values)] = values
    return longer


def joined_bytes(tokens: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """For each list of token IDs the bytes of its tokens, one after the other."""
    offsets = np.asarray(ids.offsets)
    parts = tokens.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
    if parts.null_count:
        raise ValueError("a token ID is not in the vocabulary")
    _, ends, content = parts.buffers()
    starts = np.frombuffer(ends, np.int32)[offsets - offsets[0]]
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts.tobytes()), content])
