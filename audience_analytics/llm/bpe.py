"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Merging always joins the neighbouring pair of lowest rank, the leftmost first. The queue
behind it keeps one bucket of text positions per rank and a two-level bitmap of the
non-empty buckets. Finding the lowest rank takes two find-first-set steps whatever the
number of waiting pairs, so very long stretches without a split point cost little more per
byte than short ones. Entries of pairs that a merge has changed stay behind in their
buckets and are skipped when they come up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.piece_table import PieceTable, joined_bytes
from audience_analytics.llm.text import filled, slices

# The split pattern published with the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text of pieces that are merged together, about.
MERGED_BYTES = 1 << 16


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of a base64 token and a decimal rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class RankQueue:
    """Positions filed under ranks, lowest rank first.

    ``words`` has one bit per rank, 256 to a word, set while the rank's bucket holds
    positions. ``summary`` has one bit per non-zero word.
    """

    __slots__ = ("buckets", "summary", "words")

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * (ranks // 256 + 1)
        self.summary = 0

    def push(self, rank: int, positions: list[int]) -> None:
        if rank in self.buckets:
            self.buckets[rank] += positions
        else:
            self.buckets[rank] = positions
            word = rank >> 8
            self.words[word] |= 1 << (rank & 255)
            self.summary |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions in order. Only while ``summary`` is not zero."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        lowest = bits & -bits
        rank = (word << 8) + lowest.bit_length() - 1
        self.words[word] = bits = bits ^ lowest
        if not bits:
            self.summary ^= 1 << word
        return rank, sorted(self.buckets.pop(rank))


class BytePairEncoding:
    """Encodes and decodes texts with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing:
            raise ValueError(f"the ranks lack {len(missing)} of the 256 single bytes")
        self.ranks = ranks
        named = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([named.get(rank) for rank in range(max(named) + 1)], pa.binary())
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.table = PieceTable(self.merge_all)

    def merge(self, pieces: list[bytes]) -> tuple[list[int], np.ndarray]:
        """Token IDs of the pieces end to end, and their numbers, by merging neighbours in order of rank.

        The pieces lie side by side in one linked list, so one queue serves them all, but
        nothing is merged across their ends.
        """
        rank_of, push = self.ranks.get, self.queue.push
        text = b"".join(pieces)
        edge = bytearray(len(text) + 1)
        for end in accumulate(map(len, pieces), initial=0):
            edge[end] = 1
        # Tokens are linked by their starts; following[start] is 0 once a start was merged
        # into its left neighbour.
        following = list(range(1, len(text) + 1))
        preceding = list(range(-1, len(text)))
        letters = np.frombuffer(text, np.uint8).astype(np.int64)
        ranks = self.pairs[letters[:-1] << 8 | letters[1:]]
        ranks[np.frombuffer(edge, np.uint8)[1:-1] == 1] = -1
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        for positions in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1):
            if len(positions):
                push(int(ranks[positions[0]]), positions.tolist())
        while self.queue.summary:
            rank, starts = self.queue.pop()
            for at, start in enumerate(starts):
                middle = following[start]
                if not middle or edge[middle]:
                    continue
                end = following[middle]
                if rank_of(text[start:end]) != rank:
                    continue
                following[start], following[middle], preceding[end] = end, 0, start
                sooner = False
                if not edge[end] and (longer := rank_of(text[start : following[end]])) is not None:
                    push(longer, [start])
                    sooner = longer < rank
                if not edge[start] and (longer := rank_of(text[preceding[start] : end])) is not None:
                    push(longer, [preceding[start]])
                    sooner = sooner or longer < rank
                if sooner:
                    # The new pair comes before the rest of this rank.
                    if at + 1 < len(starts):
                        push(rank, starts[at + 1 :])
                    break
        starts = [start for start, end in enumerate(following) if end]
        ids = [self.ranks[text[start : following[start]]] for start in starts]
        ends = np.searchsorted(starts, np.cumsum([0, *map(len, pieces)]))
        return ids, np.diff(ends)

    def merge_all(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        """Token IDs of pieces end to end, and their numbers, a queue's worth of text at a time."""
        encoded = [piece.encode() for piece in pieces]
        runs = np.cumsum([0, *map(len, encoded)]) // MERGED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(runs[:-1])) + 1), len(encoded)]
        merged = [self.merge(encoded[start:end]) for start, end in zip(cuts, cuts[1:])]
        return list(chain.from_iterable(ids for ids, _ in merged)), np.concatenate([counts for _, counts in merged])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token IDs of each text; every match of the split pattern is encoded separately."""
        return self.table.token_lists([self.split(text) for text in texts])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that the tokens of each list stand for."""
        return joined_bytes(self.tokens, ids)


@lru_cache(maxsize=1)
def encoding(ranks: bytes, pattern: str) -> BytePairEncoding:
    """The worker's encoder. It outlives a task, so later tasks find its encoded pieces."""
    return BytePairEncoding(parse_ranks(ranks), pattern)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Encode the whole text of every row.

    Returns ``<id_col>`` and ``token_ids`` (array of int), and with ``decode`` also ``decoded``,
    the bytes that the IDs decode to. Null and empty texts give an empty array; every input
    row, repeated ones included, gives one output row; other columns are ignored; an empty
    table gives an empty result. The driver reads the ranks file (about a megabyte, whatever
    the data) and broadcasts it. Rows are encoded in place, without a shuffle.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    names = ["id", "token_ids", "decoded"] if decode else ["id", "token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value, pattern)
        for batch in batches:
            for rows in slices(batch, 2 << 20):
                ids = bpe.encode(rows.column(1).to_pylist())
                yield pa.record_batch([rows.column(0), ids, *([bpe.decode(ids)] if decode else [])], names)

    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids array<int>" + (", decoded binary" if decode else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode ``token_ids`` back to bytes.

    Returns ``<id_col>``, ``token_ids`` (empty where null) and ``decoded`` (binary). Empty arrays
    decode to no bytes, an empty table gives an empty result. An ID outside the vocabulary
    fails the job.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            for rows in slices(batch, 2 << 20):
                yield pa.record_batch([rows.column(0), rows.column(1), bpe.decode(rows.column(1))], ["id", "token_ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, token_ids array<int>, decoded binary").withColumnRenamed("id", id_col)
