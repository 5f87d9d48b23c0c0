"""Alignment of two tokenizations of the same texts, weighted by corpus-wide counts.

Two tokens are linked where their bytes overlap. How often a pair of token IDs is linked in
the whole corpus tells likely counterparts from chance overlaps; tokenizers whose models are
to learn from each other are mapped that way.

The first pass encodes the documents, stores their tokens and the links that each task
counted. The distinct pairs of IDs get a minimal perfect hash function, so a count vector
needs no keys: tasks add up their links in dense vectors, which are summed as a tree. A
second pass over the stored tokens aligns the documents again and looks up the counts.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.bpe import SPLIT_PATTERN, BytePairEncoding
from audience_analytics.llm.perfect_hash import PerfectHash
from audience_analytics.llm.piece_table import PieceTable, joined_bytes
from audience_analytics.llm.sentence_pieces import SPACE, PieceEncoding
from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import filled, slices

# Pairs in one hash function: about 50 MB to broadcast. Where a corpus has more, they are
# split among several functions, each with its own count vector and lookup.
MOST_PAIRS = 2_000_000

# Counts in one row of a summed vector, and the rows that one task adds up.
SEGMENT = 16_384
FAN_IN = 64

# Text that is aligned at a time. Each byte takes some hundred bytes of memory meanwhile.
SLICE_BYTES = 1 << 19

# The tiktoken library fails on much longer runs of white space.
LONG_BLANKS = re.compile(r"\s{20000}").search


def byte_level_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and IDs of a byte-level BPE vocabulary, as the tokenizers library saves it."""
    saved = json.loads(content)
    model, split = saved["model"], saved["pre_tokenizer"] or {}
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
        raise ValueError("the file holds no byte-level BPE vocabulary with the usual split pattern")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    special = {token["content"] for token in saved["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in model["vocab"].items() if token not in special}
    merges = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merges != sorted(merges):
        raise ValueError("the vocabulary merges pairs in another order than that of its IDs")
    return ranks


@dataclass(frozen=True)
class Links:
    """Links of a batch of documents in text order; ``offsets`` cuts them by document."""

    left: np.ndarray
    right: np.ndarray
    ends: np.ndarray  # last byte of each link's overlap, counted through the batch
    closes: np.ndarray  # whether both tokens end there, and so a group
    offsets: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return self.left.astype(np.int64) << 32 | self.right

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values``, one for each link, by document."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets])


class TokenPair:
    """A byte-level BPE vocabulary (left) beside a SentencePiece one (right)."""

    def __init__(self, left: bytes, right: bytes) -> None:
        self.ranks = byte_level_ranks(left)
        self.left = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        named = {k: token for token, k in self.ranks.items()}
        self.left_tokens = pa.array([named.get(k, b"") for k in range(max(named) + 1)], pa.binary())
        self.right = PieceEncoding(right)
        library = self.right.library
        pieces = [library.id_to_piece(k) for k in range(library.get_piece_size())]
        content = [bytes([int(p[3:5], 16)]) if library.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)]
        self.right_tokens = pa.array(content, pa.binary())
        self.table = PieceTable(self._encode_right)
        self.kind = np.dtype(np.uint16 if max(len(self.left_tokens), len(self.right_tokens)) <= 1 << 16 else np.int32)
        self.sizes = [np.diff(np.frombuffer(tokens.buffers()[1], np.int32)) for tokens in (self.left_tokens, self.right_tokens)]

    @cached_property
    def blank_safe(self) -> BytePairEncoding:
        return BytePairEncoding(self.ranks)

    def _encode_right(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        found = self.right.unprefixed.encode(pieces, num_threads=1)
        return [token for ids in found for token in ids], [len(ids) for ids in found]

    def _encode_left(self, text: str) -> np.ndarray:
        if len(text) > 20_000 and LONG_BLANKS(text):
            return self.blank_safe.encode([text]).values.to_numpy()
        return self.left.encode_to_numpy(text)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Tokens of each text after a space, from both vocabularies; none where their bytes differ."""
        spaced = [" " + text if text else "" for text in texts]
        found = [self._encode_left(text) for text in spaced]
        ends = np.cumsum([0, *map(len, found)])
        left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
        right = self.table.token_lists([self.right.split(text) for text in texts])
        whole = pa.array([text.encode() for text in spaced], pa.binary())
        same = pc.and_(pc.equal(joined_bytes(self.left_tokens, left), whole), pc.equal(joined_bytes(self.right_tokens, right), whole))
        return _kept(left, same.to_numpy(zero_copy_only=False)), _kept(right, same.to_numpy(zero_copy_only=False))

    def align(self, left: pa.ListArray, right: pa.ListArray) -> Links:
        """Link the tokens of each document. Both lists of a document have the same bytes."""
        (a, cuts), (b, _) = _flat(left), _flat(right)
        left_ends, right_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        size = int(left_ends[-1]) if len(a) else 0
        marks = np.zeros(size + 1, np.uint8)
        marks[left_ends] = 1
        marks[right_ends] += 2
        # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
        ends = np.flatnonzero(marks)
        kinds = marks[ends]
        of_left, of_right = np.cumsum(kinds & 1) - (kinds & 1), np.cumsum(kinds >> 1) - (kinds >> 1)
        document_ends = np.concatenate([[0], left_ends])[cuts]
        return Links(a[of_left], b[of_right], ends, kinds == 3, np.searchsorted(ends, document_ends, "right"))

    def group_texts(self, left: pa.ListArray, right: pa.ListArray, links: Links) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each document: the IDs of both sides, group by group."""
        (a, left_cuts), (b, right_cuts) = _flat(left), _flat(right)
        closed = links.ends[links.closes]
        left_group = np.searchsorted(closed, np.cumsum(self.sizes[0][a]))
        right_group = np.searchsorted(closed, np.cumsum(self.sizes[1][b]))
        # A group's left tokens stand behind the right ones of earlier groups.
        behind = np.cumsum(np.bincount(right_group, minlength=len(closed) + 1))
        ahead = np.cumsum(np.bincount(left_group, minlength=len(closed) + 1))
        written = np.empty(len(a) + len(b), np.int64)
        last_left, last_right = np.diff(left_group, append=-1) != 0, np.diff(right_group, append=-1) != 0
        separator = np.where(last_right, 2, 0)
        separator[right_cuts[1:][np.diff(right_cuts) > 0] - 1] = 3
        written[np.arange(len(a)) + np.concatenate([[0], behind])[left_group]] = 4 * a.astype(np.int64) + last_left
        written[np.arange(len(b)) + ahead[right_group]] = 4 * b.astype(np.int64) + separator
        return joined_bytes(self.names, pa.ListArray.from_arrays(pa.array(left_cuts + right_cuts, pa.int32()), pa.array(written))).cast(pa.string())

    @cached_property
    def names(self) -> pa.Array:
        """Each token ID in decimal digits, with each character that may follow it."""
        most = max(map(len, self.sizes))
        return pa.array([f"{k}{after}".encode() for k in range(most) for after in (",", "|", ";", "")], pa.binary())


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists, and where each list starts and the last one ends."""
    offsets = np.asarray(lists.offsets)
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _kept(lists: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The lists, those not to keep emptied."""
    values, offsets = _flat(lists)
    counts = np.diff(offsets)
    ends = np.cumsum([0, *np.where(keep, counts, 0)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[np.repeat(keep, counts)]))


def _packed(lists: pa.ListArray, kind: np.dtype) -> pa.BinaryArray:
    """Each list as the bytes of its values."""
    values, offsets = _flat(lists)
    ends = (kind.itemsize * offsets).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(values.astype(kind))])


def _unpacked(content: pa.BinaryArray, kind: np.dtype) -> pa.ListArray:
    _, ends, values = content.buffers()
    ends = np.frombuffer(ends, np.int32)[content.offset : content.offset + len(content) + 1]
    flat = np.frombuffer(values or b"", np.uint8)[ends[0] : ends[-1]].view(kind)
    return pa.ListArray.from_arrays(pa.array((ends - ends[0]) // kind.itemsize, pa.int32()), pa.array(flat.astype(np.int32)))


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, and the sum of each one's counts."""
    distinct, place = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


@lru_cache(maxsize=1)
def token_pair(left: bytes, right: bytes) -> TokenPair:
    """The worker's vocabularies. They outlive a task, so later tasks find encoded pieces."""
    return TokenPair(left, right)


def _tree_sum(vectors: DataFrame, branches: int) -> DataFrame:
    """Sum count vectors, cut into segments, in groups of ``FAN_IN`` until one of each is left."""

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(counts.as_py(), np.int64) for counts in group["counts"]], axis=0)
        return pa.table({"segment": group["segment"][:1], "branch": group["branch"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    while branches > 1:
        branches = ceil(branches / FAN_IN)
        joined = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN))
        vectors = joined.groupBy("segment", "branch").applyInArrow(add, "segment long, branch long, counts binary")
    return vectors


def _count_vector(tallies: DataFrame, function: Broadcast) -> np.ndarray:
    """How often the corpus links each pair of a hash function, by the pair's number."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(function.value.keys), np.int64)
        for batch in batches:
            for pairs, found in zip(batch.column(0), batch.column(1)):
                numbers = function.value.numbers(pairs.values.to_numpy())
                counts[numbers[numbers >= 0]] += found.values.to_numpy()[numbers >= 0]
        parts = [counts[start : start + SEGMENT] for start in range(0, len(counts), SEGMENT)]
        rows = {
            "segment": pa.array(range(len(parts)), pa.int64()),
            "branch": pa.array([TaskContext.get().partitionId()] * len(parts), pa.int64()),
            "counts": pa.array([part.tobytes() for part in parts], pa.binary()),
        }
        yield pa.record_batch(rows)

    vectors = tallies.select("pairs", "counts").mapInArrow(fill, "segment long, branch long, counts binary")
    # One row for each segment, so their size is that of the hash function.
    summed = sorted(_tree_sum(vectors, tallies.rdd.getNumPartitions()).select("segment", "counts").collect())
    return np.concatenate([np.frombuffer(row.counts, np.int64) for row in summed]) if summed else np.empty(0, np.int64)


def _hash_functions(pairs: DataFrame) -> Iterator[PerfectHash]:
    """Hash functions that together cover all pairs. Pairs with the same right ID share one."""
    parts = max(1, ceil(pairs.count() / MOST_PAIRS))

    def build(group: pa.Table) -> pa.Table:
        return pa.table({"function": pa.array([pickle.dumps(PerfectHash.of(group["pair"].to_numpy()))], pa.binary())})

    part = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(parts))
    built = pairs.groupBy(part.alias("part")).applyInArrow(build, "function binary")
    for row in built.toLocalIterator():
        yield pickle.loads(row.function)


def align_tokens(
    docs: DataFrame, left_path: str, right_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of two vocabularies in every text, and rate the links by the corpus.

    ``left_path`` is a byte-level BPE vocabulary saved by the tokenizers library, ``right_path`` a
    merge-type SentencePiece model. Both see the text after one space, and control tokens are
    not recognised in texts. Returns one row for each input row: ``<id_col>``, ``left_tokens`` and
    ``right_tokens``, their numbers; ``token_groups``, the number of shortest groups in which
    both sides have the same bytes; ``groups``, the token IDs as ``a1,a2|b1;a3|b2,b3``; ``links``,
    the pairs of tokens that overlap; ``best_links``, those whose pair of IDs is linked at least
    as often in the corpus as any other with the same right ID; and ``link_weight``, the sum of
    the corpus counts of all links.

    Texts that are null or empty, or that a vocabulary does not give back byte by byte, have
    no tokens: zeros and an empty ``groups``. Repeated rows count as often as they occur; IDs may
    be null or repeated; other columns are ignored; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(left_path).read_bytes(), Path(right_path).read_bytes()))
    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(*files.value)
        names = ["id", "left", "right", "pairs", "counts"]
        longs, id_type = pa.list_(pa.int64()), None
        pairs = counts = np.empty(0, np.int64)
        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in slices(batch, SLICE_BYTES):
                left, right = tokens.encode(part.column(1).to_pylist())
                found = tokens.align(left, right).pairs
                pairs, counts = _added(np.concatenate([pairs, found]), np.concatenate([counts, np.ones(len(found), np.int64)]))
                empty = pa.nulls(len(part), longs)
                yield pa.record_batch([part.column(0), _packed(left, tokens.kind), _packed(right, tokens.kind), empty, empty], names)
        if len(pairs):
            none = pa.nulls(1, pa.binary())
            yield pa.record_batch([pa.nulls(1, id_type), none, none, pa.array([pairs], longs), pa.array([counts], longs)], names)

    schema = f"id {kind}, left binary, right binary, pairs array<long>, counts array<long>"
    encoded = stored(rows.mapInArrow(encode, schema), "token-pairs")
    tallies = encoded.where("pairs IS NOT NULL")

    counted = []
    for function in _hash_functions(tallies.select(F.explode("pairs").alias("pair")).distinct()):
        counts = _count_vector(tallies, context.broadcast(function))
        right = function.keys & 0xFFFFFFFF
        most = np.zeros(right.max() + 1, np.int64)
        np.maximum.at(most, right, counts)
        counted.append(context.broadcast((function, counts, counts == most[right])))

    # One pass for everything: each further one would hold its own vocabularies in memory.
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(*files.value)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                left, right = (_unpacked(part.column(k), tokens.kind) for k in (1, 2))
                links = tokens.align(left, right)
                numbers = [np.diff(np.asarray(left.offsets)), np.diff(np.asarray(right.offsets)), links.per_document(links.closes), np.diff(links.offsets)]
                measures = [pa.array(values, pa.int64()) for values in [*numbers, *_weigh(links, counted)]]
                yield pa.record_batch(
                    [part.column(0), *measures, tokens.group_texts(left, right, links)],
                    ["id", "left_tokens", "right_tokens", "token_groups", "links", "best_links", "link_weight", "groups"],
                )

    result = f"id {kind}, left_tokens long, right_tokens long, token_groups long, links long, best_links long, link_weight long, groups string"
    return encoded.where("left IS NOT NULL").select("id", "left", "right").mapInArrow(describe, result).withColumnRenamed("id", id_col)


def _weigh(links: Links, counted: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """By document, the number of best links and the corpus counts of all links."""
    best = weight = np.zeros(len(links.offsets) - 1, np.int64)
    for shared in counted:
        function, counts, is_best = shared.value
        numbers = function.numbers(links.pairs)
        known = numbers >= 0
        best = best + links.per_document(is_best[numbers] & known)
        weight = weight + links.per_document(np.where(known, counts[numbers], 0))
    return best, weight
