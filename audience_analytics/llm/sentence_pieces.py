"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds every pair of neighbouring symbols that
together are a vocabulary piece, ordered by the piece's score and then from left to right.
The best pair is merged and the pairs it forms with its new neighbours join the agenda;
entries whose symbols have changed are skipped when they come up. Characters outside the
vocabulary become byte tokens.

Texts are cut where no vocabulary piece can reach across: before spaces that follow other
characters, and between words and punctuation. Each distinct piece of text is merged once.
Every new piece is checked against the sentencepiece library, one call for all new pieces of
an Arrow batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from audience_analytics.llm.piece_table import PieceTable
from audience_analytics.llm.text import filled, slices

# The library writes a space as this character.
SPACE = "▁"

# Places in a piece of text that an agenda entry can name.
PLACES = 1 << 40


class PieceEncoding:
    """Encodes and decodes texts with a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = spec.SentencePiece
        pieces = {entry.piece: k for k, entry in enumerate(spec.pieces) if entry.type == kinds.NORMAL}
        normalizer, trainer = spec.normalizer_spec, spec.trainer_spec
        special = any(entry.type in (kinds.USER_DEFINED, kinds.UNUSED) for entry in spec.pieces)
        plain = normalizer.add_dummy_prefix and normalizer.escape_whitespaces and not normalizer.remove_extra_whitespaces
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError("the model is not a merge-type vocabulary with byte tokens and leading spaces")
        if special or not plain or normalizer.precompiled_charsmap:
            raise ValueError("the model changes texts before encoding them, or has pieces of its users")
        self.library = SentencePieceProcessor(model_proto=model)
        # The library puts a space before each text. Pieces from within a text need none.
        normalizer.add_dummy_prefix = False
        self.unprefixed = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.pieces = pieces
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        scores = sorted({entry.score for entry in spec.pieces}, reverse=True)
        order = {score: place * PLACES for place, score in enumerate(scores)}
        self.order = {piece: order[spec.pieces[k].score] for piece, k in pieces.items() if len(piece) > 1}
        # Some vocabularies join words; their texts stay whole.
        joins_words = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile("(?s).+" if joins_words else f"{SPACE}+[^{SPACE}]*").findall
        # Texts with a character that a piece joins to both kinds are cut at spaces only.
        edge = re.compile(rf"[^\W_](?=[^\w{SPACE}]|_)|(?:[^\w{SPACE}]|_)(?=[^\W_])")
        joining = {character for piece in pieces for character in edge.findall(piece)}
        self.joining = re.compile(f"[{SPACE if joins_words else ''}{re.escape(''.join(joining))}]").search if joining or joins_words else None
        self.parts = re.compile(rf"{SPACE}*(?:[^\W_]+|(?:[^\w{SPACE}]|_)+)|{SPACE}+").findall
        self.table = PieceTable(self.checked)

    def merge(self, text: str) -> list[int]:
        """Token IDs of a text whose spaces are written as in the vocabulary."""
        order_of = self.order.get
        symbols = list(text)
        agenda = [
            order + left
            for left, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if (order := order_of(pair)) is not None
        ]
        heapify(agenda)
        following = list(range(1, len(text) + 1))
        preceding = list(range(-1, len(text)))
        end = len(text)
        while agenda:
            entry = heappop(agenda)
            left = entry % PLACES
            right = following[left]
            if right == end or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if order_of(merged) != entry - left:
                continue
            symbols[left], symbols[right] = merged, ""
            after = following[left] = following[right]
            preceding[after] = left
            if after != end and (order := order_of(merged + symbols[after])) is not None:
                heappush(agenda, order + left)
            before = preceding[left]
            if before >= 0 and (order := order_of(symbols[before] + merged)) is not None:
                heappush(agenda, order + before)
        ids = []
        for symbol in filter(None, symbols):
            piece = self.pieces.get(symbol)
            if piece is None:
                ids += [self.bytes[byte] for byte in symbol.encode()]
            else:
                ids.append(piece)
        return ids

    def checked(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """Token IDs of new pieces of text, equal to the library's."""
        found = [self.merge(piece) for piece in pieces]
        expected = self.unprefixed.encode(pieces, num_threads=1)
        for piece, own, ids in zip(pieces, found, expected, strict=True):
            if own != ids:
                raise ValueError(f"the sentencepiece library encodes {piece[:100]!r} as {ids[:100]}, not {own[:100]}")
        return [token for ids in found for token in ids], [len(ids) for ids in found]

    def split(self, text: str) -> list[str]:
        """Cut a text into pieces that no token reaches across; an empty text has none."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        return self.words(text) if self.joining and self.joining(text) else self.parts(text)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token IDs of each text."""
        return self.table.token_lists([self.split(text) for text in texts])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The library's text for each list of token IDs."""
        flat, offsets = ids.values.to_numpy(), np.asarray(ids.offsets)
        lists = [flat[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        return self.library.decode(lists, num_threads=1) if lists else []


@lru_cache(maxsize=1)
def encoding(model: bytes) -> PieceEncoding:
    """The worker's encoder. It outlives a task, so later tasks find its encoded pieces."""
    return PieceEncoding(model)


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Encode the whole text of every row, without begin or end tokens.

    Returns ``<id_col>`` and ``token_ids`` (array of int), and with ``decode`` also ``decoded``,
    the text that the IDs decode to. Null and empty texts give an empty array; every input
    row, repeated ones included, gives one output row; other columns are ignored; an empty
    table gives an empty result. The driver reads the model file (about half a megabyte,
    whatever the data) and broadcasts it. Rows are encoded in place, without a shuffle.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    names = ["id", "token_ids", "decoded"] if decode else ["id", "token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoding(model.value)
        for batch in batches:
            for rows in slices(batch, 2 << 20):
                ids = pieces.encode(rows.column(1).to_pylist())
                decoded = [pa.array(pieces.decode(ids), pa.string())] if decode else []
                yield pa.record_batch([rows.column(0), ids, *decoded], names)

    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids array<int>" + (", decoded string" if decode else "")
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode ``token_ids`` back to text.

    Returns ``<id_col>``, ``token_ids`` (empty where null) and ``decoded``. Empty arrays decode to an empty
    text, byte tokens that are no valid UTF-8 to U+FFFD. An ID outside the vocabulary fails
    the job. An empty table gives an empty result.
    """
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoding(model.value)
        for batch in batches:
            for rows in slices(batch, 2 << 20):
                texts = pa.array(pieces.decode(rows.column(1)), pa.string())
                yield pa.record_batch([rows.column(0), rows.column(1), texts], ["id", "token_ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
