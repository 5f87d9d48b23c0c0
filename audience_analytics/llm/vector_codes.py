"""Compressing vectors to short codes by product quantization in whole numbers.

Each vector is cut into parts, and each part is replaced by the number of the nearest entry
in the codebook of its position. Codebooks are improved by Lloyd's method. A part remembers
its entry and the exact distance to it. While that entry stays where it was, only entries
that have moved can have come nearer, so only those are compared; a part whose entry moved
looks at all of them. Late rounds, in which few entries move, so cost little.

Whole numbers make sums independent of the order of rows: every run gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored

# Distances of whole numbers up to this size cannot overflow.
LARGEST = 1 << 28


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are whole-numbered vectors; ``moved`` tells which the last round changed."""

    entries: np.ndarray
    moved: np.ndarray

    def improved(self, counts: np.ndarray, sums: np.ndarray) -> Codebooks:
        """Each entry at the rounded-down mean of its parts; entries without parts stay."""
        means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], self.entries)
        return Codebooks(means, (means != self.entries).any(axis=2))

    @property
    def sha256(self) -> str:
        """Digest of all components in decimal digits, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel())).encode()).hexdigest()


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for each point, and the squared distance to it."""
    apart = points[:, None, :] - entries
    distances = np.einsum("pej,pej->pe", apart, apart)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(points)), nearest]


def reassign(points: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Update, in place, the nearest entry of each point of one part position after entries moved."""
    rescanned = moved[codes]
    codes[rescanned], distances[rescanned] = _nearest(points[rescanned], entries)
    others = np.flatnonzero(~rescanned)
    active = np.flatnonzero(moved)
    if len(others) and len(active):
        place, distance = _nearest(points[others], entries[active])
        entry = active[place]
        nearer = (distance < distances[others]) | ((distance == distances[others]) & (entry < codes[others]))
        codes[others[nearer]], distances[others[nearer]] = entry[nearer], distance[nearer]


def _matrix(column: pa.BinaryArray, kind: type, width: int) -> np.ndarray:
    """Rows of equally many numbers that a binary column holds, as a writable matrix."""
    _, ends, content = column.buffers()
    ends = np.frombuffer(ends, np.int32)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(content, np.uint8)[ends[0] : ends[1]].view(kind).reshape(len(column), width).copy()


def _column(matrix: np.ndarray) -> pa.BinaryArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.itemsize * matrix.shape[1])
    return pa.BinaryArray.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix))])


def _assigned(state: DataFrame, codebooks: Codebooks) -> DataFrame:
    """All vectors with their parts assigned anew, and one row per task with counts and sums by entry."""
    parts, size, width = codebooks.entries.shape
    schema = state.schema
    names = schema.names

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        fields = None
        for batch in batches:
            fields = batch.schema
            if not len(batch):
                continue
            points = _matrix(batch["values"], np.int32, parts * width).astype(np.int64).reshape(-1, parts, width)
            codes, distances = _matrix(batch["codes"], np.uint8, parts), _matrix(batch["distances"], np.int64, parts)
            for part in range(parts):
                reassign(points[:, part], codes[:, part], distances[:, part], codebooks.entries[part], codebooks.moved[part])
                counts[part] += np.bincount(codes[:, part], minlength=size)
                np.add.at(sums[part], codes[:, part], points[:, part])
            changed = {"codes": _column(codes), "distances": _column(distances), "error": pa.array(distances.sum(axis=1))}
            yield pa.record_batch([changed.get(name, batch[name]) for name in names], names)
        if fields is not None:
            totals = pa.array([np.concatenate([counts.ravel(), sums.ravel()])], pa.list_(pa.int64()))
            yield pa.record_batch([totals if name == "totals" else pa.nulls(1, fields.field(name).type) for name in names], names)

    return state.where("totals IS NULL").mapInArrow(assign, schema)


def _quantized(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """Rows with whole-numbered ``values`` and room for codes, distances and totals."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch["vector"]
            numbers = np.floor(scale * vectors.flatten().to_numpy()).reshape(len(batch), -1)
            if numbers.shape[1] % parts or len(set(np.diff(np.asarray(vectors.offsets)))) > 1:
                raise ValueError(f"vectors must all have the same length, a multiple of {parts}")
            if numbers.size and np.abs(numbers).max() > LARGEST:
                raise ValueError(f"scaled components beyond {LARGEST} would overflow distances")
            codes, distances = np.zeros((len(batch), parts), np.uint8), np.zeros((len(batch), parts), np.int64)
            yield pa.record_batch(
                [*batch.columns[:-1], _column(numbers.astype(np.int32)), _column(codes), _column(distances), pa.array(distances[:, 0]), pa.nulls(len(batch), pa.list_(pa.int64()))],
                [*batch.schema.names[:-1], "values", "codes", "distances", "error", "totals"],
            )

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in vectors.schema[:-1])
    return vectors.mapInArrow(quantize, f"{kept}, values binary, codes binary, distances binary, error long, totals array<long>")


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Compress each vector to ``parts`` bytes, and return the codes with their codebooks.

    Components are multiplied by ``scale`` and rounded down. The codebooks start with the
    vectors of smallest ID and improve for ``rounds`` rounds. The rows are ``<id_col>``, the
    columns of ``keep``, ``code`` (binary, one byte for each part; of equally near entries the
    first) and ``error``, the squared distance between the vector and what its code stands for.

    Vectors that are null or hold null or non-finite components are left out. With fewer
    vectors than ``entries``, the codebooks have as many entries as there are vectors; without
    any, the result is empty. Repeated rows are compressed like others, IDs may be null and
    then come last, other columns are ignored. Vectors must have one length, a multiple of
    ``parts``, and scaled components of at most 2**28; others fail the job.

    Each round keeps its assignments in the executors' memory and on their disks until the
    next is there. What a lost executor held is worked out again from the vectors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 1 to 256 entries")
    named = [F.col(id_col).alias("id"), *(F.col(name).alias(f"kept_{k}") for k, name in enumerate(keep))]
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(*named, F.col(vector_col).cast("array<double>").alias("vector")).where(F.size("vector") > 0).where(finite)
    state = _quantized(usable, scale, parts)

    first = state.select("id", "values").orderBy(F.col("id").asc_nulls_last(), "values").limit(entries).collect()
    width = len(first[0]["values"]) // (4 * parts) if first else 0
    start = np.array([np.frombuffer(row["values"], np.int32) for row in first], np.int64).reshape(len(first), parts, width)
    codebooks = Codebooks(start.transpose(1, 0, 2), np.ones((parts, len(first)), bool))
    for _ in range(rounds if first else 0):
        assigned = _assigned(state, codebooks).persist()
        totals = assigned.where("totals IS NOT NULL").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total"))
        flat = np.array([row.total for row in totals.orderBy("pos").collect()], np.int64)
        cells = codebooks.moved.size
        codebooks = codebooks.improved(flat[:cells].reshape(parts, -1), flat[cells:].reshape(codebooks.entries.shape))
        state.unpersist()
        state = assigned
    final = _assigned(state, codebooks).where("totals IS NULL") if first else state
    columns = [F.col("id").alias(id_col), *(F.col(f"kept_{k}").alias(name) for k, name in enumerate(keep))]
    codes = stored(final.select(*columns, F.col("codes").alias("code"), "error"), "vector-codes")
    state.unpersist()
    return codes, codebooks
