"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index rotates unit vectors by a fast pseudo-random rotation (three rounds of
random signs and a Hadamard transform) and files each under the signed axis nearest to it.
A query looks into the buckets of its nearest axes in every table, the nearest first, and
all vectors found there are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored

TABLES = 10
PROBES = 12
# Most vectors and most queries of a bucket that one task compares at a time.
BLOCK_ROWS = 4096


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows, padded with zeros to a power of two."""
    count, dimensions = vectors.shape
    width = 1 << max(0, dimensions - 1).bit_length()
    rotated = np.zeros((count, width))
    rotated[:, :dimensions] = vectors
    signs = np.random.default_rng(table)
    for _ in range(3):
        rotated = rotated * signs.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = rotated.reshape(count, -1, 2, half)
            rotated = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
            half *= 2
    return rotated


def nearest_axes(vectors: np.ndarray, table: int, most: int) -> np.ndarray:
    """The ``most`` signed axes nearest to each rotated vector, nearest first."""
    rotated = rotate(vectors, table)
    return np.argsort(-np.hstack([rotated, -rotated]), axis=1, kind="stable")[:, :most]


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed in the order of the components.

    Equal vectors get equal scores wherever they are compared, which a matrix product does
    not promise.
    """
    scores = np.zeros((len(queries), len(vectors)))
    for component in range(queries.shape[1]):
        scores += queries[:, component, None] * vectors[None, :, component]
    return scores


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each query's highest scores, ties to smaller IDs, without the query itself."""
    for row in range(len(scores)):
        line = np.where(ids == own[row], -np.inf, scores[row])
        if len(line) > most:
            lowest = np.partition(line, len(line) - most)[len(line) - most]
            near = np.flatnonzero(line >= lowest)
        else:
            near = np.arange(len(line))
        near = near[np.lexsort((ids[near], -line[near]))][:most]
        yield row, near[line[near] > -np.inf]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row for each table and bucket in which a vector is filed or looked for."""
    names = ["id", "vector", "table", "bucket"]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column(1))
            units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for table in range(tables):
                axes = nearest_axes(units, table, probes)
                for probe in range(axes.shape[1]):
                    numbers = [pa.array(np.full(len(units), table, np.int32)), pa.array(axes[:, probe].astype(np.int32))]
                    yield pa.record_batch([batch.column(0), batch.column(1), *numbers], names)

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(file, f"id long, vector {kind}, table int, bucket int")


def _compared(filed: DataFrame, looking: DataFrame, neighbours: int) -> DataFrame:
    """Best candidates of each query in each bucket it looks into.

    A bucket with many vectors or queries is cut into blocks, and every block of vectors
    meets every block of queries in a task of its own.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # One row per table and signed axis.
    sizes = F.broadcast(blocks(filed, "vector_blocks").join(blocks(looking, "query_blocks"), ["table", "bucket"]))

    def dealt(rows: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(sizes, ["table", "bucket"]).select(
            "table", "bucket", "id", "vector", F.lit(is_query).alias("is_query"), mine, theirs
        )

    together = dealt(filed, "vector_blocks", "query_blocks", False).unionByName(
        dealt(looking, "query_blocks", "vector_blocks", True)
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        is_query = group["is_query"].to_numpy().astype(bool)
        ids, vectors = group["id"].to_numpy(), _matrix(group["vector"].combine_chunks())
        query_ids, queries = ids[is_query], vectors[is_query]
        ids, vectors = ids[~is_query], vectors[~is_query]
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        for start in range(0, len(queries), 256):
            own = query_ids[start : start + 256]
            scores = inner_products(queries[start : start + 256], vectors)
            for row, near in best(scores, ids, own, neighbours):
                for column, values in zip(found, (np.full(len(near), own[row]), ids[near], scores[row, near]), strict=True):
                    column.append(values)
        return pa.table({name: np.concatenate(column) for name, column in zip(("query_id", "vec_id", "score"), found, strict=True)})

    return together.groupBy("table", "bucket", "vector_blocks", "query_blocks").applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """For each row for which ``is_query`` holds, the other rows of largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product of the
    original vectors in double precision), ties to the smaller ID. Hashing goes by direction,
    so the index suits vectors of about equal length. A query that finds fewer than
    ``neighbours`` vectors in its buckets is compared with all vectors.

    Rows take no part if the ID or vector is null, if a component is null or not finite, if
    all are zero, or if the vector has another length than most. IDs are taken to be unique;
    of repeated IDs each counts once with its best score. An empty table gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == (lengths["length"] if lengths else 0))
    queries = usable.where("is_query")
    filed = stored(_filed(usable, tables, 1), "hashed-vectors")
    found = stored(_compared(filed, _filed(queries, tables, probes), neighbours), "neighbour-candidates")
    # Every vector is in one bucket of the first table, so all its buckets hold all vectors.
    counts = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("found"))
    enough = counts.where(F.col("found") >= neighbours).select(F.col("query_id").alias("id"))
    short = queries.select("id", "vector").join(enough, "id", "left_anti")
    axes = 2 << max(0, (lengths["length"] if lengths else 1) - 1).bit_length()
    every_bucket = F.explode(F.sequence(F.lit(0), F.lit(axes - 1))).alias("bucket")
    everywhere = short.select("id", "vector", F.lit(0).alias("table"), every_bucket)
    rest = _compared(filed.where("table = 0"), everywhere, neighbours)
    each = found.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
