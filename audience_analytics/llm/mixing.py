"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. The ratio of target to available words says how
often each of its documents is taken: the whole part for all of them, the fraction as a
probability of one more time. The cube method turns these probabilities into decisions
without losing the totals: it moves the probabilities of a few documents at a time along a
direction that changes neither the expected number of words nor that of documents, until
one of them is decided. The last dozen documents of a source are decided together, by the
choice that comes nearest to the expected totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import word_count

# Documents decided together by one task.
BLOCK_ROWS = 50_000
# Documents left for the landing, besides the two that the flight leaves undecided.
LANDING_ROWS = 12
_DECIDED = 1e-9


def flight(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Move the chances of taking documents until nearly all are 0 or 1.

    The sum of the chances and the sum of chances times sizes stay what they were. Three
    undecided documents always leave one free direction, so at most two stay undecided,
    besides the last ``LANDING_ROWS``, which are not touched.
    """
    size, chance = sizes.astype(float).tolist(), chances.astype(float).tolist()
    active: list[int] = []
    for new in range(len(size) - LANDING_ROWS):
        if not _DECIDED < chance[new] < 1 - _DECIDED:
            chance[new] = float(round(chance[new]))
            continue
        active.append(new)
        if len(active) < 3:
            continue
        a, b, c = (size[i] for i in active)
        # The direction orthogonal to (1, 1, 1) and to the sizes.
        move = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
        steps = []
        for i, m in zip(active, move, strict=True):
            if m:
                steps.append((1 - chance[i]) / m if m > 0 else -chance[i] / m)
        step = min(steps)
        for i, m in zip(active, move, strict=True):
            chance[i] = min(1.0, max(0.0, chance[i] + step * m))
        undecided = [i for i in active if _DECIDED < chance[i] < 1 - _DECIDED]
        for i in active:
            if i not in undecided:
                chance[i] = float(round(chance[i]))
        active = undecided
    return np.array(chance)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the documents that the flight left, changing the expected totals least.

    Tries every choice among them. A document more or less weighs as much as a word.
    """
    decided = np.round(chances)
    left = np.flatnonzero((chances > _DECIDED) & (chances < 1 - _DECIDED))
    choices = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    words = np.abs(choices @ sizes[left] - sizes[left] @ chances[left])
    documents = np.abs(choices.sum(axis=1) - chances[left].sum())
    decided[left] = choices[np.argmin(words + documents)]
    return decided


def target_sizes(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Share the total size of (source, source_size) rows by weight.

    Weights repeat over the sources in code point order, null last. A target stops at
    ``most_repeats`` times its source's size and the excess goes to the others by weight. In
    order of that limit per weight, the sources up to some point stop there and the rest
    share what is left, so one running sum finds the result. There is one row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        sources.withColumn("position", position)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("per_weight", F.col("left") / F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("stops", F.col("limit") <= F.col("per_weight") * F.col("weight"))
        .withColumn("rank", F.row_number().over(in_order))
    )
    # The first source that does not stop sets the share per weight of all that follow it.
    first = F.min(F.when(~F.col("stops"), F.struct("rank", "per_weight"))).over(everything)
    target = F.when(F.col("stops"), F.col("limit")).otherwise(first["per_weight"] * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decide how often each document is taken so that sources reach their target sizes.

    Returns ``<id_col>``, ``size`` (words, unless another measure is given), ``source_size``,
    ``target`` (both of the document's source), ``times`` and the columns named in ``keep``. Null texts have size 0; null
    sources form one source, the last; a source without words has target 0 and is taken 0
    times. Repeated rows and IDs are decided one by one. An empty table gives an empty result.

    Only IDs, sources and sizes are shuffled. Documents of a source are dealt by the hash of
    their ID into blocks of about ``BLOCK_ROWS``; each block decides all but a dozen
    of its documents, and what the blocks leave over goes through the same step again, so a source
    with most of the rows is decided by many tasks. The same rows give the same result.
    """
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        (word_count(F.col(text_col)) if size is None else size).cast("long").alias("size"),
        *keep,
    )
    rows = stored(measured, "document-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = target_sizes(sources.drop("source_rows"), weights, most_repeats)
    plan = stored(
        sources.drop("source_size")
        .withColumnRenamed("source", "of_source")
        .join(targets, F.col("of_source").eqNullSafe(F.col("source")))
        .drop("of_source"),
        "source-targets",
    ).withColumnRenamed("source", "of_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    key = F.xxhash64("id", "size")
    shared = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("every", F.floor(ratio + _DECIDED))
        .withColumn("chance", F.greatest(ratio - F.col("every"), F.lit(0.0)))
        .withColumn("block", F.pmod(key, F.ceil(F.col("source_rows") / BLOCK_ROWS)))
        .drop("of_source", "source_rows")
    )
    blocks = stored(_decide(shared, ["source", "block"], flight), "document-chances")
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    left = blocks.where(undecided)
    while (most := left.groupBy("source").count().agg(F.max("count")).first()[0] or 0) > BLOCK_ROWS:
        left = left.withColumn("block", F.pmod(F.xxhash64("id", "size"), F.lit(math.ceil(most / BLOCK_ROWS))))
        part = stored(_decide(left, ["source", "block"], flight), "document-chances")
        blocks = blocks.where(~undecided).unionByName(part.where(~undecided))
        left = part.where(undecided)
    last = _decide(left, ["source"], lambda sizes, chances: land(sizes, flight(sizes, chances)))
    return (
        blocks.where(~undecided)
        .unionByName(last)
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("every") + F.round("chance")).cast("long").alias("times"),
            *keep,
        )
    )


def _decide(rows: DataFrame, keys: list[str], decide) -> DataFrame:
    """Apply ``decide`` to the sizes and chances of each group, in an order set by the IDs."""

    def group(part: pa.Table) -> pa.Table:
        part = part.sort_by([("order", "ascending"), ("id", "ascending"), ("size", "ascending")])
        chances = decide(part["size"].to_numpy(), part["chance"].to_numpy())
        return part.drop_columns("order").set_column(part.schema.get_field_index("chance"), "chance", pa.array(chances))

    ordered = rows.withColumn("order", F.xxhash64("id", "size", F.lit("order")))
    return ordered.groupBy(*keys).applyInArrow(group, rows.schema)
