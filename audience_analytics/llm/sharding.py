"""Sharding by a k-d tree over document metadata, with shards of near equal bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import filled


def text_dimensions(text: Column) -> dict[str, Column]:
    """Metadata of a text: its length, the bytes per character of its script, its checksum.

    All follow from the text, so copies are neighbours in each and mostly share a shard.
    """
    return {
        "length": F.log2(F.octet_length(text) + F.lit(1.0)),
        "script": F.octet_length(text) / F.greatest(F.char_length(text), F.lit(1)),
        "checksum": F.crc32(text).cast("double"),
    }


def with_running_total(rows: DataFrame, group: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come before each row.

    Rows are range-partitioned by group and order, so a large group spreads over many tasks.
    Each task sums its own run of rows, and the sums of earlier runs, one row per task and
    group, are added. ``order`` should make rows unique, or ties fall in any order.
    """
    runs = stored(rows.repartitionByRange(group, *order).withColumn("run", F.spark_partition_id()), "ranged-rows")
    earlier = Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        runs.groupBy(group, "run")
        .agg(F.sum(amount).alias("run_total"))
        .select(group, "run", F.coalesce(F.sum("run_total").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy(group, "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(amount).over(within), F.lit(0))
    return runs.withColumn(name, inside).join(offsets, [group, "run"]).withColumn(name, F.col(name) + F.col("offset")).drop("run", "offset")


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: dict[str, Column] | None = None,
) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    The target size of a leaf is the total size over ``shards``. Starting from all
    documents, each part that is larger is split at the weighted median of the dimension in
    which it is widest, relative to the whole. Documents with equal values are ordered by
    checksum and ID, so a value that a third of the documents share is split like any other.
    Shards differ from the target by about half a document per level of the tree. Only
    metadata is shuffled.

    Returns ``<id_col>``, ``size`` (bytes of the text plus one), ``text_crc32``, ``shard``
    (from 0) and ``slot`` (from 0 within the shard, without gaps, in order of ID). Null texts
    count as empty; null values of a dimension sort first. Repeated rows are placed one by
    one. An empty table gives an empty result. ``dimensions`` maps names to numeric columns.
    """
    text = filled(F.col(text_col))
    dimensions = dimensions or text_dimensions(text)
    names = [f"at_{name}" for name in dimensions]
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            *[value.cast("double").alias(name) for name, value in zip(names, dimensions.values(), strict=True)],
            F.lit(0).alias("shard"),
            F.lit(shards).alias("leaves"),
        ),
        "document-metadata",
    )
    extents = [(F.max(name) - F.min(name)).alias(name) for name in names]
    whole = rows.agg(*extents).first()
    for _ in range((shards - 1).bit_length()):
        parts = rows.groupBy("shard").agg(F.sum("size").alias("part_size"), *extents)
        widths = [F.coalesce(F.col(name) / F.lit(whole[name] or 1.0), F.lit(0.0)) for name in names]
        widest = F.array_position(F.array(*widths), F.array_max(F.array(*widths))).cast("int")
        # One row per part, so at most one per shard.
        parts = parts.select("shard", "part_size", widest.alias("widest"))
        along = rows.join(F.broadcast(parts), "shard").withColumn("value", F.element_at(F.array(*names), F.col("widest")))
        summed = with_running_total(along, "shard", ["value", "text_crc32", "id"], "size", "before")
        lower = F.floor(F.col("leaves") / 2).cast("int")
        goes_up = F.col("before") + F.col("size") / 2 > F.col("part_size") * lower / F.col("leaves")
        rows = summed.select(
            "id",
            "size",
            "text_crc32",
            *names,
            F.when(goes_up & (F.col("leaves") > 1), F.col("shard") + lower).otherwise(F.col("shard")).alias("shard"),
            F.when(F.col("leaves") == 1, 1).when(goes_up, F.col("leaves") - lower).otherwise(lower).alias("leaves"),
        )
    placed = with_running_total(rows.withColumn("one", F.lit(1)), "shard", ["id", "text_crc32"], "one", "slot")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
