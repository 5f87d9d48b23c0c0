"""Exact deduplication by content hash with a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_analytics.llm.text import ascii_lower, filled


def md5_bytes(text: Column) -> Column:
    """The 128-bit MD5 digest as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Assign every row to its group of equal texts and choose the row of each that stays.

    Rows are grouped by a 128-bit hash of the normalised text together with the text
    itself, so the grouping compares bytes and a hash collision cannot merge two texts.
    Copies are merged before the shuffle: each task sends one row per distinct text, however
    many copies it holds. Rows find their group by the hash and the text's SHA-256, so no
    text travels a second time, and a hot group is only ever split rows joined to one row.

    Returns one row per input row: ``<id_col>``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). ``keep`` picks the ``smallest`` or ``largest``
    ID of a group. Null texts count as empty, and empty texts are equal to each other. Rows
    with a null ID stay in the result but are never preferred over a row with one; IDs are
    taken to be unique. Other columns are ignored, an empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    chosen = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), normalise(filled(F.col(text_col))).alias("text"))
    hashed = texts.withColumn("hash", content_hash(F.col("text")))
    groups = (
        hashed.groupBy("hash", "text")
        .agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(
            F.col("hash").alias("group_hash"), F.sha2("text", 256).alias("group_sha256"), "keep_id", "group_size"
        )
    )
    rows = hashed.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    same_text = (F.col("hash") == F.col("group_hash")) & (F.col("text_sha256") == F.col("group_sha256"))
    return rows.join(groups, same_text).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
