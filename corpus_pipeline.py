"""From raw documents to token IDs: the stages that prepare a training corpus.

Each stage reads what the one before it wrote. All but the last return documents with their
columns, so stages can be left out or run on their own.

Null texts count as empty. IDs may be null or repeated: rows are told apart by their place.
Equal rows are copies of each other. Columns of any name pass through unchanged.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.llm.bpe import encode_texts
from audience_analytics.llm.exact_dedup import exact_duplicates
from audience_analytics.llm.mixing import mix_sources
from audience_analytics.llm.ngram_join import link_near_copies
from audience_analytics.llm.queries import RANKS_FILE, TOXIC_SCORE, held_out
from audience_analytics.llm.storage import stored
from audience_analytics.llm.toxicity import fit_toxicity, score_toxicity
from audience_analytics.sources.tables import read_table


# Columns that the stages read. All others are carried under neutral names.
READ = ("doc_id", "text", "source")


def renamed(docs: DataFrame) -> DataFrame:
    """The documents with names that no operator uses itself for the columns it doesn't read."""
    return docs.toDF(*[name if name in READ else f"carried_{k}" for k, name in enumerate(docs.columns)])


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names, from rows made of ``renamed`` ones."""
    return rows.select(*renamed(docs).columns).toDF(*docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """Renamed documents with a lasting ``row_key``, as IDs may be null or repeated.

    A row of a Parquet table is known by its file and its place there. Other rows are stored
    with a number first.
    """
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", key).toDF(*renamed(docs).columns, "row_key")
    except AnalysisException:
        return stored(renamed(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity score, learned from the labels in ``root``, is high."""
    rows = renamed(docs)
    model = fit_toxicity(rows, read_table(spark, root, "labels"), usable=~held_out(F.col("doc_id")))
    return restored(score_toxicity(rows, model, keep=rows.columns).where(F.col("toxicity") < TOXIC_SCORE), docs)


def first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row of smallest ID in each group of (row_key, group); a null ID comes last."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    members = rows.select("row_key", "doc_id").join(groups, "row_key")
    first = members.groupBy("group").agg(F.min(order).alias("first")).select("first.row_key")
    return rows.join(first, "row_key", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one of smallest ID."""
    rows = keyed(docs)
    groups = exact_duplicates(rows, id_col="row_key").select("row_key", F.col("keep_id").alias("group"))
    return restored(first_of_each(rows, groups), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles."""
    rows = keyed(docs)
    linked = link_near_copies(rows, similarity="0.8", words=5, id_col="row_key")
    return restored(first_of_each(rows, linked.select("row_key", F.col("component_id").alias("group"))), docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the source weights ask for, as repeated rows."""
    rows = keyed(docs)
    times = mix_sources(rows, weights=(5, 2, 1), most_repeats=3, keep=["row_key"]).where("times > 0").select("row_key", "times")
    repeated = rows.join(times, "row_key").withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return restored(repeated, docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token IDs of every document, by the rank file in the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root`` and return the encoded corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
