"""The corpus operators applied to whole tables of a folder.

Each function reads one table and returns one row per row of it, with digests in place of
long values where those would repeat the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.llm import alignment, bpe, exact_dedup, html_text, mixing, neighbours, ngram_join, privacy, sentence_pieces, sharding, toxicity, vector_codes
from audience_analytics.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def bpe_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the token IDs and digest of the decoded bytes of each document.

    Use it to compare an encoding with that of another tokenizer without storing the IDs.
    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(bpe.encode_texts(read_table(spark, root, "documents"), ranks, decode=True))


def sentence_piece_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """As ``bpe_digests``, for the SentencePiece model in the folder of tokenizers."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return token_digests(sentence_pieces.encode_pieces(read_table(spark, root, "documents"), model, decode=True))


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up in each document.

    Columns ending in ``a`` are of the byte-level vocabulary. ``groups_sha256`` is the digest of the
    aligned groups of token IDs, empty where a document has none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECES_FILE)
    return alignment.align_tokens(read_table(spark, root, "documents"), *paths).select(
        "doc_id",
        F.col("left_tokens").alias("n_a"),
        F.col("right_tokens").alias("n_b"),
        F.col("token_groups").alias("n_groups"),
        F.col("links").alias("n_links"),
        F.col("best_links").alias("n_best"),
        F.col("link_weight").alias("count_sum"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens, and digests of the IDs and of what they decode to."""
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents equal but for the case of A-Z; the newest, of largest ID, stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes; ``law`` names the property that holds for them.

    ``grown_shard`` is null: with another shard count the tree is built anew.
    """
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture by source weights 5, 2 and 1 takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), weights=(5, 2, 1), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


TOXIC_SCORE = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept from training, to measure the scores on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, learned from labels not held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), usable=~held_out(F.col("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers and revealing terms of every document, as counts, a digest and a list of spans."""
    found = privacy.find_personal_data(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(kind) for kind in privacy.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == privacy.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < len(privacy.PATTERNS))
    return found.select(
        "doc_id", *[count(kind) for kind in privacy.PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all of them."""
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"), is_query=F.col("vec_id") % 20 == 0, neighbours=20)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight numbers of codebook entries, in hexadecimal, with the error this makes.

    ``label_error`` sums the error over all embeddings with the same label.
    """
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, root, "embeddings"), parts=8, entries=16, keep=["label"])
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks.sha256).alias("codebooks_sha256")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages")
    texts = html_text.extract_main_text(pages, html_text.fit_labeller(pages), keep=["url"])
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles, as components."""
    return ngram_join.link_near_copies(read_table(spark, root, "documents"), similarity="0.9", words=3)
