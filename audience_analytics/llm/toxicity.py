"""Toxicity scores learned from marked texts, with a model that smooths the marks.

Voters are terms: whole words and beginnings of words that are over-represented in texts
marked toxic. A generative model of their votes estimates how often each voter fires in toxic
and in clean texts and how strongly voters repeat each other, and gives every text a
probability of being toxic. The marks count for half of what it believes about a text. A linear classifier trained on these
probabilities over a larger set of terms then scores all documents.

Fitting uses a bounded sample of labelled rows. Scoring reads every whole text in place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from audience_analytics.llm.storage import stored
from audience_analytics.llm.text import filled, slices

# Labelled rows that a model is fitted on.
TRAINING_ROWS = 20_000
VOTERS = 200
TERMS = 2_000
PREFIXES = range(3, 8)
# Correlation within a class from which two voters count as repeating each other.
REPEATED = 0.5
# Words that a worker remembers with their terms.
CACHED_WORDS = 500_000

_WORDS = re.compile(r"\w+").findall


def word_terms(word: str) -> list[str]:
    """The beginnings of a word and, marked by a closing space, the word itself."""
    return [word[:n] for n in PREFIXES if n < len(word)] + [word + " "]


def found_terms(text: str, terms_of: Callable[[str], Iterable[str]] = word_terms) -> set[str]:
    """The terms of a text; "2:" before a term says that at least two different words have it."""
    once: set[str] = set()
    twice: set[str] = set()
    for word in set(_WORDS(text.lower())):
        for term in terms_of(word):
            (twice if term in once else once).add(term)
    return once | {"2:" + term for term in twice}


def distinct_terms(terms: list[str], most: int) -> list[str]:
    """The first ``most`` terms, without those that begin, or begin with, an earlier one."""
    chosen: list[str] = []
    beginnings: set[str] = set()
    whole: set[str] = set()
    for term in terms:
        own = {term[:n] for n in range(1, len(term) + 1)}
        if term not in beginnings and not own & whole and len(chosen) < most:
            chosen.append(term)
            whole.add(term)
            beginnings |= own
    return chosen


def fit_label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of being toxic for each row of 0/1 votes, by expectation maximisation.

    Each voter has a rate of firing in either class and abstains otherwise; that no voter
    fires is a vote of its own. Rates follow the model's own probabilities and the marks in
    equal parts, so that single wrong marks do not bind it. Voters that agree more than
    their class explains share their weight, in proportion to their correlations.
    """
    votes = np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0]).astype(float)
    marks = toxic = marks.astype(float)
    share_toxic = (marks.sum() + 1) / (len(marks) + 2)
    for _ in range(rounds):
        believed = (toxic + marks) / 2
        weights = np.stack([believed, 1 - believed])
        totals = weights.sum(axis=1, keepdims=True)
        rates = (weights @ votes + totals / totals.sum()) / (totals + 1)
        rest = votes - weights.T @ rates
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(correlation > REPEATED, correlation, 0).sum(axis=0), 1)
        odds = votes @ (share * np.log(rates[0] / rates[1])) + np.log(share_toxic / (1 - share_toxic))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft targets, the intercept last.

    Both classes count alike, and each step is scaled by the frequency of its feature.
    """
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6))
    balance = (balance / balance.sum()).astype(np.float32)
    weights, seen = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(rounds):
        scores = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (scores - target)) + penalty * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by term. A model without terms gives every text ``base``'s probability."""

    weights: dict[str, float]
    base: float

    def score_function(self):
        """A function from a text to its score, with a memory for words."""
        known: dict[str, tuple[str, ...]] = {}
        weight = self.weights

        def terms_of(word: str) -> tuple[str, ...]:
            terms = known.get(word)
            if terms is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                terms = known[word] = tuple(t for t in word_terms(word) if t in weight or "2:" + t in weight)
            return terms

        def score(text: str) -> float:
            found = found_terms(text, terms_of) & weight.keys()
            # Summed in a fixed order, so that reruns agree to the last digit.
            total = self.base + sum(sorted(weight[term] for term in found))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Fit a model on up to ``TRAINING_ROWS`` labelled rows for which ``usable`` holds.

    ``labels`` has ``<id_col>`` and ``toxic`` (0 or 1); rows with a null in either are left
    out. With no toxic or no clean row to learn from, the model scores every text by the
    share of toxic rows, or 0 without labels.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull() & usable)
    marked = marked.select(F.col(id_col).alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("label_id"), "label_id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("label_id"), filled(F.col(text_col)).alias("text"))
    # The sample has at most TRAINING_ROWS rows of two numbers.
    sample = texts.join(F.broadcast(chosen), "label_id").select("label_id", "toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 4 << 20):
                found = [sorted(found_terms(text)) for text in rows.column(2).to_pylist()]
                yield pa.record_batch([rows.column(0), rows.column(1), pa.array(found, pa.list_(pa.string()))], names)

    names = ["label_id", "toxic", "terms"]
    found = stored(sample.mapInArrow(terms, "label_id bigint, toxic int, terms array<string>"), "labelled-terms")
    marks = found.agg(F.count(F.lit(1)).alias("rows"), F.sum("toxic").alias("toxic")).first()
    rows, toxic = marks["rows"], marks["toxic"] or 0
    if not 0 < toxic < rows:
        share = np.clip(toxic / rows if rows else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    # Strength of a term: the evidence (log-likelihood ratio) that toxic texts hold it more often.
    hits, held = F.sum("toxic"), F.count(F.lit(1))
    base = toxic / rows
    counted = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(hits.alias("hits"), held.alias("held"))
    rate = F.col("hits") / F.col("held")
    misses = F.col("held") - F.col("hits")
    evidence = F.col("hits") * F.log(rate / base) + F.when(misses > 0, misses * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    # With this many terms to choose from, chance alone brings some evidence.
    tested = stored(counted.where("held > 1"), "term-evidence")
    strongest = (
        tested.where((F.col("hits") > 1) & (rate > 0.5))
        .select("term", evidence.alias("evidence"))
        .where(F.col("evidence") > float(np.log(max(tested.count(), 1))))
        .orderBy(F.desc("evidence"), F.length("term"), "term")
        .limit(10 * TERMS)
    )
    vocabulary = distinct_terms([row["term"] for row in strongest.collect()], TERMS)
    if not vocabulary:
        return ToxicityModel({}, float(np.log(base / (1 - base))))
    wanted = F.array(*[F.lit(term) for term in vocabulary])
    # At most TRAINING_ROWS rows of at most TERMS terms.
    kept = found.orderBy("label_id").select("toxic", F.array_intersect("terms", wanted).alias("terms")).collect()
    place = {term: k for k, term in enumerate(vocabulary)}
    features = np.zeros((len(kept), len(vocabulary)), np.float32)
    for k, row in enumerate(kept):
        features[k, [place[term] for term in row["terms"]]] = 1
    posterior = fit_label_model(features[:, :VOTERS], np.array([row["toxic"] for row in kept]))
    weights = fit_linear(features, posterior)
    return ToxicityModel(dict(zip(vocabulary, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Score the whole text of every row.

    Returns the columns named in ``keep`` and ``toxicity`` (0 to 1). Null texts count as empty and get the score
    of a text without any known term. Repeated rows are scored one by one, other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = shared.value.score_function()
        for batch in batches:
            for rows in slices(batch):
                scores = [score_text(text) for text in rows.column(0).to_pylist()]
                yield pa.record_batch([*rows.columns[1:], pa.array(scores, pa.float64())], names)

    rows = docs.select(filled(F.col(text_col)).alias("scored text"), *keep)
    schema = StructType([*rows.schema.fields[1:], StructField("toxicity", DoubleType())])
    names = schema.names
    return rows.mapInArrow(score, schema)
