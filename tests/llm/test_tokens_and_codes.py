"""SentencePiece encoding, token alignment and vector codes against plain versions of them.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from audience_analytics.llm import alignment, sentence_pieces, vector_codes
from audience_analytics.llm.perfect_hash import PerfectHash

CHARACTERS = "ab   ▁\n\t\x00\x1f'sé漢字😀12².,theingoro 　​<s>x04"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count, seed, most=60):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, most))) for _ in range(count)]
    return [*texts, None, "", " ", "▁", "<s></s><|endoftext|>", "the " * 3000, " " * 30_000, "a" * 30_000, *texts[:3]]


def documents(spark, texts):
    """Rows with extra columns whose names operators use themselves."""
    rows = [(k, text, 7, "x", 0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, left string, weight int")


# -- SentencePiece -------------------------------------------------------------------------


def test_pieces_equal_the_library(spark):
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = odd_texts(400, 1)
    docs = documents(spark, texts).repartition(3)
    encoded = sentence_pieces.encode_pieces(docs, path, decode=True)
    again = {r.doc_id: r.decoded for r in sentence_pieces.decode_pieces(encoded, path).collect()}
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        expected = library.encode(text or "")
        assert rows[k].token_ids == expected
        assert rows[k].decoded == again[k] == library.decode(expected)
    assert sentence_pieces.encode_pieces(docs.limit(0), path).count() == 0


def test_merging_long_texts_equals_the_library():
    encoding = sentence_pieces.PieceEncoding(Path(tokenizer("piece_bpe_32k.model")).read_bytes())
    for text in ("in" * 20_000, "▁" * 12_345, "漢" * 9_999, "...-" * 5_000):
        assert encoding.merge(text) == encoding.unprefixed.encode(text)


# -- alignment -----------------------------------------------------------------------------


def plain_alignment(texts):
    """Token groups and links of each text, one token after the other."""
    left = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    vocabularies = alignment.TokenPair(Path(tokenizer("byte_bpe_50k.json")).read_bytes(), Path(tokenizer("piece_bpe_32k.model")).read_bytes())
    content = vocabularies.left_tokens.to_pylist(), vocabularies.right_tokens.to_pylist()
    aligned = []
    for text in texts:
        sides = (left.encode(" " + text, add_special_tokens=False).ids, vocabularies.right.library.encode(text)) if text else ([], [])
        if any(b"".join(tokens[k] for k in ids) != (" " + (text or "")).encode() for tokens, ids in zip(content, sides)):
            sides = [], []
        owners = [[k for k, token in enumerate(ids) for _ in tokens[token]] for tokens, ids in zip(content, sides)]
        pairs = sorted(set(zip(*owners)))
        groups, start = [], (0, 0)
        for k, (a, b) in enumerate(pairs):
            if k + 1 == len(pairs) or (pairs[k + 1][0] > a and pairs[k + 1][1] > b):
                groups.append("|".join(",".join(map(str, ids[first : last + 1])) for ids, first, last in zip(sides, start, (a, b))))
                start = a + 1, b + 1
        aligned.append((len(sides[0]), len(sides[1]), groups, [(sides[0][a], sides[1][b]) for a, b in pairs]))
    return aligned


@pytest.mark.parametrize("most_pairs", [alignment.MOST_PAIRS, 100])
def test_alignment_equals_a_plain_one(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(alignment, "MOST_PAIRS", most_pairs)
    # A text with the character that stands for a space isn't given back, and has no tokens.
    texts = [text and (text if k % 5 == 0 else text.replace("▁", "q")) for k, text in enumerate(odd_texts(150, 2, most=40))]
    docs = documents(spark, texts).repartition(3)
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in alignment.align_tokens(docs, *paths).collect()}
    expected = plain_alignment(texts)
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, right), count in counts.items():
        best[right] = max(best[right], count)
    assert len(rows) == len(texts) and len(counts) > 300
    for k, (n_left, n_right, groups, links) in enumerate(expected):
        assert rows[k].groups == ";".join(groups)
        assert (rows[k].left_tokens, rows[k].right_tokens, rows[k].token_groups, rows[k].links) == (n_left, n_right, len(groups), len(links))
        assert rows[k].best_links == sum(counts[link] == best[link[1]] for link in links)
        assert rows[k].link_weight == sum(counts[link] for link in links)


def test_alignment_without_tokens(spark):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    assert alignment.align_tokens(documents(spark, ["a"]).limit(0), *paths).count() == 0
    (row,) = alignment.align_tokens(documents(spark, [None]), *paths).collect()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "")


def test_stored_tokens_are_aligned_in_one_pass(spark):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    plan = alignment.align_tokens(documents(spark, ["a b"]), *paths)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_very_long_blanks_are_aligned():
    vocabularies = alignment.TokenPair(Path(tokenizer("byte_bpe_50k.json")).read_bytes(), Path(tokenizer("piece_bpe_32k.model")).read_bytes())
    left, right = vocabularies.encode(["\n" * 1_000_000, "a"])
    assert len(left[0]) > 0 and len(right[0]) == 1_000_001
    assert vocabularies.align(left, right).closes.sum() > 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_each_key_once(size):
    keys = np.random.default_rng(size).choice(1 << 40, size, replace=False)
    function = PerfectHash.of(np.concatenate([keys, keys[:5]]))
    assert sorted(function.numbers(keys)) == list(range(size))
    assert (function.numbers(keys + (1 << 41)) == -1).all()


# -- vector codes --------------------------------------------------------------------------


def plain_codes(points, parts, entries, rounds):
    books = [[point[p] for point in points[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def codes():
        return [[min(range(len(books[p])), key=lambda e: (distance(point[p], books[p][e]), e)) for p in range(parts)] for point in points]

    for _ in range(rounds):
        found = codes()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [point[p] for point, code in zip(points, found) if code[p] == e]
                if own:
                    books[p][e] = [sum(values) // len(own) for values in zip(*own)]
    found = codes()
    return found, [sum(distance(point[p], books[p][code[p]]) for p in range(parts)) for point, code in zip(points, found)]


@pytest.mark.parametrize("count", [3, 120])
def test_codes_equal_plain_rounds(spark, count):
    rng = random.Random(count)
    # Few distinct values, so that many distances are equal.
    vectors = [[rng.randint(-3, 3) / 2 for _ in range(8)] for _ in range(count)]
    bad = [None, [], [None] + [0.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(k, v, "x", 1) for k, v in enumerate(vectors)] + [(-9, v, "y", 1) for v in bad]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, id int").repartition(4)
    codes, _ = vector_codes.compress_vectors(df, parts=4, entries=6, rounds=4, scale=3, keep=["label"])
    found = {r.vec_id: (list(r.code), r.error, r.label) for r in codes.collect()}
    points = [[[int(np.floor(3 * x)) for x in v[2 * p : 2 * p + 2]] for p in range(4)] for v in vectors]
    expected, errors = plain_codes(points, 4, 6, 4)
    assert found == {k: (expected[k], errors[k], "x") for k in range(count)}


def test_codes_of_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    codes, codebooks = vector_codes.compress_vectors(df)
    assert codes.count() == 0 and codebooks.entries.size == 0


def test_only_moved_entries_are_compared_again():
    rng = np.random.default_rng(4)
    points, entries = rng.integers(-5, 5, (500, 2)), rng.integers(-5, 5, (7, 2))
    codes, distances = np.zeros(500, np.int64), np.zeros(500, np.int64)
    vector_codes.reassign(points, codes, distances, entries, np.ones(7, bool))
    for step in range(20):
        moved = rng.random(7) < 0.3
        entries = np.where(moved[:, None], rng.integers(-5, 5, (7, 2)), entries)
        vector_codes.reassign(points, codes, distances, entries, moved)
        whole = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (codes == whole.argmin(axis=1)).all() and (distances == whole.min(axis=1)).all(), step
