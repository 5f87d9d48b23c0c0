"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, conversations, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from audience_analytics.llm import bpe, chat, html_blocks, html_text, mixing, neighbours, ngram_join, privacy, sharding, toxicity
from audience_analytics.llm.components import connected_components
from audience_analytics.llm.exact_dedup import exact_duplicates
from audience_analytics.llm.page_layouts import make_layout

DOCS = "doc_id long, text string, source string, id int, size string"
RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark, texts, sources=None):
    """Rows with two extra columns whose names operators use themselves."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(k, t, s, 7, "x") for k, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def word_texts(count, seed=1, words=60, vocabulary=400):
    rng = random.Random(seed)
    names = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(vocabulary)]
    return [" ".join(rng.choices(names, k=rng.randint(1, words))) for _ in range(count)]


# -- exact deduplication ---------------------------------------------------------------------


def test_exact_duplicates_survive_hash_collisions(spark):
    docs = documents(spark, ["Aa", "aA", "É", "é", None, "", "b" * 100_000, "B" * 100_000, "aA"])
    for content_hash in (None, lambda text: F.unhex(F.lit("00"))):
        options = {"content_hash": content_hash} if content_hash else {}
        found = by_id(exact_duplicates(docs, keep="largest", **options))
        assert {k: (r["keep_id"], r["group_size"], r["kept"]) for k, r in found.items()} == {
            0: (8, 3, False), 1: (8, 3, False), 8: (8, 3, True), 2: (2, 1, True), 3: (3, 1, True),
            4: (5, 2, False), 5: (5, 2, True), 6: (7, 2, False), 7: (7, 2, True),
        }
    assert found[0]["text_sha256"] == hashlib.sha256(b"aa").hexdigest()
    assert exact_duplicates(docs.limit(0)).count() == 0


# -- byte-level BPE --------------------------------------------------------------------------


def test_encoding_equals_the_tiktoken_library_and_decodes(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ranks = bpe.parse_ranks(Path(path).read_bytes())
    expected = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab  \n\t\x1f 'sé漢字😀12.,the", k=rng.randint(0, 80))) for _ in range(300)]
    texts += ["a" * 20_000, "ab" * 5_000 + " " * 300, None, "<|endoftext|>"]
    rows = by_id(bpe.decode_tokens(bpe.encode_texts(documents(spark, texts), path), path))
    for k, text in enumerate(texts):
        assert rows[k]["token_ids"] == expected.encode_ordinary(text or "")
        assert bytes(rows[k]["decoded"]).decode() == (text or "")


def test_rank_queue_pops_lowest_rank_then_leftmost():
    rng, queue = random.Random(5), bpe.RankQueue(5000)
    entries = [(rng.randrange(5000), rng.randrange(50)) for _ in range(2000)]
    for entry in entries:
        queue.push(entry[0], [entry[1]])
    popped = []
    while queue.summary:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions]
    assert popped == sorted(entries)


# -- chat formatting -------------------------------------------------------------------------


def test_conversations_read_back_whatever_they_hold(spark):
    rng = random.Random(2)
    parts = ["\\", "-", "<turn>", "</turn>", "\n", "<", "turn>", "/", "n", "user", "é😀", "\\-", "<\\turn>"]
    rows = [(c, t, "".join(rng.choices(parts, k=2)) if c % 3 else "assistant", "".join(rng.choices(parts, k=rng.randint(0, 9)))) for c in range(60) for t in range(3)]
    rows += [(99, 0, None, None), (99, 0, None, None), (None, None, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    formatted = chat.format_conversations(turns)
    read = {r["conv_id"]: r for r in formatted.withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()}
    loss = {r["conv_id"]: r["loss_sha256"] for r in chat.conversation_digests(formatted).collect()}
    for c in range(60):
        source = [(r[2], r[3]) for r in rows if r[0] == c]
        assert [tuple(t) for t in read[c]["turns"]] == source
        assert loss[c] == hashlib.sha256("".join(t for role, t in source if role == "assistant").encode()).hexdigest()
    assert len(read[99]["turns"]) == 2 and len(read[None]["turns"]) == 1


# -- near copies -----------------------------------------------------------------------------


def linked_by_brute_force(texts, percent, words):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_block_lists_are_shuffled_once(spark, monkeypatch):
    plans = []

    def recorded(edges):
        edges.collect()
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return connected_components(edges)

    monkeypatch.setattr(ngram_join, "connected_components", recorded)
    texts = [" ".join(f"w{k}" for k in range(60)) + end for end in ("", " x", " y")]
    assert {row.component_id for row in ngram_join.link_near_copies(documents(spark, texts)).collect()} == {0}
    assert "ReusedExchange [set_key" in plans[0].split("== Initial Plan ==")[0]



@pytest.mark.parametrize("counted", [1, 2, 32])
def test_texts_that_quote_the_same_passages_are_not_compared(spark, monkeypatch, counted):
    families = []
    family_links = ngram_join._family_links

    def recorded(texts, members, *options):
        families.append(members.groupBy("family").count().collect())
        return family_links(texts, members, *options)

    monkeypatch.setattr(ngram_join, "_family_links", recorded)
    monkeypatch.setattr(ngram_join, "COUNTED_SETS", counted, raising=False)
    # Each text shares a passage with the next one. The last has near copies.
    passages = [" ".join(f"quoted{k}x{w}" for w in range(100)) for k in range(41)]
    texts = [f"{passages[k]} {' '.join(f'own{k}x{w}' for w in range(20))} {passages[k + 1]}" for k in range(40)]
    texts += [f"{texts[-1]} more{k}" for k in range(4)]
    found = by_id(ngram_join.link_near_copies(documents(spark, texts), "0.8", 5))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == linked_by_brute_force(texts, 80, 5)
    assert [row["count"] for row in families[0]] == [5]


@pytest.mark.parametrize("counted", [1, 3])
def test_near_copies_that_share_common_blocks(spark, monkeypatch, counted):
    monkeypatch.setattr(ngram_join, "COUNTED_SETS", counted)
    test_near_copies_equal_brute_force(spark, monkeypatch, "0.8", 80, 5, 1000)
    test_near_copies_equal_brute_force(spark, monkeypatch, "0.9", 90, 3, 1000)


@pytest.mark.parametrize(("similarity", "percent", "words", "block"), [("0.9", 90, 3, 1000), ("0.8", 80, 5, 2)])
def test_near_copies_equal_brute_force(spark, monkeypatch, similarity, percent, words, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng = random.Random(percent)
    texts = word_texts(60, words=90) + [None, "", " \t", "One", "one", "one two"]
    for text in texts[:60]:
        for _ in range(5):
            copy = text.split()
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + ["more"] * rng.randint(0, 1)).title())
    found = by_id(ngram_join.link_near_copies(documents(spark, texts), similarity, words))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == linked_by_brute_force(texts, percent, words)


@pytest.mark.parametrize("similarity", ["0.8", "0.85", "0.9"])
def test_all_similar_sets_meet(similarity):
    """Sets of every size around the boundary between small and large, as different as they may be."""
    share = ngram_join.Similarity(Fraction(similarity))
    rng = np.random.default_rng(5)
    for shared in range(2, 45):
        for missing in range(12):
            for more in range(missing, 12):
                if not share.linked(shared, shared + missing, shared + more) or missing + more == 0:
                    continue
                for _ in range(20):
                    values = rng.integers(0, 2**63, shared + missing + more).astype(np.uint64)
                    smaller, larger = values[: shared + missing], np.delete(values, np.s_[shared : shared + missing])
                    if len(smaller) <= share.small:
                        assert (missing, more) == (0, 1)
                    else:
                        assert np.intersect1d(share.block_keys(smaller), share.block_keys(larger)).size


def test_components_of_edges_that_change_when_read_again(spark):
    def either_way(batches):
        for batch in batches:
            turned = np.frombuffer(os.urandom(batch.num_rows), np.uint8) % 2 == 0
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            yield pa.RecordBatch.from_arrays([np.where(turned, b, a), np.where(turned, a, b)], ["a", "b"])

    chains = spark.range(400).where("id % 100 < 99").selectExpr("id AS a", "id + 1 AS b").mapInArrow(either_way, "a long, b long")
    found = by_id(connected_components(chains), "node")
    assert {node: r["component"] for node, r in found.items()} == {node: node // 100 * 100 for node in range(400)}


# -- nearest neighbours ----------------------------------------------------------------------


def test_neighbours_are_found_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[300:420] = vectors[300]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (1080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(frame, F.col("vec_id") % 20 == 0, neighbours=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    scores = vectors.astype(float) @ vectors.astype(float).T
    recalls = []
    for query in range(0, 600, 20):
        order = [k for k in np.lexsort((np.arange(600), -np.round(scores[query], 12))) if k != query][:10]
        recalls.append(len(set(order) & set(found[query])) / 10)
    assert found[300] == list(range(301, 311))
    assert np.mean(recalls) >= 0.9 and set(found) == set(range(0, 600, 20))
    few = neighbours.nearest_vectors(frame.where("vec_id < 4"), F.col("vec_id") == 0, neighbours=10)
    assert few.count() == 3


# -- personal data ---------------------------------------------------------------------------


def test_identifiers_and_revealing_terms(spark):
    texts = ["mail a.b@c.example.org or x@y.zz._q@d.e 😀 10.0.0.256 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, 4111-1111-1111-1112", None, ""]
    texts += ["reach Zorbas at +1 (202) 555-0143 now"] * 3 + ["plain words"] * 21 + ["9" * 50_000 + "@" * 2 + "a" * 50_000]
    found = by_id(privacy.find_personal_data(documents(spark, texts)).withColumn("clean", privacy.redacted(F.col("text"), F.col("spans"))))
    values = {k: [(privacy.KINDS[s["kind"]], (texts[k] or "")[s["start"] : s["end"]]) for s in r["spans"]] for k, r in found.items()}
    assert values[0] == [("email", "a.b@c.example.org"), ("email", "x@y.zz"), ("email", "._q@d.e"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert values[1] == [("card", "4111 1111 1111 1111")]
    assert ("phone", "+1 (202) 555-0143") in values[4] and ("term", "Zorbas") in values[4]
    assert found[4]["clean"] == "[TERM] [TERM] [TERM] [PHONE] [TERM]"
    assert all(values[k] == [] for k in (2, 3, 7, len(texts) - 1))


def test_revealing_terms_are_marked_in_all_texts(spark):
    """An identifier of a single document counts, and distance and length of a name do not matter."""
    filler = "plain words " * 30
    texts = [f"Zorbas {filler}mail q@example.org {filler}and 王芳, ZORBAS", "only zorbas here", "only words here"] + [filler + "mail and only here"] * 300
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    found = privacy.find_personal_data(docs).collect()
    marked = sorted([r["text"][s["start"] : s["end"]] for s in r["spans"]] for r in found if r["spans"])
    assert marked == [["q@example.org", "Zorbas", "王芳", "ZORBAS"], ["zorbas"]] and len(found) == len(texts)


def test_identifiers_equal_a_plain_search(spark):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    rng = random.Random(5)
    alphabets = ["ab1.@-+%", "0123456789- ", "+12 ().-3456", "12.2.5.x", "a@b.c😀é 1.+"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 70))) for _ in range(1500)] + [None]
    # One in ten runs of digits passes as a card number.
    texts += ["no. " + "".join(rng.choices("0123456789", k=rng.randint(12, 20))) for _ in range(500)]
    expected, count = {}, dict.fromkeys(plain, 0)
    for k, text in enumerate(texts):
        expected[k] = []
        for number, (kind, (pattern, valid)) in enumerate(plain.items()):
            spans = [(number, *m.span()) for m in re.finditer(pattern, text or "") if valid(m[0])]
            count[kind] += len(spans)
            expected[k] += spans
    assert min(count.values()) > 20
    found = by_id(privacy.find_personal_data(documents(spark, texts)))
    assert {k: [tuple(s) for s in r["spans"] if s["kind"] < len(plain)] for k, r in found.items()} == expected


def test_filter_of_terms_misses_none(spark, monkeypatch):
    words = spark.createDataFrame([(k, f"Word{k}") for k in range(3000)] + [(-1, None)], "key int, word string")
    terms = words.where("key % 10 = 0").select(F.lower("word").alias("term"))
    # A table of one row is full, and lets everything pass.
    for rows, most in ((1 << 18, 310), (1, 3001)):
        monkeypatch.setattr(privacy, "FILTER_ROWS", rows)
        passed = {r["key"] for r in privacy.perhaps_among(words, terms).collect()}
        assert passed >= set(range(0, 3000, 10)) and len(passed) <= most
    assert privacy.perhaps_among(words, terms.limit(0)).count() == 0


def test_running_sums_over_long_arrays(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    rows = spark.createDataFrame([([k % 7 for k in range(n)],) for n in sizes], "a array<int>")
    for row in rows.select("a", privacy.prefix_sums(F.col("a")).alias("sums")).collect():
        assert row["sums"] == [sum(row["a"][:k]) for k in range(len(row["a"]))]


# -- sharding --------------------------------------------------------------------------------


def test_shards_have_near_equal_bytes_and_slots_without_gaps(spark):
    texts = word_texts(900, seed=4) + ["the same text"] * 600 + [None, ""]
    rows = sharding.shard_documents(documents(spark, texts), shards=6).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    totals = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(rows) == len(texts) and sorted(shards) == list(range(6))
    assert max(totals) - min(totals) < 0.03 * sum(totals) / 6 + 360
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in shards.values())


# -- source mixing ---------------------------------------------------------------------------


def test_mixture_meets_its_targets(spark):
    texts = word_texts(2000, seed=6) + [None, ""]
    sources = ["small" if k % 40 == 0 else "big" if k % 2 else None for k in range(2000)] + ["empty", "empty"]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    source = dict(enumerate(sources))
    taken, targets, sizes = defaultdict(int), {}, {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["size"] * r["times"]
        targets[source[r["doc_id"]]], sizes[source[r["doc_id"]]] = r["target"], r["source_size"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["small"] == 3 * sizes["small"] and targets["empty"] == 0
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))


def test_flight_keeps_both_totals():
    sizes = np.random.default_rng(1).integers(1, 500, 3000)
    chances = mixing.flight(sizes, np.full(3000, 0.3))
    assert chances.sum() == pytest.approx(900) and chances @ sizes == pytest.approx(0.3 * sizes.sum())
    assert ((chances > 1e-6) & (chances < 1 - 1e-6)).sum() <= mixing.LANDING_ROWS + 2


# -- web pages -------------------------------------------------------------------------------


def test_blocks_of_untidy_html():
    html = "<body><p>One &amp;<b>two<br>three<p>Four<script>var t='</p>';</script><!-- <p>no --><ul><li>a<li>b</ul>5 < 6<style>p{}"
    assert [b.text for b in html_blocks.leaf_blocks(html)] == ["One &two three", "Four", "a", "b", "5 < 6"]


def test_blocks_keep_formulas_and_fallback_text():
    html = "<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<noscript>Shown plain</noscript><p>A <svg><path d='z'/></svg> B<object>Instead<p>After<svg><g><p>Last</article>"
    blocks = html_blocks.leaf_blocks(html)
    assert [b.text for b in blocks] == ["So x = 2 holds", "Shown plain", "A B", "Instead", "After", "Last"]
    assert all("article" in b.path for b in blocks) and "noscript" in blocks[1].path and "svg" not in blocks[3].path


def test_labeller_on_layouts_it_has_not_seen(spark):
    texts = word_texts(200, seed=8)
    labeller = html_text.train_labeller(texts, layouts=2000)
    rng = random.Random(1234)
    pages = [make_layout(rng, texts) for _ in range(150)]
    labels = labeller.label([html_text.page_features([block for block, _ in page]) for page in pages])
    right = [(label >= 0.5) == main for page, own in zip(pages, labels, strict=True) for (_, main), label in zip(page, own, strict=True)]
    assert np.mean(right) > 0.97
    html = "<html><body><nav><ul><li><a href=x>home</a></ul></nav><article><h1>Title here</h1><p>Some text of the page.</article><footer>imprint</footer>"
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    found = by_id(html_text.extract_main_text(pages, labeller), "page_id")
    assert [found[k]["main_text"] for k in (1, 2, 3)] == ["Title here\nSome text of the page.", "", ""]


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    labeller = html_text.BlockLabeller.untrained(5, 3)
    labeller.weights = [w.astype(float) for w in labeller.weights]
    x, real = html_text.padded([rng.normal(size=(4, 5)), rng.normal(size=(2, 5))])
    target = (rng.random(real.shape[:2]) > 0.5).astype(float)

    def loss():
        p = labeller.scores(x, real)[0]
        return -(np.log(np.where(target == 1, p, 1 - p)) * real[..., 0]).sum() / real.sum()

    for weight, slope in zip(labeller.weights, labeller.gradients(x, real, target), strict=True):
        place = tuple(0 for _ in weight.shape)
        weight[place] += 1e-4
        above = loss()
        weight[place] -= 2e-4
        assert slope[place] == pytest.approx((above - loss()) / 2e-4, abs=1e-4)
        weight[place] += 1e-4


# -- toxicity --------------------------------------------------------------------------------


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    texts = word_texts(900, seed=9)
    toxic = [k % 5 == 0 for k in range(900)]
    texts = [t + (" gronk" + "xyz"[k % 3] + " blarg") * 2 if bad else t for k, (t, bad) in enumerate(zip(texts, toxic, strict=True))] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, usable=F.col("doc_id") % 3 != 1)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[k] >= 0.7) == toxic[k] for k in range(1, 900, 3))
    assert scores[900] == scores[901] < 0.5
    nothing = toxicity.fit_toxicity(docs, labels.limit(0), usable=F.lit(True))
    assert toxicity.score_toxicity(docs.limit(1), nothing).first()["toxicity"] < 0.01


# -- stages in a row -------------------------------------------------------------------------


def test_stages_keep_documents_with_null_and_repeated_ids(spark):
    texts = word_texts(6, seed=11, words=60)
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (4, texts[3]), (None, texts[4]), (9, texts[4]), (2, texts[5])]
    docs = spark.createDataFrame([(k, t, "one") for k, t in rows], "doc_id long, text string, source string")
    expected = sorted([(str(k), t) for k, t in rows[:4] + rows[6:]])
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted((str(r["doc_id"]), r["text"]) for r in stage(spark, docs, "").collect()) == expected
    unique = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted((str(r["doc_id"]), r["text"]) for r in corpus_pipeline.mix(spark, unique, "").collect()) == expected


def test_stages_carry_columns_of_any_name(spark, tmp_path):
    names = ["doc_id", "text", "source", "row_key", "times", "toxicity", "key", "place", "id"]
    texts = word_texts(12, seed=12, words=40)
    rows = [(k, text, "one", f"k{k}", k, 0.5, "x", "y", 7) for k, text in enumerate([*texts, texts[0]])]
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame(rows, names).write.parquet(path)
    docs = spark.read.parquet(path)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        docs = stage(spark, docs, "")
        assert docs.columns == names and sorted(map(tuple, docs.collect())) == rows[:12]
        docs.write.parquet(path := path + "-next")
        docs = spark.read.parquet(path)
