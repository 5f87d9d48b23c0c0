"""Related titles, recommendations and viewer journeys on small hand-built logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np

from audience_analytics.operators import affinity, cleanse, journeys
from builders import catalogue, masters, search_log, search_row, watch_log, watch_row

D1, D2, D3 = dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 2)


def accepted_views(spark, rows):
    return cleanse.watch_accepted(cleanse.classify_watch(watch_log(spark, rows), masters(spark)))


def test_common_viewers_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BLOCK_CUSTOMERS", 7)
    monkeypatch.setattr(affinity, "BLOCK_TITLES", 4)
    rng = random.Random(1)
    pairs = {(f"C{rng.randrange(40)}", f"M{rng.randrange(11)}") for _ in range(250)} | {("C99", f"M{t}") for t in range(11)}
    found = affinity.common_viewers(spark.createDataFrame(sorted(pairs), "customer_id string, content_id string")).collect()
    viewers = {title: {c for c, t in pairs if t == title} for _, title in pairs}
    expected = {(a, b): len(viewers[a] & viewers[b]) for a in viewers for b in viewers if a != b and viewers[a] & viewers[b]}
    assert {(r.content_id, r.related_content_id): r.common_viewers for r in found} == expected


def test_recommendations_are_new_to_each_viewer_and_follow_tastes(spark):
    titles = [(f"M{k}", f"Title {k}", "Drama", 100, 2020) for k in range(30)]
    # Two audiences, each with its own half of the titles.
    rng = random.Random(2)
    history = {f"C{c}": set(rng.sample(range(15) if c % 2 else range(15, 30), 8)) for c in range(60)} | {"C_all": set(range(29))}
    rows = [(c, f"M{t}") for c, own in history.items() for t in own]
    watched = spark.createDataFrame(rows, "customer_id string, content_id string")
    found = affinity.recommend_titles(watched, catalogue(spark, titles), k=5).collect()
    assert [(r.rank, r.content_id) for r in found if r.customer_id == "C_all"] == [(1, "M29")]
    for customer, own in history.items():
        chosen = {r.rank: int(r.content_id[1:]) for r in found if r.customer_id == customer}
        assert sorted(chosen) == list(range(1, min(5, 30 - len(own)) + 1)) and not own & set(chosen.values())
        assert customer == "C_all" or all((t < 15) == (min(own) < 15) for t in chosen.values())


def test_clicks_convert_up_to_both_ends_of_the_window(spark):
    clicks = [
        search_row("Q1", query="Harbor ", search_ts="2025-01-30 10:00:00", event_date=D1),
        search_row("Q2", query="harbor", search_ts="2025-01-30 12:00:00", event_date=D1),
        search_row("Q3", query="harbor", search_ts="2025-01-30 12:00:01", event_date=D1),
        search_row("Q4", query="harbor", search_ts="2025-01-29 11:59:59", event_date=D1),
        search_row("Q5", query="canyon", clicked=None, event_date=D1),
        search_row("Q6", query="canyon", customer_id="C2", result_content_id="M2", event_date=D1),
    ]
    views = [watch_row(f"W{k}", event_ts="2025-01-30 12:00:00", event_date=D2) for k in range(3)]
    searches = cleanse.search_accepted(cleanse.classify_search(search_log(spark, clicks), masters(spark)))
    rows = journeys.search_to_watch_conversion(searches, accepted_views(spark, views)).collect()
    assert sorted(map(tuple, rows)) == [("canyon", 1, 0, 0.0), ("harbor", 4, 2, 0.5)]
    # A day before the view is within 24 hours, a second more is not.
    later = accepted_views(spark, [watch_row("W9", event_ts="2025-01-30 11:59:59", event_date=D2)])
    assert {r["query"]: r.conversions for r in journeys.search_to_watch_conversion(searches, later).collect()}["harbor"] == 2


def test_a_replayed_view_is_no_return(spark):
    rows = [
        watch_row("W1", customer_id="C1", event_date=D1),
        watch_row("W1", customer_id="C1", event_date=D2),
        watch_row("W2", customer_id="C2", event_date=D1),
        watch_row("W3", customer_id="C2", event_date=D2),
        watch_row("W4", customer_id="C3", event_date=D2),
        watch_row("W5", customer_id="C3", event_date=D3),
    ]
    found = journeys.title_retention(accepted_views(spark, rows), watch_log(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(D2, "M1", 2, 1, 0.5)]


def test_queries_match_titles_with_all_their_words(spark):
    titles = [("M1", "The Harbor, at Night", "Drama", 100, 2020), ("M2", "Harbor", "Drama", 100, 2020), ("M3", "Night", "Drama", 9, 2020)]
    texts = ["night HARBOR night", "harbor", "harbour", "!!", "harbor-night"]
    rows = [search_row(f"Q{k}", query=text, clicked=False, result_content_id=None) for k, text in enumerate(texts)]
    searches = cleanse.search_accepted(cleanse.classify_search(search_log(spark, rows), masters(spark)))
    found = {r["query"]: r.matching_titles for r in journeys.catalogue_gaps(searches, catalogue(spark, titles)).collect()}
    assert found == {"night harbor night": 1, "harbor": 2, "harbour": 0, "!!": 0, "harbor-night": 1}


def test_session_medians_are_exact(spark):
    rows = [("C1", f"S{k}", device, k % 3, float(k)) for k, device in enumerate(["TV"] * 4 + [None] * 3)]
    sessions = spark.createDataFrame(rows, "customer_id string, session_id string, device string, titles long, watch_minutes double")
    found = {r.device: (r.median_watch_minutes, r.median_titles) for r in journeys.session_medians(sessions).collect()}
    assert found == {"TV": (1.5, 0.5), None: (5.0, 1.0)}


def test_listed_pairs_equal_those_of_matrix_products(monkeypatch):
    monkeypatch.setattr(affinity, "BLOCK_TITLES", 7)
    monkeypatch.setattr(affinity, "LISTED_PAIRS", 50)
    customer, title = np.divmod(np.random.default_rng(1).permutation(40 * 30)[:300], 30)

    def summed(found):
        total = Counter()
        for rows, columns, common in found:
            for a, b, n in zip(rows.tolist(), columns.tolist(), common.tolist()):
                total[a, b] += n
        return total

    watched = {c: title[customer == c].tolist() for c in customer.tolist()}
    pairs = Counter(pair for titles in watched.values() for pair in combinations(sorted(titles), 2))
    assert summed(affinity._from_lists(customer, title)) == summed(affinity._from_product(customer, title)) == pairs
    nothing = np.empty(0, np.int64)
    assert not summed(affinity._from_lists(nothing, nothing)) and not summed(affinity._from_product(nothing, nothing))
