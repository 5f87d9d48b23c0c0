"""Deduplication, enrichment and validation rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from audience_analytics.errors import MasterDataError
from audience_analytics.operators import cleanse
from audience_analytics.operators.dedup import search_dedup, watch_dedup
from audience_analytics.sources.masters import check_masters, master_data_violations
from builders import DAY, catalogue, masters, search_log, search_row, subscribers, watch_log, watch_row


def classify_watch(spark, rows):
    return {r["event_id"]: r for r in cleanse.classify_watch(watch_log(spark, rows), masters(spark)).collect()}


def classify_search(spark, rows):
    return {r["search_id"]: r for r in cleanse.classify_search(search_log(spark, rows), masters(spark)).collect()}


def test_watch_rule_precedence_and_boundaries(spark):
    out = classify_watch(
        spark,
        [
            watch_row("A", customer_id="C_UNKNOWN", content_id="M404", watched_minutes=-5.0),
            watch_row("B", content_id="M404", watched_minutes=-5.0),
            watch_row("C", watched_minutes=0.0),
            watch_row("D", watched_minutes=50.0),
            watch_row("E", watched_minutes=125.0),
            watch_row("F", watched_minutes=125.01),
            watch_row("G", watched_minutes=float("nan")),
            watch_row("H", watched_minutes=None),
            watch_row("I", session_id=None),
            watch_row("J", customer_id="c1"),
            watch_row("K", customer_id="C1 "),
            watch_row("L", customer_id=None),
            watch_row("M", content_id="M2", watched_minutes=200.0),
        ],
    )
    reasons = {k: r["rejection_reason"] for k, r in out.items()}
    assert reasons == {
        "A": "unknown_customer",
        "B": "unknown_content",
        "C": "non_positive_watch_duration",
        "D": None,
        "E": None,
        "F": "watch_duration_exceeds_tolerance",
        "G": "watch_duration_exceeds_tolerance",
        "H": "missing_required_field",
        "I": "missing_required_field",
        "J": "unknown_customer",
        "K": "unknown_customer",
        "L": "unknown_customer",
        "M": "watch_duration_exceeds_tolerance",
    }
    assert out["D"]["completion_ratio"] == pytest.approx(0.5)
    assert out["E"]["completion_ratio"] == 1.0
    assert out["F"]["completion_ratio"] is None
    assert out["D"]["plan_type"] == "Premium" and out["D"]["category"] == "Drama"


def test_known_master_row_with_null_attribute_is_not_unknown(spark):
    cat = [("M1", "Harbor", None, None, 2020)]
    m = check_masters(subscribers(spark), catalogue(spark, cat))
    rows = cleanse.classify_watch(watch_log(spark, [watch_row("A", watched_minutes=30.0)]), m).collect()
    assert rows[0]["rejection_reason"] is None
    # No duration: the ratio is capped at 1.0, as least() skips NULL.
    assert rows[0]["completion_ratio"] == 1.0


def test_latest_version_wins_before_validation(spark):
    rows = [
        watch_row("W1", watched_minutes=50.0, ingest_ts="2025-02-01 10:00:30"),
        watch_row("W1", watched_minutes=-1.0, ingest_ts="2025-02-01 10:05:00"),
    ]
    out = cleanse.classify_watch(watch_log(spark, rows), masters(spark)).collect()
    assert len(out) == 1
    assert out[0]["rejection_reason"] == "non_positive_watch_duration"


def test_ties_on_ingest_ts_break_on_remaining_columns(spark):
    rows = [
        watch_row("W1", customer_id="C2", watched_minutes=10.0),
        watch_row("W1", customer_id="C1", watched_minutes=20.0),
        watch_row("W1", customer_id=None, watched_minutes=30.0),
        watch_row("W1", customer_id="C1", watched_minutes=float("nan")),
        watch_row("W1", customer_id="C1", watched_minutes=None),
    ]
    for partitions in (1, 3, 5):
        out = watch_dedup(watch_log(spark, rows).repartition(partitions)).collect()
        assert len(out) == 1
        assert (out[0]["customer_id"], out[0]["watched_minutes"]) == ("C1", 20.0)


def test_null_ingest_ts_is_the_earliest_version(spark):
    rows = [
        watch_row("W1", watched_minutes=10.0, ingest_ts=None),
        watch_row("W1", watched_minutes=20.0, ingest_ts="2025-01-01 00:00:00"),
    ]
    assert [r["watched_minutes"] for r in watch_dedup(watch_log(spark, rows)).collect()] == [20.0]


def test_null_ids_are_kept_each_and_days_are_separate(spark):
    rows = [
        watch_row(None),
        watch_row(None),
        watch_row("W1", event_date=DAY),
        watch_row("W1", event_date=DAY + dt.timedelta(days=1)),
        watch_row("W1", event_date=DAY),
    ]
    out = watch_dedup(watch_log(spark, rows)).collect()
    assert sorted((r["event_id"] or "", r["event_date"]) for r in out) == [
        ("", DAY),
        ("", DAY),
        ("W1", DAY),
        ("W1", DAY + dt.timedelta(days=1)),
    ]


def test_null_id_is_quarantined_as_missing_field(spark):
    out = cleanse.classify_watch(watch_log(spark, [watch_row(None)]), masters(spark)).collect()
    assert out[0]["rejection_reason"] == "missing_required_field"


def test_search_rules(spark):
    out = classify_search(
        spark,
        [
            search_row("A", customer_id="C_UNKNOWN", query=None),
            search_row("B", query=None),
            search_row("C", query=""),
            search_row("D", query="   "),
            search_row("E", query="\t"),
            search_row("F", query="\u00a0"),
            search_row("G", result_content_id="M404", clicked=True),
            search_row("H", result_content_id="M404", clicked=False),
            search_row("I", result_content_id=None, clicked=True),
            search_row("J", result_content_id=None, clicked=None),
            search_row("K", search_ts=None),
        ],
    )
    reasons = {k: r["rejection_reason"] for k, r in out.items()}
    assert reasons == {
        "A": "unknown_customer",
        "B": "empty_query",
        "C": "empty_query",
        "D": "empty_query",
        "E": None,
        "F": None,
        "G": "clicked_result_not_found",
        "H": None,
        "I": "clicked_result_not_found",
        "J": None,
        "K": "missing_required_field",
    }
    assert out["H"]["result_category"] is None
    assert out["A"]["query"] is None


def test_search_dedup_orders_false_before_true(spark):
    rows = [search_row("Q1", clicked=True), search_row("Q1", clicked=False)]
    assert [r["clicked"] for r in search_dedup(search_log(spark, rows)).collect()] == [False]


def test_masters_with_repeated_keys_fail(spark):
    subs = [
        ("C1", "Ann", "Premium", 12, 19.99, "North", dt.date(2024, 1, 1), "active"),
        ("C1", "Ann", "Premium", 12, 19.99, "North", dt.date(2024, 1, 1), "active"),
    ]
    with pytest.raises(MasterDataError):
        check_masters(subscribers(spark, subs), catalogue(spark))


def test_missing_required_fields_fail_only_a_load(spark):
    subs = [("C1", "Ann", None, 12, 19.99, "North", dt.date(2024, 1, 1), "active")]
    check_masters(subscribers(spark, subs), catalogue(spark))
    with pytest.raises(MasterDataError):
        check_masters(subscribers(spark, subs), catalogue(spark), require_fields=True)


def test_master_data_violations(spark):
    subs = [
        ("C1", "Ann", "Premium", 12, 19.99, "North", dt.date(2024, 1, 1), "active"),
        ("C1", "Ann", None, 12, 19.99, "North", dt.date(2024, 1, 1), "active"),
        (None, "Cy", "Mobile", 1, 5.99, "South", dt.date(2024, 1, 1), "active"),
        ("c1", "Di", "Mobile", 1, 5.99, "South", dt.date(2024, 1, 1), "active"),
    ]
    cat = [("M1", "Harbor", "Drama", None, 2020), ("M2", "Canyon", "Action", 90, None)]
    found = {
        (r["master"], r["key"], r["violation"]): r["rows"]
        for r in master_data_violations(subscribers(spark, subs), catalogue(spark, cat)).collect()
    }
    assert found == {
        ("subscribers", "C1", "repeated_key"): 2,
        ("subscribers", "C1", "missing_required_field"): 1,
        ("subscribers", None, "missing_required_field"): 1,
        ("catalogue", "M1", "missing_required_field"): 1,
    }


def test_accepted_and_quarantined_partition_the_deduplicated_rows(spark, sf001):
    from audience_analytics.plans.tables import ServiceTables

    t = ServiceTables.read(spark, sf001)
    dedup = t.watch_dedup.count()
    assert t.watch_accepted.count() + t.watch_quarantine.count() == dedup
    ratios = [r["completion_ratio"] for r in t.watch_accepted.select("completion_ratio").collect()]
    assert all(r is not None and 0 < r <= 1.0 and not math.isnan(r) for r in ratios)
