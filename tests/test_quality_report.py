"""The per-day quality report against the stage counts and mart sizes stated in SQL."""

from __future__ import annotations

import datetime as dt

from audience_analytics.plans import duckdb_sql, jobs
from helpers import duckdb_rows

REPORT_BASIS = duckdb_sql.with_cleansed_ctes(
    """
SELECT s.event_date, s.dataset, s.raw, s.deduplicated, s.duplicates, s.accepted, s.quarantined,
       (SELECT count(*) FROM customer_profile) AS profiles,
       (SELECT count(*) FROM content_kpis) AS kpis,
       (SELECT count(*) FROM search_trends) AS trends,
       (SELECT count(*) FROM monthly_search_trends) AS monthly
FROM stage_counts s
"""
)


def test_quality_report_rows(spark, sf001):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(minutes=1)
    report = {r["event_date"]: r for r in jobs.quality_report(spark, sf001, profile="nightly").collect()}
    _, basis = duckdb_rows(sf001, REPORT_BASIS)
    days = {row[0] for row in basis}
    assert set(report) == days
    for day, dataset, raw, dedup, dups, acc, quar, profiles, kpis, trends, monthly in basis:
        r = report[day]
        assert r["profile"] == "nightly" and r["generated_at"] >= before
        assert tuple(r[dataset]) == (raw, dedup, acc, quar)
        assert tuple(r["gold"]) == (profiles, kpis, trends, monthly)
        assert r["assertions"][f"{dataset}_reconciles"] == (raw == dedup + dups)
        assert r["assertions"][f"{dataset}_classification_reconciles"] == (dedup == acc + quar)
    for r in report.values():
        assert len(r["assertions"]) == 8
        assert r["status"] == ("PASS" if all(r["assertions"].values()) else "FAIL")
