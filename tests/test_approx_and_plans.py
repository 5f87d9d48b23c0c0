"""Bounded-error summaries against exact answers, and properties of the physical plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from audience_analytics.functions.columns import normalize_query
from audience_analytics.plans import queries
from audience_analytics.plans.tables import ServiceTables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return ServiceTables.read(spark, sf001)


def test_approx_unique_viewers_error_bound(spark, tables):
    from audience_analytics.operators import approx

    est = approx.approx_unique_viewers(tables.watch_accepted)
    exact = tables.content_kpis.select("event_date", "content_id", "views", "unique_viewers")
    rows = est.join(exact, ["event_date", "content_id"], "full").collect()
    assert rows and all(r["unique_viewers"] is not None and r["approx_unique_viewers"] is not None for r in rows)
    for r in rows:
        allowed = max(0.1 * r["unique_viewers"], 2)
        assert abs(r["approx_unique_viewers"] - r["unique_viewers"]) <= allowed
        assert 1 <= r["approx_unique_viewers"] <= r["views"]


def test_approx_quantiles_rank_error(spark, tables):
    from audience_analytics.operators import approx

    est = {r["category"]: r for r in approx.approx_watch_minutes_quantiles(tables.watch_accepted).collect()}
    values: dict = {}
    for r in tables.watch_accepted.select("category", "watched_minutes").collect():
        values.setdefault(r["category"], []).append(r["watched_minutes"])
    assert set(est) == set(values)
    for category, xs in values.items():
        n = len(xs)
        assert est[category]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[category][col]
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * n


def test_approx_top_queries_heavy_hitters(spark, tables):
    from audience_analytics.operators import approx

    acc = tables.search_accepted
    n = acc.count()
    exact = {r["q"]: r["c"] for r in acc.groupBy(normalize_query("query").alias("q")).agg(F.count("*").alias("c")).collect()}
    got = {r["query"]: r["est_searches"] for r in approx.approx_top_queries(acc).collect()}
    for q, c in exact.items():
        if c >= 0.01 * n:
            assert q in got
    for q, c in got.items():
        assert exact[q] >= 0.005 * n and abs(c - exact[q]) <= 0.005 * n


def test_results_survive_repartitioning(spark, sf001):
    base = sorted(map(repr, queries.content_kpis(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(repr, queries.content_kpis(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_invariants_hold(spark, sf001):
    rows = {r["invariant"]: r for r in queries.mart_reconciliation(spark, sf001).collect()}
    assert len(rows) == 6 and all(r["holds"] for r in rows.values())
    assert all(r["passed"] for r in queries.quality_checks(spark, sf001).collect())


PLAN_QUERIES = [
    "watch_accepted",
    "search_accepted",
    "content_kpis",
    "search_trends",
    "monthly_search_trends",
    "customer_profile",
    "stage_counts",
    "schema_contract_violations",
    "category_watch_share",
    "title_momentum",
    "top_queries",
    "approx_top_queries",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = getattr(queries, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert banned not in plan, f"{name} plan contains {banned}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = queries.search_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    subscriber_scans = [line for line in plan.splitlines() if "subscribers.parquet" in line]
    assert subscriber_scans and all("full_name" not in line for line in subscriber_scans)


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    plan = queries.watch_dedup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_nan_free_ratios(tables):
    ratios = [r[0] for r in tables.watch_accepted.select("completion_ratio").collect()]
    assert not any(math.isnan(x) for x in ratios)
