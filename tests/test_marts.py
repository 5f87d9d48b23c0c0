"""Marts and reporting views on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from audience_analytics.operators import cleanse, marts, reporting
from builders import DAY, masters, search_log, search_row, subscribers, watch_log, watch_row


def accepted_searches(spark, rows):
    return cleanse.search_accepted(cleanse.classify_search(search_log(spark, rows), masters(spark)))


def accepted_watches(spark, rows):
    return cleanse.watch_accepted(cleanse.classify_watch(watch_log(spark, rows), masters(spark)))


def test_query_normalisation_groups_only_outer_spaces_and_case(spark):
    rows = [
        search_row("1", query=" New Drama "),
        search_row("2", query="new drama"),
        search_row("3", query="new  drama"),
        search_row("4", query="new\u00a0drama"),
        search_row("5", query="NEW DRAMA\t"),
    ]
    trends = {r["query"]: r["searches"] for r in marts.search_trends(accepted_searches(spark, rows)).collect()}
    assert trends == {"new drama": 2, "new  drama": 1, "new\u00a0drama": 1, "new drama\t": 1}


def test_clicks_and_rate_with_null_clicked(spark):
    rows = [
        search_row("1", clicked=True, result_content_id="M1"),
        search_row("2", clicked=False, result_content_id="M1"),
        search_row("3", clicked=None, result_content_id="M1"),
        search_row("4", clicked=None, result_content_id=None, query="other"),
    ]
    out = {r["query"]: r for r in marts.search_trends(accepted_searches(spark, rows)).collect()}
    assert (out["harbor"]["searches"], out["harbor"]["clicks"], out["harbor"]["click_through_rate"]) == (3, 1, 0.5)
    assert (out["other"]["searches"], out["other"]["clicks"], out["other"]["click_through_rate"]) == (1, None, None)
    summary = marts.search_summary(accepted_searches(spark, rows)).collect()[0]
    assert (summary["searches"], summary["search_clicks"]) == (4, 1)


def test_month_follows_the_search_time_not_the_delivery_day(spark):
    rows = [search_row("1", search_ts="2025-01-31 23:59:59", event_date=dt.date(2025, 2, 1))]
    acc = accepted_searches(spark, rows)
    assert [(r["event_date"], r["query"]) for r in marts.search_trends(acc).collect()] == [(dt.date(2025, 2, 1), "harbor")]
    assert [r["month"] for r in marts.monthly_search_trends(acc).collect()] == ["2025-01"]


def test_content_kpis_rounding_and_distincts(spark):
    rows = [
        watch_row("1", customer_id="C1", watched_minutes=10.005),
        watch_row("2", customer_id="C1", watched_minutes=20.0),
        watch_row("3", customer_id="C2", watched_minutes=30.0),
    ]
    kpi = marts.content_kpis(accepted_watches(spark, rows)).collect()[0]
    assert (kpi["views"], kpi["unique_viewers"]) == (3, 2)
    assert kpi["watch_minutes"] == 60.01
    assert kpi["completion_rate"] == pytest.approx(0.2, abs=1e-12)


def test_favorite_category_ties_go_to_the_first_name(spark):
    rows = [
        watch_row("1", content_id="M1", watched_minutes=30.0),
        watch_row("2", content_id="M2", watched_minutes=30.0),
        watch_row("3", content_id="M3", watched_minutes=10.0),
    ]
    fav = marts.favorite_category(marts.category_minutes(accepted_watches(spark, rows))).collect()
    assert [(r["customer_id"], r["favorite_category"]) for r in fav] == [("C1", "Action")]


def test_favorite_category_ignores_summation_noise(spark):
    # 0.1 + 0.2 sums to 0.30000000000000004 in binary floating point; it still ties 0.3.
    rows = [
        watch_row("1", content_id="M1", watched_minutes=0.1),
        watch_row("2", content_id="M1", watched_minutes=0.2),
        watch_row("3", content_id="M2", watched_minutes=0.3),
    ]
    fav = marts.favorite_category(marts.category_minutes(accepted_watches(spark, rows))).collect()
    assert fav[0]["favorite_category"] == "Action"


@pytest.mark.parametrize(
    "minutes, segment",
    [(119.99, "Light viewer"), (119.996, "Regular viewer"), (499.99, "Regular viewer"), (500.0, "Power viewer")],
)
def test_engagement_segment_uses_rounded_minutes(spark, minutes, segment):
    cat = [("M9", "Long", "Drama", 1000, 2020)]
    m = masters(spark, cat=cat)
    watch = cleanse.watch_accepted(
        cleanse.classify_watch(watch_log(spark, [watch_row("1", content_id="M9", watched_minutes=minutes)]), m)
    )
    profile = marts.customer_profile(m.subscribers, watch, accepted_searches(spark, [search_row("1")]))
    row = {r["customer_id"]: r for r in profile.collect()}["C1"]
    assert row["engagement_segment"] == segment


def test_inactive_customers_get_defaults(spark):
    m = masters(spark)
    profile = marts.customer_profile(
        m.subscribers, accepted_watches(spark, [watch_row("1")]), accepted_searches(spark, [search_row("1")])
    )
    rows = {r["customer_id"]: r for r in profile.collect()}
    assert len(rows) == 3
    idle = rows["C2"]
    assert (idle["view_events"], idle["sessions"], idle["unique_titles"], idle["searches"], idle["search_clicks"]) == (
        0,
        0,
        0,
        0,
        0,
    )
    assert (idle["watch_minutes"], idle["avg_completion_rate"]) == (0.0, 0.0)
    assert idle["favorite_category"] == "No activity" and idle["engagement_segment"] == "Light viewer"
    assert idle["last_watch_at"] is None and idle["last_search_at"] is None
    assert rows["C3"]["full_name"] is None
    assert rows["C1"]["view_events"] == 1 and rows["C1"]["favorite_category"] == "Drama"


def test_momentum_fills_absent_months_with_zero(spark):
    kpis = spark.createDataFrame(
        [
            (dt.date(2025, 1, 5), "M1", "t", "Drama", 1, 1, 10.0, 1.0),
            (dt.date(2025, 3, 5), "M1", "t", "Drama", 1, 1, 30.0, 1.0),
            (dt.date(2025, 3, 6), "M2", "u", "Kids", 1, 1, 5.0, 1.0),
        ],
        "event_date date, content_id string, title string, category string, views bigint, "
        "unique_viewers bigint, watch_minutes double, completion_rate double",
    )
    out = {(r["month"], r["content_id"]): r for r in reporting.title_momentum(kpis).collect()}
    assert len(out) == 6
    m1 = [(out[(m, "M1")]["value"], out[(m, "M1")]["previous"], out[(m, "M1")]["pct"]) for m in ("2025-01", "2025-02", "2025-03")]
    assert m1 == [(10.0, None, None), (0.0, 10.0, -1.0), (30.0, 0.0, None)]
    assert out[("2025-03", "M2")]["change"] == 5.0


def test_top_k_ranks_ties_by_key(spark):
    trends = spark.createDataFrame(
        [(DAY, "b", None, 5, 1, 0.2), (DAY, "a", None, 5, None, None), (DAY, "c", "Drama", 9, 2, 0.2)],
        "event_date date, query string, result_category string, searches bigint, clicks bigint, click_through_rate double",
    )
    top = [(r["rank"], r["query"], r["clicks"]) for r in reporting.top_queries(trends, 2).collect()]
    assert top == [(1, "c", 2), (2, "a", 0)]


def test_subscribers_fixture_is_checked(spark):
    assert subscribers(spark).count() == 3


def test_momentum_of_nothing_is_empty(spark):
    kpis = spark.createDataFrame(
        [],
        "event_date date, content_id string, title string, category string, views bigint, "
        "unique_viewers bigint, watch_minutes double, completion_rate double",
    )
    out = reporting.category_momentum(kpis)
    assert out.columns == ["month", "category", "value", "previous", "change", "pct"]
    assert out.count() == 0
