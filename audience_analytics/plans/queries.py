"""Query entry points: each takes a Spark session and a folder of service tables.

Every function reads the folder's tables (``subscribers``, ``catalogue``, ``watch_log``,
``search_log``, ``feed_lines``; one Parquet data set each) and returns a lazy DataFrame.
Queries that use the masters check them first and raise ``MasterDataError`` when a master
repeats a key. The load jobs (which write a lakehouse) live in ``plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.operators import affinity, approx, journeys, marts, quality, reporting
from audience_analytics.plans.tables import ServiceTables
from audience_analytics.sources import feed
from audience_analytics.sources.masters import master_data_violations as find_master_violations
from audience_analytics.sources.tables import (
    read_catalogue,
    read_event_logs,
    read_feed_lines,
    read_subscribers,
)
from audience_analytics.operators.dedup import search_dedup as dedup_searches
from audience_analytics.operators.dedup import watch_dedup as dedup_watches


def _tables(spark: SparkSession, root: str) -> ServiceTables:
    return ServiceTables.read(spark, root)


# -- feeds and landing ----------------------------------------------------------------


def watch_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the delivered watch CSV files, cells bound by position."""
    return feed.watch_feed_scan(read_feed_lines(spark, root))


def search_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the delivered search CSV files, cells bound by position."""
    return feed.search_feed_scan(read_feed_lines(spark, root))


def schema_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Header and cell check of every delivered file against the declared schema."""
    return feed.schema_contract_violations(read_feed_lines(spark, root))


def master_data_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys and incomplete rows of the two masters."""
    return find_master_violations(read_subscribers(spark, root), read_catalogue(spark, root))


# -- cleansing --------------------------------------------------------------------------


def watch_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each watch event per delivery day."""
    return dedup_watches(read_event_logs(spark, root).watch)


def search_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each search per delivery day."""
    return dedup_searches(read_event_logs(spark, root).search)


def watch_accepted(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).watch_accepted


def watch_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).watch_quarantine


def search_accepted(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).search_accepted


def search_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).search_quarantine


def required_field_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.required_field_quarantine(t.watch_quarantine, t.search_quarantine)


def redelivered_event_ids(spark: SparkSession, root: str) -> DataFrame:
    logs = read_event_logs(spark, root)
    return quality.redelivered_event_ids(logs.watch, logs.search)


# -- marts ------------------------------------------------------------------------------


def content_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).content_kpis


def search_trends(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).search_trends


def monthly_search_trends(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).monthly_search_trends


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).customer_profile


def category_minutes(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_minutes(_tables(spark, root).watch_accepted)


def favorite_category(spark: SparkSession, root: str) -> DataFrame:
    return marts.favorite_category(marts.category_minutes(_tables(spark, root).watch_accepted))


def watch_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.watch_summary(_tables(spark, root).watch_accepted)


def search_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.search_summary(_tables(spark, root).search_accepted)


# -- quality ----------------------------------------------------------------------------


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.stage_counts(t.logs.watch, t.watch_classified, t.logs.search, t.search_classified)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    stages = quality.stage_counts(t.logs.watch, t.watch_classified, t.logs.search, t.search_classified)
    return quality.quality_checks(stages, quality.mart_row_counts(t.marts()))


def quarantine_triage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.quarantine_triage(t.watch_quarantine, t.search_quarantine)


def unknown_reference_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.unknown_reference_keys(t.watch_quarantine, t.search_quarantine)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.late_arrival_profile(t.watch_accepted, t.search_accepted)


def query_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.query_spelling_variants(_tables(spark, root).search_accepted)


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.reconciliation_totals(
        t.content_kpis, t.customer_profile, t.search_trends, t.monthly_search_trends, t.watch_accepted, t.search_accepted
    )


# -- dashboard measures and views ------------------------------------------------------


def content_measures(spark: SparkSession, root: str) -> DataFrame:
    return reporting.content_measures(_tables(spark, root).content_kpis)


def customer_measures(spark: SparkSession, root: str) -> DataFrame:
    return reporting.customer_measures(_tables(spark, root).customer_profile)


def search_measures(spark: SparkSession, root: str) -> DataFrame:
    return reporting.search_measures(_tables(spark, root).search_trends)


def category_watch_share(spark: SparkSession, root: str) -> DataFrame:
    return reporting.category_watch_share(_tables(spark, root).content_kpis)


def top_titles_by_minutes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reporting.top_titles_by_minutes(_tables(spark, root).content_kpis, k)


def daily_watch_hours(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_watch_hours(_tables(spark, root).content_kpis)


def title_completion_scatter(spark: SparkSession, root: str) -> DataFrame:
    return reporting.title_completion_scatter(_tables(spark, root).content_kpis)


def plan_contract_segments(spark: SparkSession, root: str) -> DataFrame:
    return reporting.segments(_tables(spark, root).customer_profile, ["plan_type", "contract_months"])


def engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    return reporting.segments(_tables(spark, root).customer_profile, ["engagement_segment"])


def favorite_category_segments(spark: SparkSession, root: str) -> DataFrame:
    return reporting.segments(_tables(spark, root).customer_profile, ["favorite_category"])


def region_segments(spark: SparkSession, root: str) -> DataFrame:
    return reporting.segments(_tables(spark, root).customer_profile, ["region"])


def top_queries(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reporting.top_queries(_tables(spark, root).search_trends, k)


def zero_result_queries(spark: SparkSession, root: str) -> DataFrame:
    return reporting.zero_result_queries(_tables(spark, root).search_trends)


def monthly_query_shift(spark: SparkSession, root: str) -> DataFrame:
    return reporting.monthly_query_shift(_tables(spark, root).monthly_search_trends)


def title_momentum(spark: SparkSession, root: str) -> DataFrame:
    return reporting.title_momentum(_tables(spark, root).content_kpis)


def category_momentum(spark: SparkSession, root: str) -> DataFrame:
    return reporting.category_momentum(_tables(spark, root).content_kpis)


def device_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reporting.device_engagement(_tables(spark, root).watch_accepted)


def daily_new_viewers(spark: SparkSession, root: str) -> DataFrame:
    return reporting.daily_new_viewers(_tables(spark, root).watch_accepted)


# -- approximate summaries --------------------------------------------------------------


def approx_unique_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_viewers(_tables(spark, root).watch_accepted)


def approx_watch_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_watch_minutes_quantiles(_tables(spark, root).watch_accepted)


def approx_top_queries(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_queries(_tables(spark, root).search_accepted)


# -- audiences and journeys -------------------------------------------------------------


def related_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each title, the ``k`` titles most watched by the same people."""
    return affinity.related_titles(_tables(spark, root).watch_accepted, k)


def title_recommendations(spark: SparkSession, root: str, k: int = 10, until: dt.date | None = None) -> DataFrame:
    """Titles to recommend to each viewer, learned from the days up to ``until``.

    The default leaves out the last seven days, on which the recommendations can be judged.
    """
    tables = _tables(spark, root)
    until = until or tables.logs.watch.agg(F.max("event_date")).first()[0] - dt.timedelta(days=7)
    return affinity.recommend_titles(tables.watch_accepted.where(F.col("event_date") <= until), tables.catalogue, k)


def search_to_watch_conversion(spark: SparkSession, root: str, hours: float = 24) -> DataFrame:
    """Per query, how often a clicked search leads the customer to watch the clicked title."""
    tables = _tables(spark, root)
    return journeys.search_to_watch_conversion(tables.search_accepted, tables.watch_accepted, hours)


def catalogue_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Queries without a result, split by whether the catalogue has a title with their words."""
    tables = _tables(spark, root)
    return journeys.catalogue_gaps(tables.search_accepted, tables.catalogue)


def title_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of a title's viewers who watch it again on the next delivery day."""
    tables = _tables(spark, root)
    return journeys.title_retention(tables.watch_accepted, tables.logs.watch)
