"""Gold marts and the per-customer summaries behind the profile.

All marts read accepted rows of every loaded delivery day. Each is a grouped aggregation
with map-side partial aggregation, so a hot title or query is combined on the map side
before the shuffle. Distinct counts are exact; Spark expands them into a first
aggregation on (group, value), which also spreads a hot group over many tasks.

Rounding is half away from zero on the aggregate fixed to ten decimals (see
``round_half_up``); ``favorite_category`` compares sums at ten decimals for the same
reason, so summation order cannot flip a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.functions.columns import fixed10, normalize_query, round_half_up, utc_month

# Engagement segments on rounded lifetime watch minutes.
POWER_VIEWER_MINUTES = 500
REGULAR_VIEWER_MINUTES = 120
NO_ACTIVITY = "No activity"

CONTENT_KPIS = [
    "event_date",
    "content_id",
    "title",
    "category",
    "views",
    "unique_viewers",
    "watch_minutes",
    "completion_rate",
]
SEARCH_TRENDS = ["event_date", "query", "result_category", "searches", "clicks", "click_through_rate"]
MONTHLY_SEARCH_TRENDS = ["month", "query", "searches", "clicks"]


def _clicks() -> F.Column:
    """Clicked rows; NULL when every ``clicked`` of the group is NULL."""
    return F.sum(F.col("clicked").cast("bigint"))


def content_kpis(watch_accepted: DataFrame) -> DataFrame:
    """Per delivery day and watched title: views, distinct viewers, minutes, mean completion."""
    return (
        watch_accepted.groupBy("event_date", "content_id", "title", "category")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("customer_id").alias("unique_viewers"),
            round_half_up(F.sum("watched_minutes"), 2).alias("watch_minutes"),
            round_half_up(F.avg("completion_ratio"), 4).alias("completion_rate"),
        )
        .select(*CONTENT_KPIS)
    )


def search_trends(search_accepted: DataFrame) -> DataFrame:
    """Per delivery day, normalised query and result category: searches, clicks, click-through rate.

    The rate's denominator counts rows with a known ``clicked``; it is NULL when none is.
    """
    return (
        search_accepted.groupBy("event_date", normalize_query("query").alias("query"), "result_category")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            _clicks().alias("clicks"),
            round_half_up(F.avg(F.col("clicked").cast("double")), 4).alias("click_through_rate"),
        )
        .select(*SEARCH_TRENDS)
    )


def monthly_search_trends(search_accepted: DataFrame) -> DataFrame:
    """Per UTC month of ``search_ts`` (not the delivery day) and normalised query."""
    return (
        search_accepted.groupBy(utc_month("search_ts").alias("month"), normalize_query("query").alias("query"))
        .agg(F.count(F.lit(1)).alias("searches"), _clicks().alias("clicks"))
        .select(*MONTHLY_SEARCH_TRENDS)
    )


def search_month_parts(search_accepted: DataFrame) -> DataFrame:
    """Per delivery day, UTC month of ``search_ts`` and normalised query: searches and clicks.

    The monthly trends are sums of these parts over delivery days. The parts are grouped
    by delivery day, so a load can refresh them for the days it changed and reuse the rest.
    """
    return search_accepted.groupBy(
        "event_date", utc_month("search_ts").alias("month"), normalize_query("query").alias("query")
    ).agg(F.count(F.lit(1)).alias("searches"), _clicks().alias("clicks"))


def monthly_from_parts(parts: DataFrame) -> DataFrame:
    """Monthly search trends from day parts; clicks stay NULL when every part's clicks is."""
    return (
        parts.groupBy("month", "query")
        .agg(F.sum("searches").alias("searches"), F.sum("clicks").alias("clicks"))
        .select(*MONTHLY_SEARCH_TRENDS)
    )


def category_minutes(watch_accepted: DataFrame) -> DataFrame:
    """Lifetime watch minutes per customer and category, unrounded."""
    return watch_accepted.groupBy("customer_id", "category").agg(
        F.sum("watched_minutes").alias("category_watch_minutes")
    )


def favorite_category(category_minutes_df: DataFrame) -> DataFrame:
    """Each viewing customer's category with the most minutes; ties to the first in code-point order.

    The window partition holds one customer's categories, so its size is bounded by the
    number of categories whatever the customer's activity.
    """
    order = Window.partitionBy("customer_id").orderBy(
        fixed10("category_watch_minutes").desc(), F.col("category").asc_nulls_last()
    )
    return (
        category_minutes_df.withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") == 1)
        .select("customer_id", F.col("category").alias("favorite_category"))
    )


def watch_summary(watch_accepted: DataFrame) -> DataFrame:
    """Per customer: views, sessions, titles, minutes, mean completion and the last view."""
    return watch_accepted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("view_events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("content_id").alias("unique_titles"),
        round_half_up(F.sum("watched_minutes"), 2).alias("watch_minutes"),
        round_half_up(F.avg("completion_ratio"), 4).alias("avg_completion_rate"),
        F.max("event_ts").alias("last_watch_at"),
    )


def search_summary(search_accepted: DataFrame) -> DataFrame:
    """Per customer: searches, clicked searches (NULL ``clicked`` is not a click) and the last search."""
    return search_accepted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("clicked")).alias("search_clicks"),
        F.max("search_ts").alias("last_search_at"),
    )


def engagement_segment(rounded_minutes: F.Column) -> F.Column:
    return (
        F.when(rounded_minutes >= POWER_VIEWER_MINUTES, F.lit("Power viewer"))
        .when(rounded_minutes >= REGULAR_VIEWER_MINUTES, F.lit("Regular viewer"))
        .otherwise(F.lit("Light viewer"))
    )


def customer_profile(subscribers: DataFrame, watch_accepted: DataFrame, search_accepted: DataFrame) -> DataFrame:
    """One current row per subscriber with lifetime activity, favourite category and segment.

    Activity is aggregated per customer first and only then joined to the subscribers, so
    watch and search rows never fan out against each other. All three summaries come out
    of their aggregation hash-partitioned by ``customer_id``, which the left-join chain on
    that key reuses.
    """
    joined = (
        subscribers.join(watch_summary(watch_accepted), "customer_id", "left")
        .join(search_summary(search_accepted), "customer_id", "left")
        .join(favorite_category(category_minutes(watch_accepted)), "customer_id", "left")
    )
    watched = F.col("view_events").isNotNull()
    minutes = F.coalesce(F.col("watch_minutes"), F.lit(0.0))
    return joined.select(
        *subscribers.columns,
        F.coalesce(F.col("view_events"), F.lit(0)).alias("view_events"),
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("unique_titles"), F.lit(0)).alias("unique_titles"),
        minutes.alias("watch_minutes"),
        F.coalesce(F.col("avg_completion_rate"), F.lit(0.0)).alias("avg_completion_rate"),
        "last_watch_at",
        F.coalesce(F.col("searches"), F.lit(0)).alias("searches"),
        F.coalesce(F.col("search_clicks"), F.lit(0)).alias("search_clicks"),
        "last_search_at",
        F.when(watched, F.col("favorite_category")).otherwise(F.lit(NO_ACTIVITY)).alias("favorite_category"),
        engagement_segment(minutes).alias("engagement_segment"),
    )
