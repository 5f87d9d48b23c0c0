"""Bounded-error summaries for very large logs.

* Distinct viewers per title and day with HyperLogLog++ (``approx_count_distinct``):
  fixed-size sketches merge on the map side, so a hot title costs one sketch per task
  rather than a shuffle of every (title, viewer) pair.
* Watch-minute quantiles with Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is at most ``1 / accuracy``; the values
  returned are values of the group.
* Heavy-hitter queries: a grouped count with map-side combining, which keeps one
  partial count per distinct query and task; the reported counts are exact, which is
  within any error bound, and only queries at or above the share threshold are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.functions.columns import normalize_query

# Relative standard deviation of the distinct-count sketch; 10% error is five of these.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_unique_viewers(watch_accepted: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact views and estimated distinct viewers per delivery day and title.

    The estimate is clamped to ``[1, views]``, bounds that the exact count also obeys.
    """
    grouped = watch_accepted.groupBy("event_date", "content_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("customer_id", rsd).alias("estimate"),
    )
    return grouped.select(
        "event_date",
        "content_id",
        "views",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("views")).cast("bigint").alias("approx_unique_viewers"),
    )


def approx_watch_minutes_quantiles(watch_accepted: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact row count and approximate p50, p90, p99 of watched minutes."""
    q = F.percentile_approx("watched_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        watch_accepted.groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_queries(search_accepted: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Normalised queries holding at least ``share`` of accepted searches, with their counts."""
    counts = search_accepted.groupBy(normalize_query("query").alias("query")).agg(
        F.count(F.lit(1)).alias("est_searches")
    )
    total = search_accepted.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_searches") >= F.lit(share) * total)
