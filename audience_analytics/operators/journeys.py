"""What viewers do next: from a search to a view, from one day to the next, within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_analytics.functions.columns import normalize_query

WORD = r"[\p{L}\p{M}\p{N}]+"


def search_to_watch_conversion(search_accepted: DataFrame, watch_accepted: DataFrame, hours: float = 24) -> DataFrame:
    """Per query, how many clicked searches led to a view of the clicked title within ``hours``.

    Clicks and views of a customer and title are put in one order by time, and each click looks
    at the next view only. Time is cut into stretches of ``hours``; views are also filed under
    the stretch before, so a busy customer and title is spread over many tasks.
    """
    span = int(hours * 3600 * 1_000_000)
    clicks = search_accepted.where("clicked").select(
        "customer_id",
        F.col("result_content_id").alias("content_id"),
        normalize_query("query").alias("query"),
        F.unix_micros("search_ts").alias("at"),
        F.lit(None).cast("long").alias("viewed_at"),
    )
    clicks = clicks.withColumn("stretch", F.floor(F.col("at") / span))
    views = watch_accepted.select(
        "customer_id", "content_id", F.lit(None).cast("string").alias("query"), F.unix_micros("event_ts").alias("at")
    ).distinct()
    own = F.floor(F.col("at") / span)
    views = views.withColumn("viewed_at", F.col("at")).withColumn("stretch", F.explode(F.array(own - 1, own)))
    # Latest first, and at the same time views first: the last view seen is the next one after a click.
    backwards = Window.partitionBy("customer_id", "content_id", "stretch").orderBy(F.col("at").desc(), F.col("viewed_at").desc_nulls_last())
    following = F.last("viewed_at", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = clicks.unionByName(views).withColumn("next_view", following).where("viewed_at IS NULL")
    return joined.groupBy("query").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("next_view") - F.col("at") <= span).alias("conversions")
    ).withColumn("conversion_rate", F.col("conversions") / F.col("clicks"))


def words(text: str) -> F.Column:
    """The distinct words of a text in lower case: runs of letters, combining marks and numbers."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD), F.lit(0)))


def catalogue_gaps(search_accepted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Queries that found no title at least once, and how many titles hold all of their words.

    Zero ``matching_titles`` is a gap in the catalogue; otherwise the search missed a title. A
    query meets only the titles that hold the rarest of its words.
    """
    queries = (
        search_accepted.groupBy(normalize_query("query").alias("query"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("result_category").isNull()).alias("no_result_searches"))
        .where("no_result_searches > 0")
    )
    titles = catalogue.select("content_id", words("title").alias("title_words"))
    index = titles.select(F.explode("title_words").alias("word"), "title_words")
    frequency = index.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    asked = queries.select("query", words("query").alias("query_words"))
    rarest = (
        asked.select("query", "query_words", F.explode("query_words").alias("word"))
        .join(frequency, "word", "left")
        .groupBy("query")
        .agg(F.min_by("word", F.coalesce("titles", F.lit(0))).alias("word"), F.first("query_words").alias("query_words"))
    )
    held = F.size(F.array_except("query_words", "title_words")) == 0
    matches = rarest.join(index, "word").where(held).groupBy("query").agg(F.count(F.lit(1)).alias("matching_titles"))
    return queries.join(matches, "query", "left").fillna(0, ["matching_titles"])


def title_retention(watch_accepted: DataFrame, watch_log: DataFrame) -> DataFrame:
    """Per title and delivery day, the share of the day before's viewers who watched it again.

    A playback that was delivered on both days is no return. Only days with deliveries count.
    """
    deliveries = Window.partitionBy("event_id").orderBy("event_date")
    repeated = F.coalesce(F.lag("event_date").over(deliveries) == F.date_sub("event_date", 1), F.lit(False))
    views = watch_accepted.select("event_date", "content_id", "customer_id", (~repeated).alias("counts"))
    # Each view is a return on its own day, if it counts, and makes a former viewer on the next.
    roles = F.array(
        F.struct("event_date", F.lit(False).alias("former"), F.col("counts").alias("returned")),
        F.struct(F.date_add("event_date", 1).alias("event_date"), F.lit(True).alias("former"), F.lit(False).alias("returned")),
    )
    viewers = (
        views.select("content_id", "customer_id", F.inline(roles))
        .groupBy("event_date", "content_id", "customer_id")
        .agg(F.bool_or("former").alias("former"), F.bool_or("returned").alias("returned"))
        .where("former")
    )
    days = watch_log.select("event_date").distinct()
    return (
        viewers.join(days, "event_date", "left_semi")
        .groupBy("event_date", "content_id")
        .agg(F.count(F.lit(1)).alias("previous_viewers"), F.count_if("returned").alias("returning_viewers"))
        .withColumn("retention", F.col("returning_viewers") / F.col("previous_viewers"))
    )


def session_engagement(watch_accepted: DataFrame) -> DataFrame:
    """Titles and minutes of each viewing session on each device, whatever days it was delivered on."""
    by_title = watch_accepted.groupBy("customer_id", "session_id", "device", "content_id").agg(F.sum("watched_minutes").alias("minutes"))
    return by_title.groupBy("customer_id", "session_id", "device").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("minutes").alias("watch_minutes")
    )


def session_medians(sessions: DataFrame) -> DataFrame:
    """Exact median minutes and titles per session for each device.

    Equal values are counted first, so a device costs one row for each distinct value.
    """

    def median(column: str) -> DataFrame:
        counted = sessions.groupBy("device", column).agg(F.count(F.lit(1)).alias("n"))
        return counted.groupBy("device").agg(F.percentile(column, 0.5, F.col("n")).alias(f"median_{column}"))

    titles = median("titles").withColumnRenamed("device", "of_device")
    return median("watch_minutes").join(titles, F.col("device").eqNullSafe(F.col("of_device"))).drop("of_device")
