"""Latest-version deduplication of delivered events.

A log may deliver an event more than once within a day: exact copies, or newer versions
that supersede older ones. Within each (delivery day, event ID) the version with the
latest ``ingest_ts`` wins (a NULL ``ingest_ts`` is the earliest); versions tied on
``ingest_ts`` are ordered by their remaining columns, smallest first with NULLs after
values, so the winner is the same under any partitioning and on every rerun. An ID
delivered on two days is kept once per day. Rows without an ID are kept, each as it is.

Plan: ``row_number() == 1`` over (day, ID). Spark turns this into a window group limit
that already keeps one row per group on the map side, before the shuffle, so a group of
copies holding a large share of the rows costs one row per map task in the exchange.
Rows with a NULL ID get a unique surrogate partition so they neither collapse nor pile
up in a single window partition. The surrogate comes from ``monotonically_increasing_id``,
whose value is fixed by the input partition and the row's position in it; a retried scan
task reproduces it, and it only keeps apart rows that are all kept anyway, so a lost
executor cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "event_date"
VERSION = "ingest_ts"

# Tie-break columns after the version timestamp, in priority order.
WATCH_TIE_BREAK = ["customer_id", "content_id", "session_id", "event_ts", "device", "watched_minutes"]
SEARCH_TIE_BREAK = ["customer_id", "query", "result_content_id", "clicked", "search_ts", "device"]


def version_order(tie_break: list[str], version: str = VERSION) -> list[Column]:
    """Sort order that puts the winning version first."""
    return [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def keep_latest(
    df: DataFrame,
    id_col: str,
    tie_break: list[str],
    *,
    day_col: str = DAY,
    version: str = VERSION,
) -> DataFrame:
    """One row per (``day_col``, ``id_col``): the latest version; NULL-ID rows all kept."""
    surrogate = "__null_id_row"
    rank = "__version_rank"
    window = Window.partitionBy(day_col, id_col, surrogate).orderBy(*version_order(tie_break, version))
    return (
        df.withColumn(surrogate, F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()))
        .withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) == 1)
        .drop(surrogate, rank)
    )


def watch_dedup(watch_log: DataFrame) -> DataFrame:
    """Latest delivered version of each watch event per delivery day."""
    return keep_latest(watch_log, "event_id", WATCH_TIE_BREAK)


def search_dedup(search_log: DataFrame) -> DataFrame:
    """Latest delivered version of each search per delivery day."""
    return keep_latest(search_log, "search_id", SEARCH_TIE_BREAK)


def duplicate_counts(log: DataFrame, id_col: str, *, day_col: str = DAY) -> DataFrame:
    """Per delivery day: ``raw`` rows and ``duplicates``, the rows that lose deduplication.

    Counted from the raw rows alone, independently of the deduplicated output, so that
    ``raw = deduplicated + duplicates`` is a real check. One aggregation with map-side
    partial counts: per (day, ID) count, then per day sum.
    """
    per_id = log.groupBy(day_col, id_col).agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(day_col).agg(
        F.sum("n").alias("raw"),
        F.sum(F.when(F.col(id_col).isNotNull(), F.col("n") - 1).otherwise(F.lit(0))).alias("duplicates"),
    )
