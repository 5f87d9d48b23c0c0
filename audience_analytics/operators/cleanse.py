"""The cleansing path: deduplicate, enrich, classify, split.

``classify_watch`` / ``classify_search`` produce one row per deduplicated event with the
enrichment columns and a ``rejection_reason`` (NULL when accepted). Accepted and
quarantined rows are two filters of that one frame, so they are disjoint and together
equal the deduplicated rows. Loads write the classified frame once, partitioned by
delivery day; the query functions read either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.functions.columns import completion_ratio
from audience_analytics.operators.dedup import search_dedup, watch_dedup
from audience_analytics.operators.enrich import (
    enrich_search,
    enrich_watch,
)
from audience_analytics.operators.rules import WATCH_TOLERANCE, first_broken, search_rules, watch_rules
from audience_analytics.sources.masters import Masters

WATCH_COLUMNS = [
    "event_id",
    "customer_id",
    "content_id",
    "session_id",
    "event_ts",
    "device",
    "watched_minutes",
    "ingest_ts",
    "event_date",
]
SEARCH_COLUMNS = [
    "search_id",
    "customer_id",
    "query",
    "result_content_id",
    "clicked",
    "search_ts",
    "device",
    "ingest_ts",
    "event_date",
]
WATCH_ENRICHMENT = ["plan_type", "region", "title", "category", "duration_minutes"]
SEARCH_ENRICHMENT = ["plan_type", "region", "result_category"]

WATCH_CLASSIFIED = WATCH_COLUMNS + WATCH_ENRICHMENT + ["completion_ratio", "rejection_reason"]
SEARCH_CLASSIFIED = SEARCH_COLUMNS + SEARCH_ENRICHMENT + ["rejection_reason"]

WATCH_ACCEPTED = WATCH_COLUMNS + WATCH_ENRICHMENT + ["completion_ratio"]
WATCH_QUARANTINE = WATCH_COLUMNS + WATCH_ENRICHMENT + ["rejection_reason"]
SEARCH_ACCEPTED = SEARCH_COLUMNS + SEARCH_ENRICHMENT
SEARCH_QUARANTINE = SEARCH_COLUMNS + SEARCH_ENRICHMENT + ["rejection_reason"]


def classify_watch_dedup(
    dedup: DataFrame,
    masters: Masters,
    *,
    tolerance: float = WATCH_TOLERANCE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Enrich and classify already-deduplicated watch events.

    ``carry`` names extra input columns to keep after the classified columns.
    """
    reason = first_broken(watch_rules(tolerance))
    return (
        enrich_watch(dedup, masters)
        .withColumn("rejection_reason", reason)
        .withColumn(
            "completion_ratio",
            F.when(
                F.col("rejection_reason").isNull(), completion_ratio("watched_minutes", "duration_minutes")
            ),
        )
        .select(*WATCH_CLASSIFIED, *carry)
    )


def classify_search_dedup(
    dedup: DataFrame,
    masters: Masters,
    *,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Enrich and classify already-deduplicated searches (``carry`` as for watch events)."""
    return (
        enrich_search(dedup, masters)
        .withColumn("rejection_reason", first_broken(search_rules()))
        .select(*SEARCH_CLASSIFIED, *carry)
    )


def classify_watch(watch_log: DataFrame, masters: Masters, **options) -> DataFrame:
    """Deduplicate, enrich and classify raw watch rows."""
    return classify_watch_dedup(watch_dedup(watch_log), masters, **options)


def classify_search(search_log: DataFrame, masters: Masters, **options) -> DataFrame:
    """Deduplicate, enrich and classify raw search rows."""
    return classify_search_dedup(search_dedup(search_log), masters, **options)


def accepted(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNull()).select(*columns)


def quarantined(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("rejection_reason").isNotNull()).select(*columns)


def watch_accepted(classified: DataFrame) -> DataFrame:
    return accepted(classified, WATCH_ACCEPTED)


def watch_quarantine(classified: DataFrame) -> DataFrame:
    return quarantined(classified, WATCH_QUARANTINE)


def search_accepted(classified: DataFrame) -> DataFrame:
    return accepted(classified, SEARCH_ACCEPTED)


def search_quarantine(classified: DataFrame) -> DataFrame:
    return quarantined(classified, SEARCH_QUARANTINE)
