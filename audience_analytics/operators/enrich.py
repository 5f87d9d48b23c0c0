"""Enrichment of events with subscriber and catalogue attributes.

Both joins are left outer equi-joins: every event is kept, with NULL attributes where no
master row matches. Keys match exactly (case and spaces matter) and a NULL key never
matches. A marker column on the master side tells "no match" apart from a matching master
row whose attribute happens to be NULL.

Join strategy: the choice is Spark's. It broadcasts a master only under its size threshold
(estimated from the files, and re-checked by adaptive execution on the actual shuffle
output) and otherwise uses a sort-merge join with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_analytics.sources.masters import Masters

CUSTOMER_KNOWN = "__customer_known"
CONTENT_KNOWN = "__content_known"


def enrich_watch(watch: DataFrame, masters: Masters) -> DataFrame:
    """Add ``plan_type``, ``region``, ``title``, ``category``, ``duration_minutes`` and match markers."""
    subscribers = masters.subscribers.select("customer_id", "plan_type", "region", F.lit(True).alias(CUSTOMER_KNOWN))
    catalogue = masters.catalogue.select(
        "content_id", "title", "category", "duration_minutes", F.lit(True).alias(CONTENT_KNOWN)
    )
    return watch.join(subscribers, "customer_id", "left").join(catalogue, "content_id", "left")


def enrich_search(search: DataFrame, masters: Masters) -> DataFrame:
    """Add ``plan_type``, ``region``, ``result_category`` (category of the result title) and a marker."""
    subscribers = masters.subscribers.select("customer_id", "plan_type", "region", F.lit(True).alias(CUSTOMER_KNOWN))
    results = masters.catalogue.select(
        F.col("content_id").alias("result_content_id"), F.col("category").alias("result_category")
    )
    return search.join(subscribers, "customer_id", "left").join(results, "result_content_id", "left")
