"""Small literal tables for operator tests.

Names, IDs and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from audience_analytics import schemas
from audience_analytics.sources.masters import check_masters

DAY = dt.date(2025, 2, 1)


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM:SS`` (tests run with TZ=UTC)."""
    return dt.datetime.fromisoformat(text)


def subscribers(spark, rows=None):
    rows = rows or [
        ("C1", "Ann", "Premium", 12, 19.99, "North", dt.date(2024, 1, 1), "active"),
        ("C2", "Bo", "Mobile", 1, 5.99, "South", dt.date(2024, 2, 1), "paused"),
        ("C3", None, "Standard", 6, None, "East", dt.date(2024, 3, 1), "active"),
    ]
    return spark.createDataFrame(rows, schemas.SUBSCRIBERS)


def catalogue(spark, rows=None):
    rows = rows or [
        ("M1", "Harbor", "Drama", 100, 2020),
        ("M2", "Canyon", "Action", 100, None),
        ("M3", "Meadow", "Kids", 40, 2019),
    ]
    return spark.createDataFrame(rows, schemas.CATALOGUE)


def masters(spark, subs=None, cat=None):
    return check_masters(subscribers(spark, subs), catalogue(spark, cat))


def watch_row(
    event_id="W1",
    customer_id="C1",
    content_id="M1",
    session_id="S1",
    event_ts="2025-02-01 10:00:00",
    device="Mobile",
    watched_minutes=50.0,
    ingest_ts="2025-02-01 10:00:30",
    event_date=DAY,
):
    return (
        event_id,
        customer_id,
        content_id,
        session_id,
        ts(event_ts) if event_ts else None,
        device,
        watched_minutes,
        ts(ingest_ts) if ingest_ts else None,
        event_date,
    )


def search_row(
    search_id="Q1",
    customer_id="C1",
    query="harbor",
    result_content_id="M1",
    clicked=True,
    search_ts="2025-02-01 10:00:00",
    device="Mobile",
    ingest_ts="2025-02-01 10:00:10",
    event_date=DAY,
):
    return (
        search_id,
        customer_id,
        query,
        result_content_id,
        clicked,
        ts(search_ts) if search_ts else None,
        device,
        ts(ingest_ts) if ingest_ts else None,
        event_date,
    )


def watch_log(spark, rows):
    return spark.createDataFrame(rows, schemas.WATCH_LOG)


def search_log(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_LOG)
