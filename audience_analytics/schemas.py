"""Declared schemas, keys and required fields of the four inputs.

These are the data contract of the service: the column order is the order in which
delivered CSV files bind their cells, and the required fields decide which rows a load
accepts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SUBSCRIBERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("full_name", StringType()),
        StructField("plan_type", StringType()),
        StructField("contract_months", IntegerType()),
        StructField("monthly_fee_usd", DoubleType()),
        StructField("region", StringType()),
        StructField("signup_date", DateType()),
        StructField("status", StringType()),
    ]
)

CATALOGUE = StructType(
    [
        StructField("content_id", StringType()),
        StructField("title", StringType()),
        StructField("category", StringType()),
        StructField("duration_minutes", IntegerType()),
        StructField("release_year", IntegerType()),
    ]
)

# Event columns as delivered, without the delivery-day partition column.
WATCH_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("content_id", StringType()),
        StructField("session_id", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("device", StringType()),
        StructField("watched_minutes", DoubleType()),
        StructField("ingest_ts", TimestampType()),
    ]
)

SEARCH_EVENT = StructType(
    [
        StructField("search_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("query", StringType()),
        StructField("result_content_id", StringType()),
        StructField("clicked", BooleanType()),
        StructField("search_ts", TimestampType()),
        StructField("device", StringType()),
        StructField("ingest_ts", TimestampType()),
    ]
)

EVENT_DATE = StructField("event_date", DateType())

WATCH_LOG = StructType(WATCH_EVENT.fields + [EVENT_DATE])
SEARCH_LOG = StructType(SEARCH_EVENT.fields + [EVENT_DATE])

# Master keys and the fields a master row must fill to be loadable.
SUBSCRIBER_KEY = "customer_id"
CATALOGUE_KEY = "content_id"
SUBSCRIBER_REQUIRED = ["customer_id", "plan_type", "contract_months", "region", "signup_date"]
CATALOGUE_REQUIRED = ["content_id", "title", "category", "duration_minutes"]

# Event fields that a row must fill to be accepted, in schema order.
WATCH_REQUIRED = [
    "event_id",
    "customer_id",
    "content_id",
    "session_id",
    "event_ts",
    "watched_minutes",
    "ingest_ts",
]
SEARCH_REQUIRED = ["search_id", "customer_id", "query", "search_ts"]

