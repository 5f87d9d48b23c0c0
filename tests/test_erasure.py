"""Erasing subscribers: what is left equals a load that never saw them."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from audience_analytics.plans.erasure import erase_subscribers
from audience_analytics.plans.lakehouse import Lakehouse
from audience_analytics.plans.loads import load_days
from audience_analytics.sources.tables import EventLogs
from builders import catalogue, search_log, search_row, subscribers, watch_log, watch_row
from test_loads import table_rows

D1, D2, D3 = dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1)


def logs(spark):
    watch = [
        watch_row("W1", customer_id="C1", watched_minutes=10.0, ingest_ts="2025-01-30 08:00:00", event_date=D1),
        # The newest delivery names another customer; without it the older one counts again.
        watch_row("W1", customer_id="C2", watched_minutes=20.0, ingest_ts="2025-01-30 09:00:00", event_date=D1),
        watch_row("W2", customer_id="c2", event_date=D1),
        watch_row("W3", customer_id=None, event_date=D1),
        watch_row("W4", customer_id="C3", event_date=D2),
        # The only row of its log on that day is theirs.
        watch_row("W5", customer_id="C2", event_date=D3),
    ]
    search = [search_row("Q1", customer_id="C2", event_date=D1), search_row("Q2", customer_id="C3", event_date=D3)]
    return EventLogs(watch_log(spark, watch), search_log(spark, search))


def test_tables_equal_a_load_without_the_customer(spark, tmp_path):
    days, everyone, titles = [D1, D2, D3], subscribers(spark), catalogue(spark)
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    load_days(spark, lake.root, everyone, titles, logs(spark), [D1, D2])
    load_days(spark, lake.root, everyone, titles, logs(spark), [D3])
    theirs = spark.createDataFrame([("C2",), (None,)], "customer_id string")
    erase_subscribers(lake, everyone, titles, theirs)

    fresh = Lakehouse(spark, str(tmp_path / "fresh"))
    others = F.col("customer_id").isNull() | (F.col("customer_id") != "C2")
    kept = EventLogs(logs(spark).watch.where(others), logs(spark).search.where(others))
    load_days(spark, fresh.root, everyone.where(others), titles, kept, days)
    expected = table_rows(fresh)
    assert table_rows(lake) == expected
    assert lake.read_silver("watch").where("event_id = 'W1'").first().customer_id == "C1"

    # Neither a second erasure nor a replay from the original inputs brings them back.
    erase_subscribers(lake, everyone, titles, theirs)
    assert table_rows(lake) == expected
    load_days(spark, lake.root, everyone, titles, logs(spark), [D1])
    assert table_rows(lake) == expected

    # No file of any version or export holds the key. The list of erased keys does, to obey it.
    for folder, _, names in os.walk(lake.root):
        for name in names:
            if name.endswith(".csv"):
                assert "C2" not in open(os.path.join(folder, name)).read()
            elif name.endswith(".parquet") and "/erased" not in folder:
                table = pq.ParquetFile(os.path.join(folder, name)).read()
                assert "customer_id" not in table.column_names or "C2" not in table["customer_id"].to_pylist(), folder
