"""Erasing subscribers from everything a lakehouse folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.plans.export import CSV_OPTIONS
from audience_analytics.plans.jobs import delivery_days, new_lake_root
from audience_analytics.plans.lakehouse import ERASED_SCHEMA, MARTS, Lakehouse, new_run_id
from audience_analytics.plans.loads import LOGS, delivered_days, load_days, publish_days
from audience_analytics.sources.masters import check_masters
from audience_analytics.sources.tables import EventLogs, read_catalogue, read_event_logs, read_subscribers


def erase_subscribers(lake: Lakehouse, subscribers: DataFrame, catalogue: DataFrame, customers: DataFrame) -> None:
    """Erase the ``customer_id`` values of ``customers`` from every table, version and export.

    All tables end as if the customers had never been in the inputs. Their keys join a lasting
    list that every later load obeys, so a replay does not bring them back. Only days that hold
    rows of theirs are landed and cleansed again: an event whose newest delivery was theirs
    falls back to the newest one left. Earlier versions of the marts and exports still count
    them, so those are emptied once the new ones are published.

    A stopped erasure is completed by running it again. Erasing the same customers again
    changes nothing. The masters are checked before anything is written.
    """
    check_masters(subscribers, catalogue, require_fields=True)
    spark = lake.spark
    new = lake.without_erased(customers.select("customer_id").where("customer_id IS NOT NULL").distinct())
    lake.append(new, lake.path("erased"))
    erased = spark.read.schema(ERASED_SCHEMA).parquet(lake.path("erased"))

    theirs = {log: lake.read_bronze(log).join(erased, "customer_id", "left_semi") for log in LOGS}
    days = sorted(set(delivery_days(EventLogs(**theirs))) | lake.unfinished_days())
    run_id = new_run_id()
    lake.note_changes(days, run_id)
    left = {log: lake.without_erased(lake.read_bronze(log)) for log in LOGS}
    found = delivered_days(EventLogs(**left), days)
    for log in LOGS:
        # The new partitions are complete before they take the place of those being read.
        lake.replace_days(left[log].where(F.col("event_date").isin(days)), lake.bronze(log), days, found[log])
    masters = check_masters(lake.without_erased(subscribers), catalogue)
    publish_days(lake, masters, days, found, run_id, loaded=[])
    empty_older_versions(lake)


def empty_older_versions(lake: Lakehouse) -> None:
    """Replace all versions of marts and exports but the published ones by empty tables."""
    for mart, current in lake.current_publications().items():
        nothing = lake.spark.read.parquet(current["path"]).limit(0)
        for path in lake.run_folders("gold", mart):
            if not path.endswith(current["run_id"]):
                nothing.write.mode("overwrite").parquet(path)
        for path in lake.run_folders("exports", mart):
            if not path.endswith(current["run_id"]):
                nothing.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def table_sizes(lake: Lakehouse) -> dict[str, int]:
    """Rows of each landing, accepted and quarantine table and of each published mart."""
    sizes = {}
    for log in LOGS:
        accepted = F.col("rejection_reason").isNull()
        silver = lake.read_silver(log).agg(F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("quarantine")).first()
        sizes |= {f"landing_{log}": lake.read_bronze(log).count(), f"accepted_{log}": silver.accepted, f"quarantine_{log}": silver.quarantine}
    return sizes | {mart: lake.read_mart(mart).count() for mart in MARTS}


def subscriber_erasure(spark: SparkSession, root: str, customers: list[str] | None = None) -> DataFrame:
    """Load all delivery days of ``root``, erase customers, and compare the size of each table.

    The default is every subscriber whose status is ``paused``.
    """
    subscribers, catalogue, logs = read_subscribers(spark, root), read_catalogue(spark, root), read_event_logs(spark, root)
    lake = Lakehouse(spark, new_lake_root(spark, "subscriber-erasure"))
    load_days(spark, lake.root, subscribers, catalogue, logs, delivery_days(logs))
    before = table_sizes(lake)
    if customers is None:
        chosen = subscribers.where("status = 'paused'").select("customer_id")
    else:
        chosen = spark.createDataFrame([(key,) for key in customers], ERASED_SCHEMA)
    erase_subscribers(lake, subscribers, catalogue, chosen)
    after = table_sizes(lake)
    rows = [(table, before[table], after[table]) for table in before]
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint")
