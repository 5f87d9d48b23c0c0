"""Load jobs as queries: each runs a load scenario on a folder of service tables.

Every function takes a Spark session and a folder of tables, creates a new lakehouse
folder under the session's checkpoint folder (see ``checkpoint_root``), runs the job and
returns a DataFrame read back from what the job wrote. Day parameters default to the data:
the first delivery day present in either log, and the days after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.errors import LoadInterrupted, QualityGateError
from audience_analytics.operators import journeys, quality
from audience_analytics.operators.quality import STAGE_COLUMNS
from audience_analytics.plans.export import export_published_marts
from audience_analytics.plans.lakehouse import MARTS, Lakehouse, checkpoint_root, new_run_id
from audience_analytics.plans.loads import LOGS, catch_up, day_range, delivered_days, load_days, stage_and_check_gold
from audience_analytics.plans.tables import ServiceTables
from audience_analytics.sources.masters import check_masters
from audience_analytics.sources.tables import EventLogs, read_catalogue, read_event_logs, read_subscribers


def new_lake_root(spark: SparkSession, job: str) -> str:
    """A fresh lakehouse folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/audience-lake/{job}-{new_run_id()}"


def delivery_days(logs: EventLogs) -> list[dt.date]:
    """All delivery days present in either log, ascending (one small aggregation)."""
    days = logs.watch.select("event_date").unionByName(logs.search.select("event_date")).distinct().collect()
    return sorted(r["event_date"] for r in days if r["event_date"] is not None)


def _inputs(spark: SparkSession, root: str):
    return read_subscribers(spark, root), read_catalogue(spark, root), read_event_logs(spark, root)


def _stages(lake_root: str, spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return Lakehouse(spark, lake_root).read_stages().where(F.col("event_date").isin(days)).select(*STAGE_COLUMNS)


def daily_incremental_load(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load one delivery day (default: the first) through every layer and publish gold."""
    subscribers, catalogue, logs = _inputs(spark, root)
    day = day or delivery_days(logs)[0]
    lake_root = new_lake_root(spark, "daily-incremental-load")
    load_days(spark, lake_root, subscribers, catalogue, logs, [day])
    return _stages(lake_root, spark, [day])


def bounded_backfill(spark: SparkSession, root: str, start: dt.date | None = None, days: int = 7) -> DataFrame:
    """Load ``days`` consecutive delivery days (default: the first seven) in one run."""
    subscribers, catalogue, logs = _inputs(spark, root)
    start = start or delivery_days(logs)[0]
    requested = day_range(start, days)
    lake_root = new_lake_root(spark, "bounded-backfill")
    load_days(spark, lake_root, subscribers, catalogue, logs, requested)
    return _stages(lake_root, spark, requested)


def full_reload(spark: SparkSession, root: str, start: dt.date | None = None, days: int = 3) -> DataFrame:
    """Rebuild every layer from the requested days only.

    The lakehouse first holds the last delivery day (an earlier load), which the reload of
    the first ``days`` days must discard.
    """
    subscribers, catalogue, logs = _inputs(spark, root)
    available = delivery_days(logs)
    start = start or available[0]
    requested = day_range(start, days)
    lake_root = new_lake_root(spark, "full-reload")
    earlier = [d for d in available if d not in requested][-1:]
    if earlier:
        load_days(spark, lake_root, subscribers, catalogue, logs, earlier, export=False)
    load_days(spark, lake_root, subscribers, catalogue, logs, requested, full_reload=True)
    return Lakehouse(spark, lake_root).read_stages().select(*STAGE_COLUMNS)


def day_replay(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load a day, then load it again on unchanged inputs; the second run replaces the first."""
    subscribers, catalogue, logs = _inputs(spark, root)
    day = day or delivery_days(logs)[0]
    lake_root = new_lake_root(spark, "day-replay")
    load_days(spark, lake_root, subscribers, catalogue, logs, [day], export=False)
    load_days(spark, lake_root, subscribers, catalogue, logs, [day])
    return Lakehouse(spark, lake_root).read_stages().select(*STAGE_COLUMNS)


def interrupted_load_restart(
    spark: SparkSession, root: str, day: dt.date | None = None, stop_at: str = "gold"
) -> DataFrame:
    """Stop a load of one day at ``stop_at`` (after its earlier writes), then rerun it to completion."""
    subscribers, catalogue, logs = _inputs(spark, root)
    day = day or delivery_days(logs)[0]
    lake_root = new_lake_root(spark, "interrupted-load-restart")

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise LoadInterrupted(f"load stopped at {stage}")

    try:
        load_days(spark, lake_root, subscribers, catalogue, logs, [day], on_stage=stop)
    except LoadInterrupted:
        pass
    load_days(spark, lake_root, subscribers, catalogue, logs, [day])
    return Lakehouse(spark, lake_root).read_stages().select(*STAGE_COLUMNS)


def daily_catchup_run(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Scheduled catch-up: load each missing day from ``first`` to ``last`` one at a time.

    The default is every delivered day, from the first to the newest.
    """
    subscribers, catalogue, logs = _inputs(spark, root)
    available = delivery_days(logs)
    first = first or available[0]
    last = last or available[-1]
    lake_root = new_lake_root(spark, "daily-catchup-run")
    catch_up(spark, lake_root, subscribers, catalogue, logs, first, last, export=False)
    return Lakehouse(spark, lake_root).read_stages().select(*STAGE_COLUMNS)


def _publish_folder(spark: SparkSession, root: str, job: str) -> tuple[Lakehouse, dict[str, int], dict[str, bool]]:
    """Stage the marts built from all accepted rows of ``root``, report, and publish if the gate passes.

    The quality report of every delivery day is written first; a failed gate then raises
    ``QualityGateError`` and publishes nothing.
    """
    tables = ServiceTables(
        check_masters(read_subscribers(spark, root), read_catalogue(spark, root)), read_event_logs(spark, root)
    )
    lake = Lakehouse(spark, new_lake_root(spark, job))
    stages = quality.stage_counts(tables.logs.watch, tables.watch_classified, tables.logs.search, tables.search_classified)
    run_id = new_run_id()
    lake.replace_days(stages.withColumn("run_id", F.lit(run_id)), lake.path("stages"), [], set())
    stages = lake.read_stages()
    mart_rows, checks = stage_and_check_gold(lake, tables.masters, tables.watch_accepted, tables.search_accepted, stages, run_id)
    report = quality.quality_report(stages, {m: F.lit(mart_rows[m]) for m in MARTS}, "default")
    lake.replace_days(report, lake.path("reports", "quality"), [], set())
    if not all(checks.values()):
        failed = sorted(name for name, ok in checks.items() if not ok)
        raise QualityGateError(f"quality gate failed for run {run_id}: {', '.join(failed)}")
    lake.publish(mart_rows, run_id)
    return lake, mart_rows, checks


def gated_gold_publication(spark: SparkSession, root: str) -> DataFrame:
    """Stage the four marts built from all accepted rows, check them, publish only if all pass."""
    lake, mart_rows, checks = _publish_folder(spark, root, "gated-gold-publication")
    published = lake.current_publications()
    rows = [(m, mart_rows[m], m in published) for m in MARTS]
    return spark.createDataFrame(rows, "mart string, rows bigint, published boolean")


def mart_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish gold from all accepted rows, then export each published mart as sorted CSV."""
    lake, _, _ = _publish_folder(spark, root, "mart-csv-export")
    exports = export_published_marts(lake)
    rows = [(m, exports[m]["rows"], exports[m]["header"]) for m in MARTS if m in exports]
    return spark.createDataFrame(rows, "mart string, rows bigint, header string")


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every row of both logs, partitioned by delivery day; rows landed per day and log."""
    logs = read_event_logs(spark, root)
    days = delivery_days(logs)
    found = delivered_days(logs, days)
    lake = Lakehouse(spark, new_lake_root(spark, "bronze-landing"))
    for log in LOGS:
        lake.replace_days(logs.watch if log == "watch" else logs.search, lake.bronze(log), days, found[log])
    landed = [
        lake.read_bronze(log).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")).select(
            "event_date", F.lit(log).alias("dataset"), "rows"
        )
        for log in LOGS
    ]
    return landed[0].unionByName(landed[1])


def master_data_load(spark: SparkSession, root: str) -> DataFrame:
    """Check both masters (repeated keys and missing required fields fail) and count their rows."""
    masters = check_masters(read_subscribers(spark, root), read_catalogue(spark, root), require_fields=True)
    return (
        masters.subscribers.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("subscribers").alias("master"), "rows")
        .unionByName(masters.catalogue.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("catalogue").alias("master"), "rows"))
    )


def quality_report(spark: SparkSession, root: str, profile: str = "default") -> DataFrame:
    """Per delivery day of the folder: stage counts, mart sizes, the gate's assertions and status.

    The report is written first, as Parquet and as JSON for tools outside Spark, and read
    back. If an assertion fails on any day, ``QualityGateError`` is raised after that.
    """
    tables = ServiceTables.read(spark, root)
    stages = quality.stage_counts(tables.logs.watch, tables.watch_classified, tables.logs.search, tables.search_classified)
    gold = {name: df.agg(F.count(F.lit(1))).scalar() for name, df in tables.marts().items()}
    lake = Lakehouse(spark, new_lake_root(spark, "quality-report"))
    return gated_report(lake, quality.quality_report(stages, gold, profile))


def gated_report(lake: Lakehouse, report: DataFrame) -> DataFrame:
    """Persist a quality report in ``lake``, then fail if one of its days fails, else return it."""
    lake.replace_days(report, lake.path("reports", "quality"), [], set())
    written = lake.read_reports()
    written.write.mode("overwrite").json(lake.path("reports", "quality-json"))
    failed = sorted(r["event_date"] for r in written.where("status <> 'PASS'").select("event_date").collect())
    if failed:
        raise QualityGateError("quality checks failed for " + ", ".join(str(day) for day in failed))
    return written


def session_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Titles and minutes of each viewing session and device; also writes the medians per device.

    Both tables are written to a new lakehouse folder, as ``sessions`` and ``session_medians``.
    """
    lake = Lakehouse(spark, new_lake_root(spark, "session-engagement"))
    journeys.session_engagement(ServiceTables.read(spark, root).watch_accepted).write.parquet(lake.path("sessions"))
    sessions = spark.read.parquet(lake.path("sessions"))
    journeys.session_medians(sessions).write.parquet(lake.path("session_medians"))
    return sessions
