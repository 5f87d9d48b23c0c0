"""Storage layout of a lakehouse folder and the write primitives the loads use.

Layout under ``root``::

    bronze/{watch,search}/event_date=D/         every typed source row of day D
    silver/{watch,search}/event_date=D/         deduplicated, classified rows of day D;
                                                accepted rows have rejection_reason NULL
    stages/event_date=D/                         stage counts of day D (both logs), stamped
                                                 with the run that last wrote its silver
    reports/quality/event_date=D/                quality report row of day D
    changes/                                     one row per day and run, written before the run
                                                 touches the day's rows
    finished/                                    one row per run whose silver is complete
    erased/                                      keys of erased customers, kept out of every load
    loads/                                       one row per successfully loaded day and run
    gold/<mart>/run=<run_id>/                    a built mart, staged under its run
    gold/_publications/                          one row per published (mart, run)
    exports/<mart>/run=<run_id>/                 sorted CSV export of a published mart

Replacement is per delivery day: a day's partition of a table is rewritten as a whole by
Spark's dynamic partition overwrite, so accepted and quarantined rows of a day change
together and a rerun replaces rather than appends. A requested day that yields no rows
in a table is overwritten with an empty partition, so stale rows of an earlier load never
survive. A stopped write leaves only Spark's hidden staging folder behind, which readers
ignore, and the rerun replaces it.

Gold is never overwritten in place: every build is written under its own run folder and
becomes visible only through a row appended to the publication log once the gate passed.
Readers take each mart's latest published run, so a mart is always wholly old or wholly
new. Publication is atomic per mart, not across the four marts, and assumes one writer.
Old runs are kept; removing them is a retention decision outside the loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_analytics import schemas
from audience_analytics.operators.cleanse import SEARCH_CLASSIFIED, WATCH_CLASSIFIED

MARTS = ["customer_profile", "content_kpis", "search_trends", "monthly_search_trends"]

# Stage counts as stored: the counts of each loaded day and the run that last wrote its silver.
STAGES_SCHEMA = (
    "event_date date, dataset string, raw bigint, deduplicated bigint, duplicates bigint, "
    "accepted bigint, quarantined bigint, run_id string"
)
PUBLICATIONS_SCHEMA = "mart string, run_id string, path string, rows bigint, published_at timestamp"
CHANGES_SCHEMA = "event_date date, run_id string"
FINISHED_SCHEMA = "run_id string"
ERASED_SCHEMA = "customer_id string"
LOADS_SCHEMA = "event_date date, run_id string, loaded_at timestamp"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    When the session names none, a folder under the SQL warehouse is registered as the
    checkpoint folder and used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_id() -> str:
    """A run ID that sorts by start time (microseconds, UTC), with a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_counted(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` and return the rows it wrote, counted by the same job."""
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't depend on each other at the same time and return their results.

    Most jobs of a daily load are too small to keep a cluster busy. All steps end before an
    error of one is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def _drop_partition_column(schema: StructType, column: str = "event_date") -> StructType:
    return StructType([f for f in schema.fields if f.name != column])


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ----------------------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def bronze(self, log: str) -> str:
        return self.path("bronze", log)

    def silver(self, log: str) -> str:
        return self.path("silver", log)

    # -- schemas --------------------------------------------------------------------------

    @staticmethod
    def bronze_schema(log: str) -> StructType:
        return schemas.WATCH_LOG if log == "watch" else schemas.SEARCH_LOG

    def silver_schema(self, log: str) -> StructType:
        columns = WATCH_CLASSIFIED if log == "watch" else SEARCH_CLASSIFIED
        return StructType([self._classified_fields(log)[c] for c in columns])

    @staticmethod
    def _classified_fields(log: str) -> dict:
        from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField

        base = schemas.WATCH_LOG if log == "watch" else schemas.SEARCH_LOG
        fields = {f.name: f for f in base.fields}
        extra = {
            "plan_type": StringType(),
            "region": StringType(),
            "title": StringType(),
            "category": StringType(),
            "duration_minutes": IntegerType(),
            "result_category": StringType(),
            "completion_ratio": DoubleType(),
            "rejection_reason": StringType(),
        }
        fields.update({name: StructField(name, t) for name, t in extra.items()})
        return fields

    # -- reads ----------------------------------------------------------------------------

    def read_partitioned(self, path: str, schema: StructType | str) -> DataFrame:
        """A day-partitioned table in ``schema``'s column order; an absent table reads as empty."""
        empty = self.spark.createDataFrame([], schema)
        if not self.exists(path):
            return empty
        return self.spark.read.schema(empty.schema).parquet(path).select(*empty.columns)

    def read_bronze(self, log: str) -> DataFrame:
        return self.read_partitioned(self.bronze(log), self.bronze_schema(log))

    def read_silver(self, log: str) -> DataFrame:
        return self.read_partitioned(self.silver(log), self.silver_schema(log))

    def read_stages(self) -> DataFrame:
        return self.read_partitioned(self.path("stages"), STAGES_SCHEMA)

    def read_reports(self) -> DataFrame:
        from audience_analytics.operators.quality import QUALITY_REPORT_SCHEMA

        return self.read_partitioned(self.path("reports", "quality"), QUALITY_REPORT_SCHEMA)

    def write_report_json(self, days: list[dt.date]) -> None:
        """Write the stored quality reports of ``days`` as JSON too, for tools outside Spark."""
        reports = self.read_reports().where(F.col("event_date").isin(days))
        path = self.path("reports", "quality-json")
        reports.write.partitionBy("event_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").json(path)

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased customers. Keys compare exactly; rows without one stay."""
        path = self.path("erased")
        if not self.exists(path):
            return rows
        return rows.join(self.spark.read.schema(ERASED_SCHEMA).parquet(path), "customer_id", "left_anti").select(*rows.columns)

    def run_folders(self, *parts: str) -> list[str]:
        """The ``run=`` folders below a folder of the lakehouse, published or not."""
        if not self.exists(self.path(*parts)):
            return []
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [status.getPath().getName() for status in found]
        return [self.path(*parts, name) for name in names if name.startswith("run=")]

    def note_changes(self, days: list[dt.date], run_id: str) -> None:
        """Record that ``run_id`` is about to change the rows of ``days``."""
        self.append(self.spark.createDataFrame([(day, run_id) for day in days], CHANGES_SCHEMA), self.path("changes"))

    def changed_after(self, run_id: str) -> set[dt.date]:
        """Days whose silver a run later than ``run_id`` changed, or began to change."""
        changes = self.read_partitioned(self.path("changes"), CHANGES_SCHEMA)
        return {r["event_date"] for r in changes.where(F.col("run_id") > run_id).select("event_date").distinct().collect()}

    def note_finished(self, run_id: str) -> None:
        """Record that the silver of all days noted by ``run_id`` is complete and counted."""
        self.append(self.spark.createDataFrame([(run_id,)], FINISHED_SCHEMA), self.path("finished"))

    def unfinished_days(self) -> set[dt.date]:
        """Days whose latest change was begun by a run that stopped before it was complete."""
        changes = self.read_partitioned(self.path("changes"), CHANGES_SCHEMA)
        latest = changes.groupBy("event_date").agg(F.max("run_id").alias("run_id"))
        finished = self.read_partitioned(self.path("finished"), FINISHED_SCHEMA)
        return {r["event_date"] for r in latest.join(finished, "run_id", "left_anti").collect()}

    def has_silver(self, day: dt.date) -> bool:
        """Whether rows of ``day`` were cleansed before, in either log."""
        return any(self.exists(f"{self.silver(log)}/event_date={day.isoformat()}") for log in ("watch", "search"))

    def held_days(self) -> set[dt.date]:
        """Every day that any load of this lakehouse has touched."""
        changes = self.read_partitioned(self.path("changes"), CHANGES_SCHEMA)
        return {r["event_date"] for r in changes.select("event_date").distinct().collect()}

    def read_loads(self) -> DataFrame:
        return self.read_partitioned(self.path("loads"), LOADS_SCHEMA)

    def loaded_days(self) -> list[dt.date]:
        return sorted({r["event_date"] for r in self.read_loads().select("event_date").distinct().collect()})

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    # -- writes ---------------------------------------------------------------------------

    def replace_days(
        self,
        df: DataFrame,
        path: str,
        days: list[dt.date],
        days_with_rows: set[dt.date],
        *,
        only_these_days: bool = False,
    ) -> None:
        """Replace the ``days`` partitions of a day-partitioned table with ``df``'s rows.

        Days with rows are replaced by one dynamic-overwrite write; requested days without
        rows are overwritten with an empty partition. With ``only_these_days`` the whole
        table is replaced, so that it holds exactly ``days``. Rows of several days are first
        gathered by day, in partitions of the advisory size: a day gets as many files as its
        bytes need, not one from every task.
        """
        if len(days) > 1:
            df = df.hint("rebalance", F.col("event_date"))
        # Stated in both cases, since the session may set either mode as its default.
        overwrite = "static" if only_these_days else "dynamic"
        df.write.partitionBy("event_date").mode("overwrite").option("partitionOverwriteMode", overwrite).parquet(path)
        empty_schema = _drop_partition_column(df.schema)
        for day in sorted(set(days) - set(days_with_rows)):
            target = f"{path}/event_date={day.isoformat()}"
            if only_these_days or self.exists(target):
                self.spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(target)

    def append(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").parquet(path)

    # -- gold -----------------------------------------------------------------------------

    def staged_mart_path(self, mart: str, run_id: str) -> str:
        return self.path("gold", mart, f"run={run_id}")

    def stage_mart(self, mart: str, df: DataFrame, run_id: str) -> int:
        """Write a built mart under its run folder; returns its rows, counted during the write."""
        path = self.staged_mart_path(mart, run_id)
        return write_counted(df, lambda observed: observed.write.mode("overwrite").parquet(path))

    def publish(self, marts: dict[str, int], run_id: str) -> None:
        """Make the staged marts of ``run_id`` current, one publication row per mart."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(m, run_id, self.staged_mart_path(m, run_id), int(n), now) for m, n in marts.items()]
        self.append(self.spark.createDataFrame(rows, PUBLICATIONS_SCHEMA), self.path("gold", "_publications"))

    def publications(self) -> DataFrame:
        path = self.path("gold", "_publications")
        if not self.exists(path):
            return self.spark.createDataFrame([], PUBLICATIONS_SCHEMA)
        return self.spark.read.schema(PUBLICATIONS_SCHEMA).parquet(path)

    def current_publications(self) -> dict[str, dict]:
        """Latest publication per mart (a handful of rows)."""
        latest = Window.partitionBy("mart").orderBy(F.col("published_at").desc(), F.col("run_id").desc())
        rows = (
            self.publications()
            .withColumn("__rank", F.row_number().over(latest))
            .where(F.col("__rank") == 1)
            .drop("__rank")
            .collect()
        )
        return {r["mart"]: r.asDict() for r in rows}

    def read_mart(self, mart: str) -> DataFrame | None:
        """The published version of a mart, or ``None`` if it was never published."""
        current = self.current_publications().get(mart)
        if current is None:
            return None
        return self.spark.read.parquet(current["path"])
