"""Continuous cleansing of a log and continuous daily marts, with Structured Streaming.

New log files land in a source folder in any order; each micro-batch is handled by
``foreachBatch``:

1. The batch's own rows are deduplicated (latest version per delivery day and ID),
   enriched and classified. Classification depends only on the row and the static
   masters, so it can be done once, when a version arrives.
2. The classified versions are appended to a change log partitioned by delivery day and
   batch ID. Writing a batch replaces only its own partitions, so a batch replayed after a
   failure overwrites what it wrote before instead of adding to it.
3. The maintained daily mart (content KPIs or search trends) is recomputed for the
   delivery days the batch touched, from the resolved rows of those days, and its day
   partitions are replaced.

"Latest version wins" is a maximum over all versions of an event, so resolving the change
log with the same deduplication (per day and ID, latest ``ingest_ts``, ties broken on the
other columns) gives exactly the rows a batch job over all deliveries gives: a newer
delivery replaces the outcome of an older one, even if that moves the event between the
accepted and quarantine outputs, and an older delivery arriving late loses. The accepted
and quarantine outputs are that resolved view.

Each batch writes in proportion to its own size; the mart refresh reads only the touched
days. ``compact`` folds the resolved rows of chosen days into a base table, each day
stamped with the last batch it includes; readers then take the base and only the change
partitions after that stamp, which partition filters skip without reading. Nothing is
deleted: superseded change files simply stop being read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_analytics import schemas
from audience_analytics.operators import cleanse, marts
from audience_analytics.operators.dedup import search_dedup, watch_dedup
from audience_analytics.plans.lakehouse import Lakehouse, new_run_id
from audience_analytics.sources.masters import Masters

BATCH = "batch_id"

COMPACTIONS_SCHEMA = "event_date date, through long, compaction string"

_SETUP = {
    "watch": {
        "schema": schemas.WATCH_LOG,
        "raw": cleanse.WATCH_COLUMNS,
        "dedup": watch_dedup,
        "classify": cleanse.classify_watch_dedup,
        "mart": "content_kpis",
        "build_mart": lambda classified: marts.content_kpis(cleanse.watch_accepted(classified)),
    },
    "search": {
        "schema": schemas.SEARCH_LOG,
        "raw": cleanse.SEARCH_COLUMNS,
        "dedup": search_dedup,
        "classify": cleanse.classify_search_dedup,
        "mart": "search_trends",
        "build_mart": lambda classified: marts.search_trends(cleanse.search_accepted(classified)),
    },
}


class ContinuousCleansing:
    """Maintains a log's classified table and its daily mart under ``output_root``."""

    def __init__(self, spark: SparkSession, log: str, masters: Masters, output_root: str) -> None:
        if log not in _SETUP:
            raise ValueError(f"unknown log {log!r}")
        self.spark = spark
        self.log = log
        self.masters = masters
        self.lake = Lakehouse(spark, output_root)
        self.setup = _SETUP[log]

    # -- tables ---------------------------------------------------------------------------

    @property
    def changes_path(self) -> str:
        return self.lake.path("changes", self.log)

    @property
    def mart_path(self) -> str:
        return self.lake.path(self.setup["mart"])

    @property
    def base_path(self) -> str:
        return self.lake.path("compacted", self.log)

    def _schema(self):
        return self.lake.silver_schema(self.log).add(BATCH, "long")

    def compactions(self) -> dict:
        """Per compacted day, its latest compaction and the last batch folded into it."""
        if not self.lake.exists(self.lake.path("compactions", self.log)):
            return {}
        stamps = self.lake.read_partitioned(self.lake.path("compactions", self.log), COMPACTIONS_SCHEMA)
        latest = stamps.groupBy("event_date").agg(F.max(F.struct("compaction", "through")).alias("latest"))
        return {r["event_date"]: r["latest"] for r in latest.collect()}

    def compacted_through(self) -> dict:
        """Per compacted day, the last batch folded into the base."""
        return {day: latest["through"] for day, latest in self.compactions().items()}

    def changes(self, days: list | None = None) -> DataFrame:
        """The versions still to resolve: the compacted base and every later change.

        With ``days``, only their partitions are read.
        """
        schema = self._schema()
        asked = F.lit(True) if days is None else F.col("event_date").isin(days)
        log = self.lake.read_partitioned(self.changes_path, schema).where(asked)
        compactions = self.compactions()
        if not compactions:
            return log
        day = F.col("event_date")
        folded = [(day == F.lit(d)) & (F.col(BATCH) <= F.lit(latest["through"])) for d, latest in compactions.items()]
        current = [(day == F.lit(d)) & (F.col("compaction") == latest["compaction"]) for d, latest in compactions.items()]
        base = self.lake.read_partitioned(self.base_path, self._schema().add("compaction", "string"))
        newer = log.where(~reduce(or_, folded))
        return base.where(asked & reduce(or_, current)).drop("compaction").unionByName(newer)

    def classified(self, days: list | None = None) -> DataFrame:
        """The current outcome of every event: the latest version of each, as classified.

        Versions are resolved within a delivery day, so ``days`` can be chosen first.
        """
        return self.setup["dedup"](self.changes(days)).drop(BATCH)

    def compact(self, days: list | None = None) -> None:
        """Fold the resolved rows of ``days`` (default: every day seen) into the base table.

        Each compaction writes its own folder, which counts only once one record names it. A
        compaction that stops before that leaves no trace in the outputs.
        """
        if days is None:
            days = [r["event_date"] for r in self.changes().select("event_date").distinct().collect()]
        if not days:
            return
        compaction = new_run_id()
        changes = self.changes(days)
        # Every compacted row of a day carries the day's last batch, so the stamp is right
        # even when the newest version of the day lost to an older one.
        last = changes.groupBy("event_date").agg(F.max(BATCH).alias("__last"))
        stamped = self.setup["dedup"](changes).drop(BATCH).join(last, "event_date").withColumnRenamed("__last", BATCH)
        rows = stamped.select(*self._schema().fieldNames(), F.lit(compaction).alias("compaction"))
        rows.write.mode("append").partitionBy("compaction", "event_date").parquet(self.base_path)
        written = self.lake.read_partitioned(self.base_path, rows.schema).where(F.col("compaction") == compaction)
        stamps = written.groupBy("event_date").agg(F.max(BATCH).alias("through")).collect()
        if stamps:
            records = self.spark.createDataFrame([(r["event_date"], r["through"], compaction) for r in stamps], COMPACTIONS_SCHEMA)
            # One file, so all days of the compaction become current together.
            self.lake.append(records.coalesce(1), self.lake.path("compactions", self.log))

    def accepted(self) -> DataFrame:
        table = self.classified()
        if self.log == "watch":
            return cleanse.watch_accepted(table)
        return cleanse.search_accepted(table)

    def quarantine(self) -> DataFrame:
        table = self.classified()
        if self.log == "watch":
            return cleanse.watch_quarantine(table)
        return cleanse.search_quarantine(table)

    def mart(self) -> DataFrame:
        columns = marts.CONTENT_KPIS if self.log == "watch" else marts.SEARCH_TRENDS
        empty = self.setup["build_mart"](self.spark.createDataFrame([], self.lake.silver_schema(self.log)))
        if not self.lake.exists(self.mart_path):
            return empty
        return self.spark.read.schema(empty.schema).parquet(self.mart_path).select(*columns)

    # -- one micro-batch ------------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = sorted({r["event_date"] for r in batch.select("event_date").distinct().collect()})
        if not days:
            return
        versions = self.setup["dedup"](batch.select(*self.setup["raw"]))
        classified = self.setup["classify"](versions, self.masters).withColumn(BATCH, F.lit(batch_id).cast("long"))
        # Gathered by day first, or every task would add a file to every day.
        (
            classified.hint("rebalance", F.col("event_date"))
            .write.partitionBy("event_date", BATCH)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.changes_path)
        )

        mart = self.setup["build_mart"](self.classified(days))
        staging = self.lake.path("_staging", self.setup["mart"], f"batch={batch_id}")
        mart.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        with_rows = {r["event_date"] for r in staged.select("event_date").distinct().collect()}
        self.lake.replace_days(staged, self.mart_path, days, with_rows)

    # -- the stream -----------------------------------------------------------------------

    def start(
        self,
        source_dir: str,
        checkpoint_dir: str,
        *,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over Parquet files arriving in ``source_dir``.

        A micro-batch takes all files that have arrived. Each one refreshes the mart of every day
        it touches, so a limit on its files multiplies that work.
        """
        reader = self.spark.readStream.schema(self.setup["schema"])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
