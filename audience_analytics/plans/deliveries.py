"""Loading delivered CSV files, masters included, up to published gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.operators.quality import STAGE_COLUMNS
from audience_analytics.plans.jobs import delivery_days, new_lake_root
from audience_analytics.plans.lakehouse import Lakehouse
from audience_analytics.plans.loads import load_days
from audience_analytics.sources.deliveries import delivered_files, delivered_logs, delivered_master, folder_lines, numbered_lines
from audience_analytics.sources.masters import check_masters
from audience_analytics.sources.tables import read_feed_lines, read_table

COUNTS = [column for column in STAGE_COLUMNS if column not in ("event_date", "dataset")]


def load_lines(spark: SparkSession, lake_root: str, log_lines: DataFrame, master_lines: DataFrame) -> DataFrame:
    """Load delivered files, given as lines, and return what became of them by day and log.

    The masters are checked before anything is written. Log files that lack a required column
    are listed under ``refused_files`` with the columns they lack, and their rows reach no other
    table. All other rows are loaded day by day as by any load; a day with refused files only
    stays unloaded.
    """
    subscribers, catalogue = (delivered_master(master_lines, master) for master in ("subscribers", "catalogue"))
    check_masters(subscribers, catalogue, require_fields=True)
    lake = Lakehouse(spark, lake_root)
    files_path = lake.path("delivered_files")
    delivered_files(log_lines).write.mode("overwrite").parquet(files_path)
    files = spark.read.parquet(files_path)
    refused = files.where(F.size("missing") > 0)
    refused.select("file_name", "dataset", "event_date", "missing").write.mode("overwrite").parquet(lake.path("refused_files"))

    logs = delivered_logs(log_lines, files)
    days = delivery_days(logs)
    if days:
        load_days(spark, lake_root, subscribers, catalogue, logs, days)
    stages = lake.read_stages().where(F.col("event_date").isin(days)).select(*STAGE_COLUMNS)
    by_day = files.groupBy("event_date", "dataset").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.size("missing") > 0).alias("refused_files")
    )
    return by_day.join(stages, ["event_date", "dataset"], "left").fillna(0, COUNTS)


def load_folder(spark: SparkSession, lake_root: str, raw_folder: str) -> DataFrame:
    """Load every CSV file of a raw folder (see ``sources.deliveries`` for its layout)."""
    lines = folder_lines(spark, raw_folder)
    return load_lines(spark, lake_root, lines, lines)


def delivered_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered files whose lines are in ``root`` into a new lakehouse folder."""
    lines = (numbered_lines(df) for df in (read_feed_lines(spark, root), read_table(spark, root, "master_lines")))
    return load_lines(spark, new_lake_root(spark, "delivered-files-load"), *lines)
