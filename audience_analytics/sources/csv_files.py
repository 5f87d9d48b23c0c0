"""Delivered log files read straight from storage with Spark's CSV reader.

A day's files live under ``<raw_root>/event_date=<day>/<watch_events|search_events>/``.
The reader skips each file's header and binds cells to the declared columns by position,
whatever the header says; missing cells are NULL and extra cells are ignored. Cells are
read as text and then typed with the same rules as the line-based feed scan (ISO-8601
timestamps with ``Z`` or an offset, decimals with a ``.`` point, ``true``/``false`` in any
case), so an unparsable cell becomes NULL and its row stays. ``event_date`` is taken from
the file's folder, the delivery day, not from any timestamp in the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from audience_analytics.functions.csv_cells import parse_cell
from audience_analytics.sources.feed import DECLARED, FOLDERS, delivery_day


def day_folder(raw_root: str, day: dt.date, log: str) -> str:
    return f"{raw_root.rstrip('/')}/event_date={day.isoformat()}/{FOLDERS[log]}"


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_delivered_csv(spark: SparkSession, raw_root: str, days: list[dt.date], log: str) -> DataFrame:
    """Typed rows of one log's delivered CSV files for ``days``.

    Raises ``FileNotFoundError`` naming every requested day whose folder is absent, before
    any data is read.
    """
    folders = [day_folder(raw_root, d, log) for d in days]
    absent = [f for f in folders if not _exists(spark, f)]
    if absent:
        raise FileNotFoundError("no delivered files at " + ", ".join(absent))
    declared: StructType = DECLARED[log]
    as_text = StructType([StructField(f.name, StringType()) for f in declared.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folders)
    )
    typed = [parse_cell(F.col(f.name), f.dataType).alias(f.name) for f in declared.fields]
    return raw.select(*typed, delivery_day(F.col("_metadata.file_path")).alias("event_date"))
