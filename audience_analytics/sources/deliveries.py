"""Delivered CSV files whose cells bind to columns by header name.

A raw folder holds ``event_date=<day>/<watch_events or search_events>/*.csv`` and
``master/<subscribers or catalogue>/*.csv``. Each file's first line is its header. Columns may
come in any order, undeclared ones are ignored, and an absent one reads as NULL. A log file
whose header lacks a required column is refused as a whole: its rows would all end in
quarantine, or worse, be accepted with a wrong meaning.

Files are handled as lines, so one large file is read by many tasks. Lines meet only a small
row per file, the positions of the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_analytics import schemas
from audience_analytics.functions.csv_cells import parse_cell, split_cells, split_header
from audience_analytics.sources.feed import DECLARED, FOLDERS, delivery_day
from audience_analytics.sources.tables import EventLogs

REQUIRED = {"watch": schemas.WATCH_REQUIRED, "search": schemas.SEARCH_REQUIRED}
MASTERS = {"subscribers": schemas.SUBSCRIBERS, "catalogue": schemas.CATALOGUE}


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_name, is_header, line) of a table of numbered text lines."""
    return lines.select("file_name", (F.col("line_no") == 1).alias("is_header"), "line")


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, is_header, line) of all CSV files below a folder, whatever their depth.

    A file's header is the first line of its first block. Lines that repeat it word for word
    are headers too, as where files were joined end to end.
    """
    read = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder)
    lines = read.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    numbered = lines.where("block = 0").withColumn("place", F.monotonically_increasing_id())
    headers = numbered.groupBy("file_name").agg(F.min_by("line", "place").alias("header"))
    return lines.join(headers, "file_name").select("file_name", (F.col("line") == F.col("header")).alias("is_header"), "line")


def _headers(lines: DataFrame) -> DataFrame:
    """(file_name, header) of every file; a file without a header line has no columns."""
    header = F.max(F.when(F.col("is_header"), F.col("line")))
    return lines.groupBy("file_name").agg(F.coalesce(split_header(header), F.array().cast("array<string>")).alias("header"))


def _bound(lines: DataFrame, files: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Typed data rows of ``files``, each cell under the column that the header gives it."""
    places = F.array(*[F.array_position("header", field.name).cast("int") for field in schema.fields])
    positions = files.select("file_name", *keep, places.alias("places"))
    cells = lines.where(~F.col("is_header")).select("file_name", split_cells(F.col("line")).alias("cells"))
    typed = [
        parse_cell(F.get("cells", F.get("places", k) - 1), field.dataType).alias(field.name) for k, field in enumerate(schema.fields)
    ]
    return cells.join(positions, "file_name").select(*typed, *keep)


def delivered_files(lines: DataFrame) -> DataFrame:
    """(file_name, dataset, event_date, header, missing) of every log file in a day's folder.

    ``missing`` lists the required columns that its header lacks; a file with any is refused.
    """
    dataset = F.coalesce(*[F.when(F.col("file_name").contains(f"/{folder}/"), log) for log, folder in FOLDERS.items()])
    files = _headers(lines).select("file_name", dataset.alias("dataset"), delivery_day(F.col("file_name")).alias("event_date"), "header")
    required = F.coalesce(*[F.when(F.col("dataset") == log, F.array(*map(F.lit, columns))) for log, columns in REQUIRED.items()])
    return files.where("dataset IS NOT NULL AND event_date IS NOT NULL").withColumn("missing", F.array_except(required, "header"))


def delivered_logs(lines: DataFrame, files: DataFrame) -> EventLogs:
    """Typed rows of both logs, without those of refused files."""
    accepted = files.where(F.size("missing") == 0)
    return EventLogs(**{log: _bound(lines, accepted.where(F.col("dataset") == log), DECLARED[log], "event_date") for log in FOLDERS})


def delivered_master(lines: DataFrame, master: str) -> DataFrame:
    """Typed rows of one master's files, with the columns of the master table."""
    own = lines.where(F.col("file_name").contains(f"/master/{master}/"))
    return _bound(own, _headers(own), MASTERS[master])
