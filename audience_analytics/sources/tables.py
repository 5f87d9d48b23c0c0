"""Reading the service's tables.

Each table is one Parquet data set ``<root>/<name>.parquet``. Columns are selected in
declared order and cast to the declared types, so later operators see one schema no
matter how a delivery was written. Only the columns an operator uses reach the scan:
Catalyst prunes the projection into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_analytics import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns, in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


def read_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscribers", schemas.SUBSCRIBERS)


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue", schemas.CATALOGUE)


def read_watch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_log", schemas.WATCH_LOG)


def read_search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log", schemas.SEARCH_LOG)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


@dataclass(frozen=True)
class EventLogs:
    """The two raw event logs, each with its ``event_date`` delivery day."""

    watch: DataFrame
    search: DataFrame

    def for_days(self, days: list) -> EventLogs:
        """Only the given delivery days; the filter reaches the Parquet scan."""
        return EventLogs(
            self.watch.where(F.col("event_date").isin(days)),
            self.search.where(F.col("event_date").isin(days)),
        )


def read_event_logs(spark: SparkSession, root: str) -> EventLogs:
    return EventLogs(read_watch_log(spark, root), read_search_log(spark, root))
