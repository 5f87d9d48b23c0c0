"""Subscriber and catalogue masters: loading and the master-data check.

Every event query joins the logs to both masters. A repeated master key would multiply
events and a row without its required fields would make known keys look unknown, so the
masters are checked before they are used: one aggregation over both tables, grouped by
key, yields the row counts, the repeated keys and the incomplete rows together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audience_analytics import schemas
from audience_analytics.errors import MasterDataError
from audience_analytics.sources.tables import read_catalogue, read_subscribers


@dataclass(frozen=True)
class Masters:
    """Checked masters, with their counted row counts when a check counted them.

    Counted masters are broadcast under a row bound; without counts the join strategy is
    left to Spark's size-based planning and adaptive execution.
    """

    subscribers: DataFrame
    catalogue: DataFrame
    subscriber_rows: int | None = None
    catalogue_rows: int | None = None


def _keyed(df: DataFrame, master: str, key: str, required: list[str]) -> DataFrame:
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return df.select(
        F.lit(master).alias("master"),
        F.col(key).alias("key"),
        incomplete.alias("incomplete"),
    )


def _per_key(subscribers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(master, key, n, incomplete): rows and incomplete rows per master key."""
    keys = _keyed(subscribers, "subscribers", schemas.SUBSCRIBER_KEY, schemas.SUBSCRIBER_REQUIRED).unionByName(
        _keyed(catalogue, "catalogue", schemas.CATALOGUE_KEY, schemas.CATALOGUE_REQUIRED)
    )
    return keys.groupBy("master", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("incomplete").alias("incomplete"),
    )


def master_data_violations(subscribers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows that would fail a load: repeated keys and missing required fields.

    One row per (master, key, violation). ``repeated_key`` is reported for a non-NULL key
    on two or more rows with ``rows`` = its occurrences; ``missing_required_field`` for a
    key whose rows leave a required field NULL, with ``rows`` = their number. Empty output
    means both masters may load.
    """
    per_key = _per_key(subscribers, catalogue)
    found = F.explode(
        F.array(
            F.when(
                F.col("key").isNotNull() & (F.col("n") > 1),
                F.struct(F.lit("repeated_key").alias("violation"), F.col("n").alias("rows")),
            ),
            F.when(
                F.col("incomplete") > 0,
                F.struct(F.lit("missing_required_field").alias("violation"), F.col("incomplete").alias("rows")),
            ),
        )
    )
    return (
        per_key.select("master", "key", found.alias("v"))
        .where(F.col("v").isNotNull())
        .select("master", "key", "v.violation", F.col("v.rows").cast("bigint").alias("rows"))
    )


def check_masters(subscribers: DataFrame, catalogue: DataFrame, *, require_fields: bool = False) -> Masters:
    """Verify the masters and return them with their row counts.

    Raises ``MasterDataError`` when a master repeats a key or, with ``require_fields``,
    when a row lacks a required field. Runs one small Spark job.
    """
    summary = (
        _per_key(subscribers, catalogue)
        .groupBy("master")
        .agg(
            F.sum("n").alias("rows"),
            F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
            F.sum("incomplete").alias("incomplete_rows"),
        )
        .collect()
    )
    stats = {r["master"]: r for r in summary}
    problems = []
    for master in ("subscribers", "catalogue"):
        r = stats.get(master)
        if r is None:
            continue
        if r["repeated_keys"]:
            problems.append(f"{master}: {r['repeated_keys']} repeated keys")
        if require_fields and r["incomplete_rows"]:
            problems.append(f"{master}: {r['incomplete_rows']} rows missing a required field")
    if problems:
        raise MasterDataError("master data check failed: " + "; ".join(problems))
    return Masters(
        subscribers=subscribers,
        catalogue=catalogue,
        subscriber_rows=int(stats["subscribers"]["rows"]) if "subscribers" in stats else 0,
        catalogue_rows=int(stats["catalogue"]["rows"]) if "catalogue" in stats else 0,
    )


def load_masters(spark: SparkSession, root: str, *, require_fields: bool = False) -> Masters:
    """Read both masters afresh and check them now (see ``check_masters``)."""
    return check_masters(read_subscribers(spark, root), read_catalogue(spark, root), require_fields=require_fields)


def unique_key_guard(df: DataFrame, key: str, master: str) -> DataFrame:
    """``df`` with a guard that makes any query reading it fail if a non-NULL key repeats.

    The guard is part of the query's own plan: a count per key over a window partitioned
    by the key, and a filter that raises on a count above one. When the master is joined by
    a shuffle on the same key, the window's partitioning is the join's, so the check costs
    no extra exchange; a broadcast master is checked while its build side is computed.
    """
    rows = "__key_rows"
    repeated = F.col(key).isNotNull() & (F.col(rows) > F.lit(1))
    message = F.concat(F.lit(f"{master} repeats key "), F.col(key))
    return (
        df.withColumn(rows, F.count(F.lit(1)).over(Window.partitionBy(key)))
        .where(F.when(repeated, F.raise_error(message)).otherwise(F.lit(True)))
        .drop(rows)
    )


def guarded_masters(spark: SparkSession, root: str) -> Masters:
    """Both masters, each guarded against repeated keys, without running a job now."""
    return Masters(
        subscribers=unique_key_guard(read_subscribers(spark, root), schemas.SUBSCRIBER_KEY, "subscribers"),
        catalogue=unique_key_guard(read_catalogue(spark, root), schemas.CATALOGUE_KEY, "catalogue"),
    )
