"""Load jobs: land, cleanse and publish delivery days into a lakehouse folder.

One function, ``load_days``, serves every load mode:

* incremental - one day; other loaded days stay as they were;
* backfill    - a range of days in one run, each deduplicated on its own, gold built once;
* full reload - the lakehouse is replaced so that it holds exactly the requested days.

Order of work, so that a failure leaves the lakehouse consistent:

1. check the masters (repeated keys, missing required fields) - nothing written yet;
2. check that every requested day has rows in at least one log - nothing written yet - and
   note the requested days, and those a full reload removes, as changed;
3. land the raw rows of the requested days (bronze);
4. deduplicate and classify from the landed rows and replace those days in silver, together
   with days that an earlier load left unfinished;
5. record the days' stage counts;
6. build the four marts from all accepted history and stage them under this run (the
   day-grained marts, and the day parts the monthly trends are summed from, recompute
   only the days whose silver changed since the published gold and reuse the published
   rows of every other day);
7. evaluate the gate and write the days' quality reports (also when the gate fails);
8. publish the staged marts only if every check passed, record the loaded days, export.

Every step replaces whole day partitions or writes new run folders, so rerunning a load
that stopped anywhere gives the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_analytics.errors import MissingDeliveryError, QualityGateError
from audience_analytics.operators import cleanse, marts, quality
from audience_analytics.plans.export import export_published_marts
from audience_analytics.plans.lakehouse import LOADS_SCHEMA, MARTS, Lakehouse, new_run_id, together
from audience_analytics.sources.masters import Masters, check_masters
from audience_analytics.sources.tables import EventLogs

LOGS = {"watch": "event_id", "search": "search_id"}

ProgressHook = Callable[[str], None]


@dataclass
class LoadResult:
    run_id: str
    days: list[dt.date]
    stages: DataFrame
    mart_rows: dict[str, int]
    checks: dict[str, bool]
    published: bool
    exports: dict[str, dict] = field(default_factory=dict)


def day_range(start: dt.date, days: int) -> list[dt.date]:
    if days < 1:
        raise ValueError("a load covers at least one day")
    return [start + dt.timedelta(days=i) for i in range(days)]


def delivered_days(logs: EventLogs, days: list[dt.date]) -> dict[str, set[dt.date]]:
    """Requested days with rows, per log (one small aggregation over both logs)."""
    per_log = (
        logs.watch.where(F.col("event_date").isin(days))
        .select(F.lit("watch").alias("log"), "event_date")
        .unionByName(logs.search.where(F.col("event_date").isin(days)).select(F.lit("search").alias("log"), "event_date"))
        .distinct()
        .collect()
    )
    found: dict[str, set[dt.date]] = {"watch": set(), "search": set()}
    for r in per_log:
        found[r["log"]].add(r["event_date"])
    return found


# Marts grouped by delivery day: a day's rows depend on that day's accepted rows only.
# search_month_parts is published with gold to rebuild the monthly trends from, but is
# neither checked by the gate nor exported.
DAY_MARTS = ("content_kpis", "search_trends", "search_month_parts")


@dataclass(frozen=True)
class DayRefresh:
    """Published day-grained marts to reuse, and the days whose rows must be recomputed."""

    published: dict[str, DataFrame]
    days: list[dt.date]


def build_marts(
    masters: Masters,
    watch_accepted: DataFrame,
    search_accepted: DataFrame,
    refresh: DayRefresh | None = None,
) -> dict[str, DataFrame]:
    """The four marts and the monthly parts; with ``refresh``, day-grained ones recompute only ``refresh.days``."""
    builders = {
        "content_kpis": (marts.content_kpis, watch_accepted),
        "search_trends": (marts.search_trends, search_accepted),
        "search_month_parts": (marts.search_month_parts, search_accepted),
    }
    built = {}
    for name, (build, source) in builders.items():
        if refresh is None:
            built[name] = build(source)
        else:
            changed = F.col("event_date").isin(refresh.days)
            kept = refresh.published[name].where(~changed)
            built[name] = kept.unionByName(build(source.where(changed)))
    return {
        "customer_profile": marts.customer_profile(masters.subscribers, watch_accepted, search_accepted),
        "content_kpis": built["content_kpis"],
        "search_trends": built["search_trends"],
        "monthly_search_trends": marts.monthly_from_parts(built["search_month_parts"]),
        "search_month_parts": built["search_month_parts"],
    }


def day_refresh(lake: Lakehouse, days: list[dt.date]) -> DayRefresh | None:
    """What the day-grained marts can reuse from the published gold, or ``None`` to rebuild.

    A published day stays valid while its silver is unchanged. Silver is rewritten only by
    loads, and each load notes its days before it touches them, removed ones included. So the days to recompute are
    the requested ones and every day noted by a run later than the one that published the
    marts, wherever that run stopped.
    """
    current = lake.current_publications()
    if any(name not in current for name in DAY_MARTS):
        return None
    published_run = min(current[name]["run_id"] for name in DAY_MARTS)
    stale = lake.changed_after(published_run) | set(days)
    published = {name: lake.spark.read.parquet(current[name]["path"]) for name in DAY_MARTS}
    return DayRefresh(published=published, days=sorted(stale))


def stage_and_check_gold(
    lake: Lakehouse,
    masters: Masters,
    watch_accepted: DataFrame,
    search_accepted: DataFrame,
    stages: DataFrame,
    run_id: str,
    refresh: DayRefresh | None = None,
) -> tuple[dict[str, int], dict[str, bool]]:
    """Write the four marts under ``run_id`` and evaluate the gate's checks on them."""
    built = build_marts(masters, watch_accepted, search_accepted, refresh)
    del built["monthly_search_trends"]

    def stage_trends() -> dict[str, int]:
        # The parts are staged first so the monthly trends are summed from the staged copy.
        parts_rows = lake.stage_mart("search_month_parts", built["search_month_parts"], run_id)
        trends = marts.monthly_from_parts(lake.spark.read.parquet(lake.staged_mart_path("search_month_parts", run_id)))
        return {"monthly_search_trends": lake.stage_mart("monthly_search_trends", trends, run_id), "search_month_parts": parts_rows}

    others = [name for name in built if name != "search_month_parts"]
    trend_rows, *rows = together(lake.spark, stage_trends, *[partial(lake.stage_mart, name, built[name], run_id) for name in others])
    mart_rows = dict(zip(others, rows)) | trend_rows
    counts = lake.spark.createDataFrame(list(mart_rows.items()), "mart string, rows bigint")
    checks = {r["check"]: bool(r["passed"]) for r in quality.quality_checks(stages, counts).collect()}
    return mart_rows, checks


def load_days(
    spark: SparkSession,
    lake_root: str,
    subscribers: DataFrame,
    catalogue: DataFrame,
    logs: EventLogs,
    days: list[dt.date],
    *,
    full_reload: bool = False,
    profile: str = "default",
    export: bool = True,
    on_stage: ProgressHook | None = None,
) -> LoadResult:
    """Load ``days`` of both logs into the lakehouse at ``lake_root`` (see module doc)."""
    notify = on_stage or (lambda stage: None)
    lake = Lakehouse(spark, lake_root)
    days = sorted(set(days))

    notify("check_masters")
    masters = check_masters(lake.without_erased(subscribers), catalogue, require_fields=True)
    logs = EventLogs(lake.without_erased(logs.watch), lake.without_erased(logs.search))
    notify("check_days")
    found = delivered_days(logs, days)
    missing = [d for d in days if d not in found["watch"] and d not in found["search"]]
    if missing:
        raise MissingDeliveryError("no rows delivered for " + ", ".join(d.isoformat() for d in missing))

    run_id = new_run_id()
    requested = logs.for_days(days)
    # A stopped load may have left silver that does not match its landed rows, or days that a
    # full reload was removing. They are cleansed again along with the requested days.
    # Days that were landed for the first time and never cleansed wait for their own load.
    unfinished = lake.held_days() if full_reload else {day for day in lake.unfinished_days() if lake.has_silver(day)}
    stale = unfinished - set(days)
    lake.note_changes(sorted(stale | set(days)), run_id)
    if full_reload:
        # Until the reload is complete, no day counts as loaded.
        spark.createDataFrame([], LOADS_SCHEMA).write.mode("overwrite").parquet(lake.path("loads"))

    notify("landing")
    raw = {"watch": requested.watch, "search": requested.search}
    replace = partial(lake.replace_days, only_these_days=full_reload)
    together(spark, *[partial(replace, raw[log], lake.bronze(log), days, found[log]) for log in LOGS])

    if stale and not full_reload:
        left = delivered_days(EventLogs(lake.read_bronze("watch"), lake.read_bronze("search")), sorted(stale))
        found = {log: found[log] | left[log] for log in LOGS}
    changed = days if full_reload else sorted(stale | set(days))
    return publish_days(
        lake, masters, changed, found, run_id, loaded=days, full_reload=full_reload, profile=profile, export=export, notify=notify
    )


def publish_days(
    lake: Lakehouse,
    masters: Masters,
    days: list[dt.date],
    found: dict[str, set[dt.date]],
    run_id: str,
    *,
    loaded: list[dt.date],
    full_reload: bool = False,
    profile: str = "default",
    export: bool = True,
    notify: ProgressHook = lambda stage: None,
) -> LoadResult:
    """Steps 4 to 8 of a load: from the landed rows of ``days`` to published gold.

    ``found`` names the days with landed rows by log, ``loaded`` the days to record as loaded.
    """
    spark = lake.spark
    notify("silver")
    landed = {log: lake.read_bronze(log).where(F.col("event_date").isin(days)) for log in LOGS}
    classified = {
        "watch": cleanse.classify_watch(landed["watch"], masters),
        "search": cleanse.classify_search(landed["search"], masters),
    }
    replace = partial(lake.replace_days, only_these_days=full_reload)
    together(spark, *[partial(replace, classified[log], lake.silver(log), days, found[log]) for log in LOGS])

    notify("stages")
    silver = {log: lake.read_silver(log) for log in LOGS}
    day_stages = quality.stage_counts(
        landed["watch"],
        silver["watch"].where(F.col("event_date").isin(days)),
        landed["search"],
        silver["search"].where(F.col("event_date").isin(days)),
    ).withColumn("run_id", F.lit(run_id))
    with_rows = found["watch"] | found["search"]
    refresh, _ = together(
        spark,
        lambda: None if full_reload else day_refresh(lake, days),
        partial(replace, day_stages, lake.path("stages"), days, with_rows),
    )
    lake.note_finished(run_id)

    notify("gold")
    all_stages = lake.read_stages()
    mart_rows, checks = stage_and_check_gold(
        lake,
        masters,
        cleanse.watch_accepted(silver["watch"]),
        cleanse.search_accepted(silver["search"]),
        all_stages,
        run_id,
        refresh,
    )

    notify("report")
    gold_counts = {m: F.lit(mart_rows.get(m, 0)) for m in MARTS}
    report = quality.quality_report(all_stages.where(F.col("event_date").isin(days)), gold_counts, profile)
    lake.replace_days(report, lake.path("reports", "quality"), days, with_rows, only_these_days=full_reload)
    lake.write_report_json(days)

    published = all(checks.values())
    if not published:
        failed = sorted(name for name, ok in checks.items() if not ok)
        raise QualityGateError(f"quality gate failed for run {run_id}: {', '.join(failed)}")

    notify("publish")
    lake.publish(mart_rows, run_id)
    loaded_at = dt.datetime.now(dt.timezone.utc)
    lake.append(spark.createDataFrame([(d, run_id, loaded_at) for d in loaded], LOADS_SCHEMA), lake.path("loads"))

    exports = {}
    if export:
        notify("export")
        exports = export_published_marts(lake, {m: run_id for m in mart_rows})
    notify("done")
    return LoadResult(
        run_id=run_id,
        days=loaded,
        stages=lake.read_stages().where(F.col("event_date").isin(loaded)).select(*quality.STAGE_COLUMNS),
        mart_rows=mart_rows,
        checks=checks,
        published=published,
        exports=exports,
    )


def catch_up(
    spark: SparkSession,
    lake_root: str,
    subscribers: DataFrame,
    catalogue: DataFrame,
    logs: EventLogs,
    first: dt.date,
    last: dt.date,
    **options,
) -> list[LoadResult]:
    """Load, one day per run and in date order, each day from ``first`` to ``last`` not yet loaded.

    A failing day stops the run with its error; rerunning continues from that day, since
    days already loaded are skipped.
    """
    done = set(Lakehouse(spark, lake_root).loaded_days())
    results = []
    day = first
    while day <= last:
        if day not in done:
            results.append(load_days(spark, lake_root, subscribers, catalogue, logs, [day], **options))
        day += dt.timedelta(days=1)
    return results
