"""Load jobs over a lakehouse folder, on small hand-built logs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from audience_analytics.errors import LoadInterrupted, MasterDataError, MissingDeliveryError, QualityGateError
from audience_analytics.operators import quality
from audience_analytics.operators.quality import STAGE_COLUMNS
from audience_analytics.plans.jobs import gated_report
from audience_analytics.plans.lakehouse import MARTS, Lakehouse, together
from audience_analytics.plans.loads import load_days
from audience_analytics.sources.tables import EventLogs
from builders import catalogue, search_log, search_row, subscribers, watch_log, watch_row

D1, D2, D3 = dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1)


def logs(spark):
    watch = [
        watch_row("W1", event_date=D1, event_ts="2025-01-30 08:00:00", ingest_ts="2025-01-30 08:00:10"),
        watch_row("W1", event_date=D1, watched_minutes=60.0, ingest_ts="2025-01-30 09:00:00"),
        watch_row("W2", customer_id="C_UNKNOWN", event_date=D1),
        watch_row("W3", customer_id="C2", content_id="M2", watched_minutes=-5.0, event_date=D2),
        watch_row("W4", customer_id="C2", content_id="M3", watched_minutes=30.0, event_date=D2),
        watch_row("W1", event_date=D2),
        watch_row("W5", content_id="M3", watched_minutes=10.0, event_date=D3),
    ]
    search = [
        search_row("Q1", query=" Harbor ", event_date=D1),
        search_row("Q2", query="", event_date=D1),
        search_row("Q3", query="canyon, live", clicked=False, result_content_id=None, event_date=D3),
    ]
    return EventLogs(watch_log(spark, watch), search_log(spark, search))


def run(spark, root, days, **options):
    return load_days(spark, root, subscribers(spark), catalogue(spark), logs(spark), days, **options)


def table_rows(lake: Lakehouse):
    """Every table of the lakehouse as sorted row lists (gold: the published version)."""
    out = {}
    for log in ("watch", "search"):
        out[f"bronze_{log}"] = sorted(map(repr, lake.read_bronze(log).collect()))
        out[f"silver_{log}"] = sorted(map(repr, lake.read_silver(log).collect()))
    out["stages"] = sorted(map(repr, lake.read_stages().select(*STAGE_COLUMNS).collect()))
    for mart in MARTS:
        df = lake.read_mart(mart)
        out[mart] = sorted(map(repr, df.collect())) if df is not None else None
    return out


def test_replay_replaces_a_day(spark, workdir):
    run(spark, workdir, [D1])
    lake = Lakehouse(spark, workdir)
    first = table_rows(lake)
    result = run(spark, workdir, [D1])
    assert table_rows(lake) == first
    stages = {r["dataset"]: r for r in result.stages.collect()}
    assert (stages["watch"]["raw"], stages["watch"]["deduplicated"], stages["watch"]["duplicates"]) == (3, 2, 1)
    assert (stages["watch"]["accepted"], stages["watch"]["quarantined"]) == (1, 1)
    assert (stages["search"]["accepted"], stages["search"]["quarantined"]) == (1, 1)


def test_backfill_equals_daily_loads(spark, tmp_path):
    daily, backfill = str(tmp_path / "daily"), str(tmp_path / "backfill")
    for day in (D1, D2, D3):
        run(spark, daily, [day], export=False)
    run(spark, backfill, [D1, D2, D3], export=False)
    assert table_rows(Lakehouse(spark, daily)) == table_rows(Lakehouse(spark, backfill))


@pytest.mark.parametrize("stop_at", ["silver", "publish"])
def test_a_stopped_full_reload_leaves_no_trace_in_later_gold(spark, workdir, stop_at):
    def stop(stage):
        if stage == stop_at:
            raise LoadInterrupted(stage)

    run(spark, workdir, [D1, D2], export=False)
    with pytest.raises(LoadInterrupted):
        run(spark, workdir, [D1], export=False, full_reload=True, on_stage=stop)
    lake = Lakehouse(spark, workdir)
    assert lake.loaded_days() == []
    run(spark, workdir, [D3], export=False)
    accepted = lake.read_silver("watch").where("rejection_reason IS NULL").count()
    views = lake.read_mart("content_kpis").agg(F.sum("views")).first()[0]
    assert views == lake.read_mart("customer_profile").agg(F.sum("view_events")).first()[0] == accepted
    assert lake.read_stages().where("dataset = 'watch'").agg(F.sum("accepted")).first()[0] == accepted


def test_several_days_are_written_as_one_small_file_each(spark, workdir):
    rows = spark.range(0, 4000, 1, 8).select("id", F.date_add(F.lit(D1), (F.col("id") % 3).cast("int")).alias("event_date"))
    Lakehouse(spark, workdir).replace_days(rows, f"{workdir}/table", [D1, D2, D3], {D1, D2, D3})
    assert [len(glob.glob(f"{workdir}/table/event_date={day}/*.parquet")) for day in (D1, D2, D3)] == [1, 1, 1]
    assert spark.read.parquet(f"{workdir}/table").count() == 4000


def test_days_rewritten_by_a_stopped_load_are_recomputed_in_gold(spark, tmp_path):
    clean, stopped = str(tmp_path / "clean"), str(tmp_path / "stopped")
    run(spark, clean, [D1, D2, D3], export=False)

    def stop(at):
        if at == "gold":
            raise LoadInterrupted(at)

    run(spark, stopped, [D1], export=False)
    with pytest.raises(LoadInterrupted):
        run(spark, stopped, [D2], export=False, on_stage=stop)
    run(spark, stopped, [D3], export=False)
    kpis = {r["event_date"] for r in Lakehouse(spark, stopped).read_mart("content_kpis").collect()}
    assert kpis == {D1, D2, D3}
    assert table_rows(Lakehouse(spark, stopped)) == table_rows(Lakehouse(spark, clean))


def test_full_reload_keeps_only_requested_days(spark, workdir):
    run(spark, workdir, [D1, D2, D3], export=False)
    run(spark, workdir, [D1], full_reload=True, export=False)
    lake = Lakehouse(spark, workdir)
    for log in ("watch", "search"):
        assert {r["event_date"] for r in lake.read_silver(log).collect()} == {D1}
    assert {r["event_date"] for r in lake.read_stages().collect()} == {D1}
    profile = {r["customer_id"]: r["view_events"] for r in lake.read_mart("customer_profile").collect()}
    assert profile == {"C1": 1, "C2": 0, "C3": 0}
    assert lake.loaded_days() == [D1]


def test_day_without_rows_in_a_log_is_emptied_on_replay(spark, workdir):
    run(spark, workdir, [D1, D3], export=False)
    lake = Lakehouse(spark, workdir)
    assert lake.read_silver("search").where(F.col("event_date") == D1).count() == 2
    corrected = EventLogs(logs(spark).watch, search_log(spark, [search_row("Q9", event_date=D2)]))
    load_days(spark, workdir, subscribers(spark), catalogue(spark), corrected, [D1], export=False)
    assert lake.read_silver("search").where(F.col("event_date") == D1).count() == 0
    assert lake.read_bronze("search").where(F.col("event_date") == D1).count() == 0
    assert lake.read_silver("search").where(F.col("event_date") == D3).count() == 1


def test_corrected_replay_empties_the_quarantine(spark, workdir):
    run(spark, workdir, [D1], export=False)
    lake = Lakehouse(spark, workdir)
    accepted_before = sorted(map(repr, lake.read_silver("watch").where(F.col("rejection_reason").isNull()).collect()))
    watch_fixed = lake.read_silver("watch").where(F.col("rejection_reason").isNull()).select(*logs(spark).watch.columns)
    search_fixed = lake.read_silver("search").where(F.col("rejection_reason").isNull()).select(*logs(spark).search.columns)
    fixed_dir = os.path.join(workdir, "_fixed")
    watch_fixed.write.parquet(fixed_dir + "/watch")
    search_fixed.write.parquet(fixed_dir + "/search")
    fixed = EventLogs(spark.read.parquet(fixed_dir + "/watch"), spark.read.parquet(fixed_dir + "/search"))
    result = load_days(spark, workdir, subscribers(spark), catalogue(spark), fixed, [D1], export=False)
    assert lake.read_silver("watch").where(F.col("rejection_reason").isNotNull()).count() == 0
    assert sorted(map(repr, lake.read_silver("watch").where(F.col("rejection_reason").isNull()).collect())) == accepted_before
    for r in result.stages.collect():
        assert (r["quarantined"], r["duplicates"]) == (0, 0) and r["raw"] == r["deduplicated"] == r["accepted"]


def test_failed_gate_keeps_previous_gold_and_writes_the_report(spark, workdir):
    run(spark, workdir, [D1], export=False)
    lake = Lakehouse(spark, workdir)
    before = lake.current_publications()
    rejected_only = EventLogs(
        watch_log(spark, [watch_row("X1", customer_id="C_UNKNOWN", event_date=D2)]),
        search_log(spark, [search_row("Y1", customer_id="C_UNKNOWN", event_date=D2)]),
    )
    with pytest.raises(QualityGateError):
        load_days(spark, workdir, subscribers(spark), catalogue(spark), rejected_only, [D2], full_reload=True)
    assert lake.current_publications() == before
    report = {r["event_date"]: r for r in lake.read_reports().collect()}
    assert report[D2]["status"] == "FAIL"
    assert report[D2]["assertions"]["content_mart_nonempty"] is False
    assert report[D2]["gold"]["content_kpis"] == 0


def test_missing_day_fails_before_writing(spark, workdir):
    with pytest.raises(MissingDeliveryError):
        run(spark, workdir, [D1, dt.date(2025, 3, 1)])
    assert glob.glob(os.path.join(workdir, "*")) == []


def test_bad_masters_fail_before_writing(spark, workdir):
    subs = [("C1", "Ann", None, 12, 19.99, "North", dt.date(2024, 1, 1), "active")]
    with pytest.raises(MasterDataError):
        load_days(spark, workdir, subscribers(spark, subs), catalogue(spark), logs(spark), [D1])
    assert glob.glob(os.path.join(workdir, "*")) == []


@pytest.mark.parametrize("stage", ["silver", "gold", "publish"])
def test_restart_after_a_stop_equals_one_load(spark, tmp_path, stage):
    clean, stopped = str(tmp_path / "clean"), str(tmp_path / "stopped")
    run(spark, clean, [D1, D2], export=False)

    def stop(at):
        if at == stage:
            raise LoadInterrupted(at)

    with pytest.raises(LoadInterrupted):
        run(spark, stopped, [D1, D2], export=False, on_stage=stop)
    run(spark, stopped, [D1, D2], export=False)
    assert table_rows(Lakehouse(spark, stopped)) == table_rows(Lakehouse(spark, clean))


def test_csv_export_is_sorted_with_header_and_utc_timestamps(spark, workdir):
    result = run(spark, workdir, [D1, D2, D3])
    export = result.exports["search_trends"]
    assert export["header"] == "event_date,query,result_category,searches,clicks,click_through_rate"
    lines = []
    for part in sorted(glob.glob(os.path.join(export["path"], "part-*.csv"))):
        with open(part, encoding="utf-8") as handle:
            content = handle.read().splitlines()
        if content:
            assert content[0] == export["header"]
            lines.extend(content[1:])
    assert lines == ["2025-01-30,harbor,Drama,1,1,1.0", '2025-02-01,"canyon, live",,1,0,0.0']
    profile = result.exports["customer_profile"]
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(profile["path"], "part-*.csv"))))
    assert "2025-02-01T10:00:00.000000Z" in text
    assert profile["rows"] == 3


def test_stage_columns(spark, workdir):
    assert run(spark, workdir, [D3], export=False).stages.columns == STAGE_COLUMNS


@pytest.mark.parametrize("stage", ["landing", "silver", "stages", "gold", "report"])
def test_marts_agree_after_a_load_that_stopped_anywhere(spark, workdir, stage):
    def stop(at):
        if at == stage:
            raise LoadInterrupted(at)

    run(spark, workdir, [D1], export=False)
    with pytest.raises(LoadInterrupted):
        run(spark, workdir, [D2], export=False, on_stage=stop)
    run(spark, workdir, [D3], export=False)
    lake = Lakehouse(spark, workdir)
    by_title = lake.read_mart("content_kpis").agg(F.sum("views")).first()[0]
    by_customer = lake.read_mart("customer_profile").agg(F.sum("view_events")).first()[0]
    assert by_title == by_customer == (2 if stage in ("landing", "silver") else 4)


def test_full_reload_under_a_session_that_overwrites_dynamically(spark, workdir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        run(spark, workdir, [D1, D2], export=False)
        run(spark, workdir, [D3], full_reload=True, export=False)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r["event_date"] for r in Lakehouse(spark, workdir).read_silver("watch").collect()} == {D3}


def test_a_failing_report_is_written_before_the_job_fails(spark, workdir):
    stages = run(spark, workdir, [D1], export=False).stages
    lake = Lakehouse(spark, workdir + "/report")
    report = quality.quality_report(stages, {m: F.lit(0 if m == "search_trends" else 1) for m in MARTS}, "nightly")
    with pytest.raises(QualityGateError):
        gated_report(lake, report)
    assert [(r["event_date"], r["status"]) for r in lake.read_reports().collect()] == [(D1, "FAIL")]
    assert spark.read.json(lake.path("reports", "quality-json")).first()["status"] == "FAIL"


def test_steps_of_a_load_run_at_the_same_time_and_all_end(spark):
    meeting, ended = Barrier(2, timeout=20), []

    def fail():
        meeting.wait()
        raise LoadInterrupted("stopped")

    def finish():
        meeting.wait()
        time.sleep(0.2)
        ended.append(True)

    with pytest.raises(LoadInterrupted):
        together(spark, fail, finish)
    assert ended
