"""Continuous cleansing: batches in any order end as the batch queries would."""

from __future__ import annotations

import datetime as dt

import pytest

from audience_analytics.operators import cleanse, marts
from audience_analytics.streaming.cleansing import ContinuousCleansing
from builders import masters, watch_log, watch_row

D1, D2 = dt.date(2025, 1, 30), dt.date(2025, 1, 31)

BATCHES = [
    [
        watch_row("W1", watched_minutes=40.0, ingest_ts="2025-01-30 10:00:00", event_date=D1),
        watch_row(None, watched_minutes=5.0, event_date=D1),
        watch_row("W2", customer_id="C2", event_date=D2),
    ],
    [
        # A newer delivery of W1 moves it from accepted to quarantine.
        watch_row("W1", watched_minutes=-3.0, ingest_ts="2025-01-30 11:00:00", event_date=D1),
        watch_row(None, watched_minutes=5.0, event_date=D1),
    ],
    [
        # An older delivery arriving late loses to the version already stored.
        watch_row("W1", watched_minutes=70.0, ingest_ts="2025-01-30 09:00:00", event_date=D1),
        watch_row("W3", customer_id="C_UNKNOWN", event_date=D2),
    ],
]


def run_batches(spark, root, replay_last=False):
    m = masters(spark)
    stream = ContinuousCleansing(spark, "watch", m, root)
    for i, rows in enumerate(BATCHES):
        stream.process_batch(watch_log(spark, rows), i)
    if replay_last:
        stream.process_batch(watch_log(spark, BATCHES[-1]), len(BATCHES) - 1)
    return stream, m


def expected(spark, m):
    all_rows = [row for batch in BATCHES for row in batch]
    classified = cleanse.classify_watch(watch_log(spark, all_rows), m)
    return classified


def test_stream_matches_batch_outputs(spark, workdir):
    stream, m = run_batches(spark, workdir)
    batch = expected(spark, m)
    assert sorted(map(repr, stream.quarantine().collect())) == sorted(map(repr, cleanse.watch_quarantine(batch).collect()))
    assert sorted(map(repr, stream.accepted().collect())) == sorted(map(repr, cleanse.watch_accepted(batch).collect()))
    assert sorted(map(repr, stream.mart().collect())) == sorted(
        map(repr, marts.content_kpis(cleanse.watch_accepted(batch)).collect())
    )
    reasons = {r["event_id"]: r["rejection_reason"] for r in stream.quarantine().collect()}
    assert reasons["W1"] == "non_positive_watch_duration"


def test_replayed_batch_changes_nothing(spark, tmp_path):
    once, _ = run_batches(spark, str(tmp_path / "once"))
    twice, _ = run_batches(spark, str(tmp_path / "twice"), replay_last=True)
    assert sorted(map(repr, once.classified().collect())) == sorted(map(repr, twice.classified().collect()))
    assert sorted(map(repr, once.mart().collect())) == sorted(map(repr, twice.mart().collect()))


def test_compaction_changes_no_output(spark, tmp_path):
    plain, _ = run_batches(spark, str(tmp_path / "plain"))
    m = masters(spark)
    compacted = ContinuousCleansing(spark, "watch", m, str(tmp_path / "compacted"))
    compacted.process_batch(watch_log(spark, BATCHES[0]), 0)
    compacted.compact()
    for i, rows in enumerate(BATCHES[1:], start=1):
        compacted.process_batch(watch_log(spark, rows), i)
    compacted.process_batch(watch_log(spark, BATCHES[-1]), len(BATCHES) - 1)
    compacted.compact([D1])
    assert compacted.compacted_through()[D1] == len(BATCHES) - 1
    for name in ("classified", "quarantine", "accepted", "mart"):
        left = sorted(map(repr, getattr(plain, name)().collect()))
        right = sorted(map(repr, getattr(compacted, name)().collect()))
        assert left == right, name


def test_a_stopped_compaction_doubles_no_rows(spark, tmp_path, monkeypatch):
    stream, _ = run_batches(spark, str(tmp_path))
    # Rows without an ID are never merged, so reading them from two places would double them.
    stream.process_batch(watch_log(spark, [watch_row(None, event_date=D1)] * 2), 50)
    before = sorted(map(repr, stream.classified().collect()))

    def stop(*_):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as patched:
        patched.setattr(stream.lake, "append", stop)
        with pytest.raises(RuntimeError):
            stream.compact()
    assert sorted(map(repr, stream.classified().collect())) == before
    stream.compact()
    stream.compact()
    assert sorted(map(repr, stream.classified().collect())) == before


def test_a_refresh_reads_only_the_touched_days(spark, tmp_path):
    stream, _ = run_batches(spark, str(tmp_path))
    plan = stream.classified([D1])._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and all("event_date" in line.split("PartitionFilters")[1].split("]")[0] for line in filters)


def test_files_that_arrived_together_are_one_batch(spark, tmp_path):
    rows = [row for batch in BATCHES for row in batch]
    watch_log(spark, rows).repartition(5).write.parquet(str(tmp_path / "arrivals"))
    stream = ContinuousCleansing(spark, "watch", masters(spark), str(tmp_path / "out"))
    stream.start(str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")).awaitTermination()
    assert {row.batch_id for row in stream.changes().collect()} == {0}
    assert len(list((tmp_path / "out" / "changes" / "watch" / f"event_date={D1}").rglob("*.parquet"))) == 1
    assert sorted(map(repr, stream.classified().collect())) == sorted(map(repr, expected(spark, masters(spark)).collect()))
