"""Deduplication against a brute-force version on generated logs with odd values."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from audience_analytics.operators.dedup import watch_dedup
from builders import watch_log

DAYS = [dt.date(2025, 1, 30), dt.date(2025, 1, 31)]
TIMES = [None, dt.datetime(2025, 1, 30, 8, 0, 0), dt.datetime(2025, 1, 30, 9, 0, 0)]

rows = st.tuples(
    st.sampled_from([None, "W1", "W2"]),
    st.sampled_from([None, "C1", "C2"]),
    st.sampled_from(["M1", None]),
    st.just("S1"),
    st.sampled_from(TIMES[1:]),
    st.sampled_from(["Mobile", None]),
    st.sampled_from([None, float("nan"), 0.0, 1.5, 20.0]),
    st.sampled_from(TIMES),
    st.sampled_from(DAYS),
)


def _text(v):
    return (v is None, v or "")


def _number(v):
    return (v is None, v is not None and math.isnan(v), 0.0 if v is None or math.isnan(v) else v)


def winner_key(r):
    """Sort key putting the winning version first: latest ingest_ts (NULL earliest), then ties."""
    event_id, customer, content, session, event_ts, device, minutes, ingest, day = r
    return (
        ingest is None,
        -(ingest.timestamp() if ingest else 0),
        _text(customer),
        _text(content),
        _text(session),
        (event_ts is None, event_ts or dt.datetime.min),
        _text(device),
        _number(minutes),
    )


def brute_force(log):
    kept = [r for r in log if r[0] is None]
    groups: dict = {}
    for r in log:
        if r[0] is not None:
            groups.setdefault((r[8], r[0]), []).append(r)
    kept += [min(g, key=winner_key) for g in groups.values()]
    return kept


def canonical(rs):
    return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rs)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(rows, min_size=1, max_size=12), partitions=st.integers(1, 4))
def test_dedup_matches_brute_force(spark, log, partitions):
    got = watch_dedup(watch_log(spark, log).repartition(partitions)).collect()
    assert canonical(tuple(r) for r in got) == canonical(brute_force(log))
