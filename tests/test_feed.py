"""Delivered CSV feeds: the line parser against Python's csv module, and the contract check.

The lines below are made up for the tests, including the deliberately malformed ones.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from audience_analytics.sources import feed
from audience_analytics.functions import csv_cells
from audience_analytics.functions.csv_cells import split_cells
from helpers import duckdb_rows

WATCH_HEADER = "event_id,customer_id,content_id,session_id,event_ts,device,watched_minutes,ingest_ts"
SEARCH_HEADER = "search_id,customer_id,query,result_content_id,clicked,search_ts,device,ingest_ts"

ODD_LINES = [
    'W-1,C1,M1,S1,2025-02-01T10:00:00Z,Mobile,12.5,2025-02-01T10:00:30Z',
    'W-2,C1,M1,S1,2025-02-01T10:00:00+00:00,Smart TV,"12,5",2025-02-01T10:00:30Z\r',
    'W-3, C2 ,M1,,not-a-time,Tablet,n/a,2025/02/01 10:00:00',
    'W-4,C1,M1,S1,2025-02-01T10:00:00Z,Desktop,7',
    'W-5,C1,M1,S1,2025-02-01T10:00:00Z,Desktop,7.25,2025-02-01T10:00:30Z,9.1.0',
    '"W-6","C ""quoted"" name",M1,S1,2025-02-01T10:00:00.5Z,"a,b",1e2,2025-02-01T10:00:30Z',
    ',,,,,,,',
]


def feed_lines(spark, lines_by_file: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in lines_by_file.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def python_cells(line: str) -> list:
    cells = next(csv.reader(io.StringIO(line[:-1] if line.endswith("\r") else line)))
    return [c if c != "" else None for c in cells]


def test_split_cells_matches_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    got = [r["cells"] for r in df.select(split_cells(F.col("line")).alias("cells")).collect()]
    assert got == [python_cells(line) for line in ODD_LINES]


def test_watch_feed_scan_binds_by_position_and_nulls_bad_cells(spark):
    name = "raw/event_date=2025-02-01/watch_events/batch-0.csv"
    rows = {r["event_id"]: r for r in feed.watch_feed_scan(feed_lines(spark, {name: [WATCH_HEADER] + ODD_LINES})).collect()}
    assert len(rows) == len(ODD_LINES)
    utc = dt.datetime(2025, 2, 1, 10, 0, 0)
    assert rows["W-1"]["watched_minutes"] == 12.5 and rows["W-1"]["event_ts"] == utc
    assert rows["W-2"]["watched_minutes"] is None and rows["W-2"]["event_ts"] == utc
    assert rows["W-2"]["ingest_ts"] == dt.datetime(2025, 2, 1, 10, 0, 30)
    assert rows["W-3"]["customer_id"] == " C2 " and rows["W-3"]["session_id"] is None
    assert rows["W-3"]["event_ts"] is None and rows["W-3"]["watched_minutes"] is None and rows["W-3"]["ingest_ts"] is None
    assert rows["W-4"]["ingest_ts"] is None and rows["W-4"]["watched_minutes"] == 7.0
    assert rows["W-5"]["watched_minutes"] == 7.25
    assert rows["W-6"]["customer_id"] == 'C "quoted" name' and rows["W-6"]["device"] == "a,b"
    assert rows["W-6"]["event_ts"] == dt.datetime(2025, 2, 1, 10, 0, 0, 500000)
    assert rows[None]["customer_id"] is None
    assert {r["event_date"] for r in rows.values()} == {dt.date(2025, 2, 1)}


def test_search_feed_scan_parses_booleans_in_any_case(spark):
    name = "raw/event_date=2025-02-02/search_events/batch-0.csv"
    lines = [
        SEARCH_HEADER,
        'Q-1,C1,"harbor, ""live""",M1,TRUE,2025-02-02T01:00:00Z,Mobile,2025-02-02T01:00:05Z',
        "Q-2,C1,harbor,,False,2025-02-02T01:00:00Z,Mobile,2025-02-02T01:00:05Z",
        "Q-3,C1,harbor,,yes,2025-02-02T01:00:00Z,Mobile",
    ]
    rows = {r["search_id"]: r for r in feed.search_feed_scan(feed_lines(spark, {name: lines})).collect()}
    assert rows["Q-1"]["clicked"] is True and rows["Q-1"]["query"] == 'harbor, "live"'
    assert rows["Q-2"]["clicked"] is False and rows["Q-2"]["result_content_id"] is None
    assert rows["Q-3"]["clicked"] is None and rows["Q-3"]["ingest_ts"] is None


def test_schema_contract_violations(spark):
    files = {
        "raw/event_date=2025-02-01/watch_events/ok.csv": [WATCH_HEADER, ODD_LINES[0]],
        "raw/event_date=2025-02-01/watch_events/renamed.csv": [
            "\ufeff" + WATCH_HEADER.replace("watched_minutes", "watched_mins") + "\r",
            ODD_LINES[0],
        ],
        "raw/event_date=2025-02-01/watch_events/extra.csv": [WATCH_HEADER + ",app_version", ODD_LINES[4]],
        "raw/event_date=2025-02-01/watch_events/bad.csv": [WATCH_HEADER, ODD_LINES[1], ODD_LINES[2]],
        "raw/event_date=2025-02-01/search_events/swapped.csv": [
            "search_id,query,customer_id,result_content_id,clicked,search_ts,device,ingest_ts",
            "Q-1,harbor,C1,,yes,2025-02-02T01:00:00Z,Mobile,2025-02-02T01:00:05Z",
        ],
        "raw/event_date=2025-02-01/search_events/short.csv": [SEARCH_HEADER.rsplit(",", 1)[0]],
    }
    out = {r["file_name"].rsplit("/", 1)[1]: r for r in feed.schema_contract_violations(feed_lines(spark, files)).collect()}
    assert (out["ok.csv"]["passes"], out["ok.csv"]["bad_cells"]) == (True, 0)
    assert out["renamed.csv"]["missing"] == ["watched_minutes"] and out["renamed.csv"]["extra"] == ["watched_mins"]
    assert out["renamed.csv"]["passes"] is False
    assert out["extra.csv"]["extra"] == ["app_version"] and out["extra.csv"]["passes"] is True
    # Line 2 holds "12,5" minutes; line 3 holds not-a-time, n/a and a slash-dated ingest time.
    assert out["bad.csv"]["bad_cells"] == 4 and out["bad.csv"]["passes"] is False
    assert out["swapped.csv"]["moved"] == ["customer_id", "query"]
    assert out["swapped.csv"]["bad_cells"] == 1 and out["swapped.csv"]["dataset"] == "search"
    assert out["short.csv"]["missing"] == ["ingest_ts"] and out["short.csv"]["bad_cells"] == 0


def test_feed_scan_rows_per_file(spark, sf001):
    from audience_analytics.plans import queries

    scanned = queries.watch_feed_scan(spark, sf001).groupBy("file_name").count().collect()
    _, expected = duckdb_rows(
        sf001,
        "SELECT file_name, count(*) FROM feed_lines WHERE file_name LIKE '%/watch_events/%' AND line_no > 1 GROUP BY 1",
    )
    assert sorted((r[0], r[1]) for r in scanned) == sorted(expected)


def test_delivered_csv_files_read_like_the_line_scan(spark, tmp_path):
    import pytest

    from audience_analytics.sources.csv_files import read_delivered_csv

    day = dt.date(2025, 2, 1)
    folder = tmp_path / "raw" / "event_date=2025-02-01" / "watch_events"
    folder.mkdir(parents=True)
    lines = [WATCH_HEADER] + ODD_LINES
    (folder / "batch-0.csv").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    from_files = read_delivered_csv(spark, str(tmp_path / "raw"), [day], "watch")
    name = "raw/event_date=2025-02-01/watch_events/batch-0.csv"
    from_lines = feed.watch_feed_scan(feed_lines(spark, {name: lines})).drop("file_name", "line_no")
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_lines.collect()))
    with pytest.raises(FileNotFoundError):
        read_delivered_csv(spark, str(tmp_path / "raw"), [day, dt.date(2025, 2, 2)], "watch")


def _python_value(cell, kind):
    """Brute-force typing of one cell, following the documented rules."""
    import re

    if cell is None:
        return None
    if kind == "timestamp":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|\+00:00)", cell)
        if not m:
            return None
        frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
        return dt.datetime(*map(int, m.groups()[:6]), frac)
    if kind == "double":
        return float(cell) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", cell) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    return cell


def test_feed_scans_match_a_python_parse_of_the_whole_table(spark, sf001):
    from audience_analytics.plans import queries
    from audience_analytics.sources.feed import DECLARED

    kinds = {"timestamp": "timestamp", "double": "double", "boolean": "boolean", "string": "string"}
    _, lines = duckdb_rows(sf001, "SELECT file_name, line_no, line FROM feed_lines WHERE line_no > 1")
    for dataset, folder in (("watch", "/watch_events/"), ("search", "/search_events/")):
        fields = DECLARED[dataset].fields
        expected = []
        for file_name, line_no, line in lines:
            if folder not in file_name:
                continue
            cells = python_cells(line)
            values = [
                _python_value(cells[i] if i < len(cells) else None, kinds[f.dataType.simpleString()])
                for i, f in enumerate(fields)
            ]
            day = dt.date.fromisoformat(file_name.split("event_date=")[1][:10])
            expected.append((file_name, line_no, *values, day))
        scan = queries.watch_feed_scan if dataset == "watch" else queries.search_feed_scan
        got = [tuple(r) for r in scan(spark, sf001).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, expected)), dataset


def test_schema_check_matches_a_python_check_of_the_whole_table(spark, sf001):
    from audience_analytics.plans import queries
    from audience_analytics.sources.feed import DECLARED

    _, lines = duckdb_rows(sf001, "SELECT file_name, line_no, line FROM feed_lines ORDER BY file_name, line_no")
    files: dict = {}
    for file_name, line_no, line in lines:
        files.setdefault(file_name, []).append((line_no, line))
    expected = []
    for file_name, numbered in files.items():
        dataset = "watch" if "/watch_events/" in file_name else "search"
        declared = [f.name for f in DECLARED[dataset].fields]
        typed = {f.name: f.dataType.simpleString() for f in DECLARED[dataset].fields if f.dataType.simpleString() != "string"}
        header_line = dict(numbered)[1]
        header = header_line.removeprefix("\ufeff").removesuffix("\r").split(",")
        missing = [c for c in declared if c not in header]
        moved = [c for i, c in enumerate(declared) if c in header and header.index(c) != i]
        extra = [h for h in header if h not in declared]
        bad = 0
        for line_no, line in numbered:
            if line_no == 1:
                continue
            cells = python_cells(line)
            for name, kind in typed.items():
                if name in header:
                    pos = header.index(name)
                    cell = cells[pos] if pos < len(cells) else None
                    if cell is not None and _python_value(cell, kind) is None:
                        bad += 1
        passes = not missing and not moved and bad == 0
        expected.append((file_name, dataset, missing, moved, extra, bad, passes))
    got = [tuple(r) for r in queries.schema_contract_violations(spark, sf001).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_cells_around_lone_quotes_and_many_quoted_cells(spark):
    # Made-up lines with quotes that are never closed.
    many = ",".join(['"a,b"'] * 10_000)
    lines = spark.createDataFrame([(0, 'a,"b,c'), (1, 'a,b"c,d'), (2, 'a,b,"'), (3, many), (4, '"x""y,z",,q'), (5, "")], "k int, line string")
    cells = {r["k"]: r["cells"] for r in lines.select("k", csv_cells.split_cells(F.col("line")).alias("cells")).collect()}
    assert cells[0] == ["a", '"b,c']
    assert cells[1] == ["a", 'b"c', "d"]
    assert cells[2] == ["a", "b", '"']
    assert cells[3] == ["a,b"] * 10_000
    assert cells[4] == ['x"y,z', None, "q"]
    assert cells[5] == [None]


def test_timestamps_in_other_offsets_do_not_parse(spark):
    cells = ["2025-02-01T10:00:00Z", "2025-02-01T10:00:00+00:00", "2025-02-01T10:00:00+02:00"]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string")
    parsed = [r[0] for r in rows.select(csv_cells.parse_timestamp(F.col("cell"))).collect()]
    assert parsed[0] == parsed[1] is not None
    assert parsed[2] is None
