"""Loading delivered CSV files. All files, names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from audience_analytics.errors import MasterDataError
from audience_analytics.plans.deliveries import load_folder
from audience_analytics.plans.lakehouse import MARTS, Lakehouse

D1, D2, D3 = dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1)
SUBSCRIBERS = (
    "customer_id,full_name,plan_type,contract_months,monthly_fee_usd,region,signup_date,status,referral_code\n"
    'C1,"Ann, the ""first""",Premium,12,19.99,North,2024-01-01,active,R1\n'
    "C2,,Mobile,1,n/a,South,2024-02-01,paused,\n"
)
CATALOGUE = "﻿content_id,title,category,duration_minutes,release_year\r\nM1,Harbor,Drama,100,2020\r\nM2,Canyon,Action,90,\r\n"
WATCH = "event_id,customer_id,content_id,session_id,event_ts,device,watched_minutes,ingest_ts"
SEARCH = "search_id,customer_id,query,result_content_id,clicked,search_ts,device,ingest_ts"
FILES = {
    "master/subscribers/batch-1.csv": SUBSCRIBERS,
    "master/catalogue/batch-1.csv": CATALOGUE,
    f"event_date={D1}/watch_events/batch-1.csv": f"{WATCH}\nW1,C1,M1,S1,2025-01-30T10:00:00Z,Mobile,50,2025-01-30T10:00:10Z\n",
    # Moved and additional columns are read by name.
    f"event_date={D1}/watch_events/batch-2.csv": "app_version,watched_minutes,event_id,content_id,customer_id,session_id,event_ts,ingest_ts\n"
    "1.2,30,W2,M2,C2,S2,2025-01-30T11:00:00Z,2025-01-30T11:00:10Z\n1.2,60,W1,M1,C1,S1,2025-01-30T10:00:00Z,2025-01-30T12:00:00Z\n",
    # A renamed required column: the file is refused.
    f"event_date={D1}/watch_events/batch-3.csv": WATCH.replace("watched_minutes", "watched_mins") + "\nW3,C1,M1,S1,2025-01-30T10:00:00Z,Mobile,50,2025-01-30T10:00:10Z\n",
    f"event_date={D1}/search_events/batch-1.csv": f"{SEARCH}\nQ1,C1,harbor,M1,TRUE,2025-01-30T09:00:00Z,Mobile,\nQ2,C9,harbor,,no,2025-01-30T09:00:00Z,Mobile,\n",
    f"event_date={D2}/search_events/batch-1.csv": SEARCH.replace("query", "search_text") + "\nQ3,C1,harbor,M1,true,2025-01-31T09:00:00Z,Mobile,\n",
    f"event_date={D3}/watch_events/batch-1.csv": "",
    f"event_date={D3}/search_events/batch-1.csv": f"{SEARCH}\nQ4,C2,canyon,M2,false,2025-02-01T09:00:00Z,Mobile,\n",
}


def raw_folder(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = root / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root / "raw")


def test_a_raw_folder_becomes_published_gold(spark, tmp_path):
    rows = load_folder(spark, str(tmp_path / "lake"), raw_folder(tmp_path, FILES)).collect()
    assert {(r.event_date, r.dataset): tuple(r)[2:] for r in rows} == {
        (D1, "watch"): (3, 1, 3, 2, 1, 2, 0),
        (D1, "search"): (1, 0, 2, 2, 0, 1, 1),
        (D2, "search"): (1, 1, 0, 0, 0, 0, 0),
        (D3, "search"): (1, 0, 1, 1, 0, 1, 0),
    }
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    refused = spark.read.parquet(lake.path("refused_files")).collect()
    assert sorted((r.event_date, r.missing) for r in refused) == [(D1, ["watched_minutes"]), (D2, ["query"])]
    assert sorted((r.event_id, r.watched_minutes) for r in lake.read_silver("watch").collect()) == [("W1", 60.0), ("W2", 30.0)]
    assert lake.loaded_days() == [D1, D3]
    assert {r.customer_id: r.full_name for r in lake.read_mart("customer_profile").collect()} == {"C1": 'Ann, the "first"', "C2": None}
    assert all(lake.run_folders("exports", mart) for mart in MARTS)
    assert spark.read.json(lake.path("reports", "quality-json")).count() == 2


def test_bad_masters_stop_the_load_before_it_writes(spark, tmp_path):
    files = FILES | {"master/subscribers/batch-2.csv": SUBSCRIBERS}
    with pytest.raises(MasterDataError):
        load_folder(spark, str(tmp_path / "lake"), raw_folder(tmp_path, files))
    assert not (tmp_path / "lake").exists()
