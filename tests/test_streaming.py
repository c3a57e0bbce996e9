"""Streaming jobs on small files built by the tests, including a stop between writing and committing."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from farebox.plans.trip_schemas import YELLOW_DDL
from farebox.streaming.pages import PAGE_SCHEMA, ingest_page_stream, ingested_page_rows

T0 = dt.datetime(2024, 1, 31, 23, 30, 0, 123456)


def _yellow(spark, rows):
    cols = [c.split(" ")[0] for c in YELLOW_DDL.split(", ")]
    data = []
    for vendor, pickup, zone in rows:
        r = {c: None for c in cols}
        r.update({"VendorID": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=5),
                  "PULocationID": zone, "DOLocationID": "2", "fare_amount": 7.5, "trip_distance": 1.25})
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, YELLOW_DDL)


def _csv_file(spark, df, folder, name):
    """Write ``df`` as one headered CSV file ``folder/name`` (timestamps with microseconds)."""
    import glob
    import os
    import shutil

    tmp = f"{folder}/.build-{name}"
    (
        df.coalesce(1).write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(tmp)
    )
    part = glob.glob(f"{tmp}/part-*.csv")[0]
    os.makedirs(f"{folder}/staged", exist_ok=True)
    shutil.copy(part, f"{folder}/staged/{name}")
    return f"{folder}/staged/{name}"


def _record(i):
    # Made-up ride records for the test.
    return {"Trip_Dropoff_DateTime": f"2024-01-0{1 + i % 5} 10:00:00", "Trip_Pickup_DateTime": "2024-01-01 09:00:00",
            "Fare_Amt": 5 + i, "Passenger_Count": str(i % 3), "vendor_name": "VTS"}


def test_page_stream_stops_at_end_page_and_counts_repeats_once(spark, scratch):
    t = dt.datetime(2024, 7, 1)
    pages = [
        ("f", 1, t, json.dumps([_record(0), _record(1)])),
        ("f", 2, t + dt.timedelta(seconds=1), json.dumps([_record(2)])),
        ("f", 2, t + dt.timedelta(seconds=2), json.dumps([_record(2)])),
        ("f", 3, t + dt.timedelta(seconds=3), "[]"),
        ("f", 4, t + dt.timedelta(seconds=4), json.dumps([_record(9)])),
        ("g", 1, t + dt.timedelta(seconds=5), json.dumps([_record(3)])),
    ]
    watch, out, ckpt = f"{scratch}/pages", f"{scratch}/rows", f"{scratch}/ckpt"
    for i, page in enumerate(pages):
        spark.createDataFrame([page], PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(watch)
        if i in (2, 5):
            ingest_page_stream(spark, watch, out, ckpt)
    rows = ingested_page_rows(spark, out).collect()
    assert sorted(r["fare_amt"] for r in rows) == [5.0, 6.0, 7.0, 8.0]
    assert {r["passenger_count"] for r in rows} == {0, 1, 2}


def test_corrupt_page_fails_the_read(spark):
    from farebox.sources.pages import read_listing_records

    # A made-up page whose body is not JSON.
    bad = spark.createDataFrame([("f", 1, dt.datetime(2024, 7, 1), "{not json")], PAGE_SCHEMA)
    with pytest.raises(Exception):
        read_listing_records(bad).collect()
