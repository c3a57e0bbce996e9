"""Sources, sinks and the document pipeline on small inputs the tests build."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.normalize import infer_types
from farebox.operators.relational import rename_columns
from farebox.session import new_database
from farebox.sinks.tables import create_table, materialize, truncate_reload, write_files, write_verified
from farebox.sources.files import read_monthly_files
from farebox.sources.records import external_parquet_table, load_seed, read_json_records, read_records


def test_json_records_top_level_and_under_key(spark, scratch):
    with open(f"{scratch}/a.json", "w") as f:
        json.dump({"products": [{"brand": "A", "price": 2.0}, {"price": 4.0}], "total": 2}, f)
    rows = read_json_records(spark, f"{scratch}/a.json", "products").collect()
    assert sorted((r["price"], r["brand"]) for r in rows) == [(2.0, "A"), (4.0, None)]
    with open(f"{scratch}/b.json", "w") as f:
        json.dump([{"x": 1}, {"x": 2}], f)
    assert read_json_records(spark, f"{scratch}/b.json").count() == 2


def test_in_memory_records_and_external_parquet(spark, scratch):
    df = read_records(spark, [{"a": 1, "b": "x"}, {"a": 2, "b": None}], "a bigint, b string")
    df.write.parquet(f"{scratch}/p1")
    df.write.parquet(f"{scratch}/p2")
    db = new_database(spark, "ext_parquet")
    table = external_parquet_table(spark, f"{db}.t", f"{scratch}/p*")
    assert table.count() == 4


def test_seed_keeps_text_and_casts_overrides(spark, scratch):
    # Made-up lookup rows for the test, quoted with CRLF line ends.
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\r\n"1","EWR","Newark Airport","EWR"\r\n"264","Unknown","NA","N/A"\r\n')
    db = new_database(spark, "seed")
    seed = load_seed(spark, f"{scratch}/zones.csv", {"locationid": "bigint"}, table=f"{db}.zones")
    rows = {r["LocationID"]: (r["Zone"], r["service_zone"]) for r in seed.collect()}
    assert rows == {1: ("Newark Airport", "EWR"), 264: ("NA", "N/A")}
    assert dict(seed.dtypes)["LocationID"] == "bigint"


def test_rename_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "vendor_id int")
    assert rename_columns(df, {"vendor_id": "VendorID"}).columns == ["VendorID"]
    with pytest.raises(ValueError):
        rename_columns(df, {"rate_code": "RatecodeID"})


def test_infer_types_promotes_only_when_every_value_fits(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "2024-01-01 10:00:00", "true", "x"), ("2", None, None, "false", "7"), (None, "3", "2024-01-02 00:00:00", None, "y")],
        "a string, b string, c string, d string, e string",
    )
    out, chosen = infer_types(df)
    assert chosen == {"a": "bigint", "b": "double", "c": "timestamp", "d": "boolean"}
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "boolean", "e": "string"}


def test_monthly_file_selection_skips_missing_months(spark, scratch):
    for month in ("2024-01", "2024-03"):
        with open(f"{scratch}/yellow_tripdata_{month}.csv", "w") as f:
            f.write("a,b\n1,x\n")
    df, files = read_monthly_files(spark, scratch, "yellow", ["2024-01", "2024-02", "2024-03"], "a bigint, b string")
    assert [os.path.basename(p) for p in files] == ["yellow_tripdata_2024-01.csv", "yellow_tripdata_2024-03.csv"]
    assert sorted(r["filename"] for r in df.collect()) == ["yellow_tripdata_2024-01.csv", "yellow_tripdata_2024-03.csv"]


def test_truncate_reload_and_verified_writes(spark, scratch):
    db = new_database(spark, "reload")
    create_table(spark, f"{db}.staging", "a bigint, b string")
    truncate_reload(spark.createDataFrame([(1, "x"), (2, "y")], "a bigint, b string"), f"{db}.staging")
    truncate_reload(spark.createDataFrame([(3, "z")], "a bigint, b string"), f"{db}.staging")
    assert [tuple(r) for r in spark.table(f"{db}.staging").collect()] == [(3, "z")]
    counts = write_verified(spark.range(10).withColumn("d", F.lit("2024-01-01")), f"{scratch}/verified", partition_by=["d"])
    assert counts == {"rows_written": 10, "rows_read_back": 10}
    write_files(spark.range(3), f"{scratch}/csv", "csv")
    write_files(spark.range(3), f"{scratch}/json", "json")
    assert spark.read.option("header", "true").csv(f"{scratch}/csv").count() == 3
    materialize(spark.range(2), f"{db}.view_me", "view")
    assert spark.table(f"{db}_view_me").count() == 2
