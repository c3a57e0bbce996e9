"""Small hand-built inputs for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from farebox.functions.casts import int_code, safe_cast, to_money
from farebox.functions.codes import payment_type_description
from farebox.functions.hashing import row_fingerprint_hex
from farebox.functions.text import snake_case
from farebox.functions.time import minute_diff, month_start
from farebox.operators.normalize import normalize_names, unnest_child_tables
from farebox.operators.relational import dedupe_by_key, filter_date_between, filter_timestamp_range
from farebox.plans import trip_models
from farebox.plans.monthly_loads import load_month, loaded_rows, monthly_files
from farebox.plans.products import product_records
from farebox.plans.trip_schemas import YELLOW_DDL
from farebox.session import new_database
from farebox.sources.files import external_csv_table, read_csv_strict

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def yellow_rows(spark, rows):
    """Raw yellow rows from partial dicts; unspecified columns are null (amounts 0)."""
    cols = [c.split(" ")[0] for c in YELLOW_DDL.split(", ")]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update({c: 0.0 for c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                      "improvement_surcharge", "total_amount")})
        base.update({"tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=9),
                     "filename": "yellow_tripdata_2024-01.csv"})
        base.update(r)
        full.append(tuple(base[c] for c in cols + ["filename"]))
    return spark.createDataFrame(full, YELLOW_DDL + ", filename string")


def test_dedupe_keeps_first_in_column_order_under_any_partitioning(spark):
    rows = [{"VendorID": "1", "fare_amount": 9.0}, {"VendorID": "1", "fare_amount": 5.0}, {"VendorID": "1", "fare_amount": 7.0}]
    for parts in (1, 3):
        raw = yellow_rows(spark, rows).repartition(parts)
        staged = trip_models.stg_yellow_trips(raw).collect()
        assert len(staged) == 1
        assert staged[0]["fare_amount"] == decimal.Decimal("5.00")


def test_dedupe_by_key_nulls_first(spark):
    df = spark.createDataFrame([(1, None, 2), (1, "a", 1), (2, "b", 3)], "k int, s string, v int")
    out = {r["k"]: (r["s"], r["v"]) for r in dedupe_by_key(df, ["k"]).collect()}
    assert out == {1: (None, 2), 2: ("b", 3)}


def test_test_run_cap(spark):
    rows = [{"VendorID": "1", "tpep_pickup_datetime": T0 + dt.timedelta(seconds=i)} for i in range(150)]
    raw = yellow_rows(spark, rows)
    assert trip_models.stg_yellow_trips(raw, is_test_run=True).count() == 100
    assert trip_models.stg_yellow_trips(raw).count() == 150


def test_same_trip_key_in_both_services_gives_two_facts(spark):
    y = trip_models.stg_yellow_trips(yellow_rows(spark, [{"VendorID": "2", "PULocationID": "1", "DOLocationID": "2"}]))
    g = y.withColumn("trip_type", F.lit(1).cast("bigint"))
    zones = spark.createDataFrame([(1, "A", "Z1", "Boro Zone"), (2, "B", "Z2", "Yellow Zone")], "locationid bigint, borough string, zone string, service_zone string")
    fact = trip_models.fact_trips(g, y, trip_models.dim_zones(zones)).collect()
    assert len(fact) == 2 and len({r["tripid"] for r in fact}) == 1
    assert {r["service_type"] for r in fact} == {"Green", "Yellow"}


def test_unknown_missing_and_shared_name_zones(spark):
    rows = [
        {"VendorID": "1", "PULocationID": "1", "DOLocationID": "2", "tpep_pickup_datetime": T0},
        {"VendorID": "1", "PULocationID": "2", "DOLocationID": "1", "tpep_pickup_datetime": T0 + dt.timedelta(seconds=1)},
        {"VendorID": "1", "PULocationID": "3", "DOLocationID": "1", "tpep_pickup_datetime": T0 + dt.timedelta(seconds=2)},
        {"VendorID": "1", "PULocationID": "9", "DOLocationID": "1", "tpep_pickup_datetime": T0 + dt.timedelta(seconds=3)},
    ]
    y = trip_models.stg_yellow_trips(yellow_rows(spark, rows))
    zones = spark.createDataFrame(
        [(1, "A", "Same", "Boro Zone"), (2, "B", "Same", "N/A"), (3, "Unknown", "NA", "N/A")],
        "locationid bigint, borough string, zone string, service_zone string",
    )
    dim = trip_models.dim_zones(zones)
    assert {r["service_zone"] for r in dim.collect()} == {"Green Zone", "N/A"}
    fact = trip_models.fact_trips(y.limit(0), y, dim)
    assert fact.count() == 2
    mart = trip_models.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1 and mart[0]["total_monthly_trips"] == 2


def test_insert_only_merge_loads_batch_repeats_once_then_nothing(spark):
    rows = [{"VendorID": "1", "fare_amount": 5.0}, {"VendorID": "1", "fare_amount": 5.0}]
    raw = yellow_rows(spark, rows)
    db = new_database(spark, "edge_merge")
    table = f"{db}.yellow_tripdata"
    assert load_month(raw, table, "yellow") == 2
    assert load_month(raw, table, "yellow") == 0
    assert loaded_rows(spark, table).count() == 2
    assert monthly_files(raw) == ["yellow_tripdata_2024-01.csv"]


def test_fingerprint_collides_without_separator_and_is_never_null(spark):
    df = spark.createDataFrame([(None, "1", "23"), (None, "12", "3")], "v string, a string, b string")
    fps = [r[0] for r in df.select(row_fingerprint_hex(["v", "a", "b"])).collect()]
    assert fps[0] == fps[1] and fps[0] is not None
    sep = [r[0] for r in df.select(row_fingerprint_hex(["v", "a", "b"], sep="|")).collect()]
    assert sep[0] != sep[1]


def test_payment_decoding(spark):
    df = spark.createDataFrame([(None,), (5,), (7,)], "payment_type bigint")
    out = df.select(F.coalesce("payment_type", F.lit(0)), payment_type_description("payment_type")).collect()
    assert [tuple(r) for r in out] == [(0, "EMPTY"), (5, "Unknown"), (7, "EMPTY")]


def test_whole_day_and_timestamp_bounds_differ_on_last_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 15, 12, 0),)], "ts timestamp_ntz")
    assert filter_date_between(df, "ts", "2024-03-01", "2024-03-15").count() == 1
    assert filter_timestamp_range(df, "ts", "2024-03-01 00:00:00", "2024-03-15 00:00:00").count() == 0


def test_minute_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minute_diff("a", "b")).first()[0] == 1
    assert df.select(minute_diff("b", "a")).first()[0] == -1
    gap = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59, 30), dt.datetime(2024, 3, 10, 2, 30, 0))], "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert gap.select(minute_diff("a", "b")).first()[0] == 31
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_decimal_and_safe_casts(spark):
    df = spark.createDataFrame([(".20", 0.2, "x"), ("1.0", 1.5, " 161")], "t string, d double, code string")
    out = df.select(to_money("d"), int_code("t"), int_code("code"), safe_cast("t", "int")).collect()
    assert out[0][0] == decimal.Decimal("0.20")
    assert out[0][1] is None and out[1][1] is None
    assert out[1][2] == 161


def test_month_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 30),)], "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(month_start("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2024, 3, 1)


def test_text_timestamps_keep_wall_clock_in_any_session_zone(spark):
    from farebox.functions.casts import parse_timestamp
    from farebox.functions.time import ntz_literal

    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-02-30 10:00:00",), ("2024-01-01 10:00:00.25",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
        lit = df.select(ntz_literal(dt.datetime(2024, 3, 10, 2, 30))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None, dt.datetime(2024, 1, 1, 10, 0, 0, 250000)]
    assert lit == dt.datetime(2024, 3, 10, 2, 30)


def test_absent_brand_is_na_and_json_null_stays_null(spark):
    body = json.dumps({"products": [{"id": 1, "price": 2.5}, {"id": 2, "brand": None, "price": 3.0}, {"id": 3, "brand": "X"}]})
    docs = spark.createDataFrame([(1, T0, body), (2, T0, json.dumps({"products": []}))], "doc_id bigint, fetched_at timestamp_ntz, body string")
    rows = {r["product_id"]: r["brand"] for r in product_records(docs).collect()}
    assert rows == {1: "N/A", 2: None, 3: "X"}


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in a.unionByName(b).collect()) == [(1, "x"), (2, "y")]


def test_csv_surplus_value_fails_strict_and_is_ignored_by_external_table(spark, scratch):
    path = f"{scratch}/t.csv"
    # Made-up CSV for the test: one line with a surplus value, one line cut short.
    with open(path, "w") as f:
        f.write("a,b,c\n1,x,2024-01-01 00:00:00\n2,y,2024-01-02 00:00:00,extra\n3,z\n")
    schema = "a bigint, b string, c timestamp_ntz"
    with pytest.raises(Exception):
        read_csv_strict(spark, path, schema).collect()
    db = new_database(spark, "edge_csv")
    view = external_csv_table(spark, f"{db}.t", scratch, schema)
    got = sorted((r["a"], r["b"]) for r in spark.table(view).collect())
    assert got == [(1, "x"), (2, "y")]
    assert spark.table(view).count() == 2


def test_snake_case_names(spark):
    assert snake_case("Trip_Dropoff_DateTime") == "trip_dropoff_date_time"
    assert snake_case("Start_Lat") == "start_lat"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("HTMLParser") == "html_parser"
    df = spark.createDataFrame([(1, 2)], "A_b int, aB int")
    with pytest.raises(ValueError):
        normalize_names(df)


def test_empty_and_null_lists_give_no_child_rows(spark):
    df = spark.createDataFrame(
        [("p1", [{"name": "a", "rating": 1.0}, {"name": "b", "rating": None}]), ("p2", []), ("p3", None)],
        "_row_id string, passengers array<struct<name:string,rating:double>>",
    )
    child = unnest_child_tables(df, "rides")["rides__passengers"].collect()
    assert sorted((r["_parent_id"], r["_list_idx"]) for r in child) == [("p1", 0), ("p1", 1)]
    assert len({r["_row_id"] for r in child}) == 2


def test_one_job_load_equals_file_by_file_with_a_hot_fingerprint(spark):
    from farebox.plans.monthly_loads import load_files_in_order, load_months_one_job

    hot = {"VendorID": "1", "fare_amount": 5.0}
    rows = []
    for month in ("01", "02", "03"):
        name = f"yellow_tripdata_2024-{month}.csv"
        rows += [dict(hot, filename=name) for _ in range(10)]
        rows += [{"VendorID": "2", "fare_amount": float(i), "filename": name,
                  "tpep_pickup_datetime": T0 + dt.timedelta(minutes=i + 100 * int(month))} for i in range(20)]
    raw = yellow_rows(spark, rows)
    db = new_database(spark, "edge_hot")
    load_files_in_order(raw, f"{db}.seq", "yellow", sorted({r["filename"] for r in rows}))
    load_months_one_job(raw, f"{db}.one", "yellow")
    seq = sorted(map(tuple, loaded_rows(spark, f"{db}.seq").collect()), key=str)
    one = sorted(map(tuple, loaded_rows(spark, f"{db}.one").collect()), key=str)
    assert seq == one
    hot_rows = [r for r in one if r[2] == "1"]
    assert len(hot_rows) == 10 and {r[1] for r in hot_rows} == {"yellow_tripdata_2024-01.csv"}
