"""Column functions and small operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.hashing import concat_null_safe, row_fingerprint_bytes, surrogate_key
from farebox.functions.text import extract_paths, replace_text
from farebox.functions.time import assemble_timestamp, day_of, file_month, from_unix_seconds, period_label, round_to
from farebox.operators.aggregate import (
    count_distinct,
    count_rows,
    count_where,
    distinct_values,
    exact_mean,
    group_aggregate,
    group_rounded_avg,
    min_max,
)
from farebox.operators.inspect import partition_stats, profile_table
from farebox.operators.relational import (
    add_constants,
    anti_join,
    keep_columns,
    latest_by_key,
    preview,
    project,
    sort_desc,
    union_all_tagged,
)


def test_time_functions(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9), "07:05:00", 86400, "green_tripdata_2024-03.csv")],
                               "d date, t string, secs bigint, name string")
    row = df.select(
        period_label("d").alias("dash"), period_label("d", "_").alias("under"),
        assemble_timestamp("d", "t").alias("ts"), from_unix_seconds("secs").alias("unix"),
        file_month("name").alias("fm"),
    ).first()
    assert (row["dash"], row["under"]) == ("2024-03", "2024_03")
    assert row["ts"] == dt.datetime(2024, 3, 9, 7, 5)
    assert row["unix"] == dt.datetime(1970, 1, 2)
    assert row["fm"] == dt.date(2024, 3, 1)
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 59, 59),)], "ts timestamp_ntz")
    assert ts.select(day_of("ts")).first()[0] == dt.date(2024, 3, 9)


def test_text_and_hash_functions(spark):
    df = spark.createDataFrame([(None, "2", '{"a": {"b": 3}, "c": null}', "Boro Zone")], "v string, w string, j string, z string")
    row = df.select(
        concat_null_safe(["v", "w"]).alias("cat"),
        surrogate_key(["v", "w"]).alias("plain"),
        surrogate_key(["v", "w"], null_marker="_null_").alias("marked"),
        F.length(row_fingerprint_bytes(["v", "w"])).alias("nbytes"),
        *extract_paths("j", {"ab": "$.a.b", "c": "$.c"}),
        replace_text("z", "Boro", "Green").alias("z2"),
    ).first()
    assert row["cat"] == "2"
    assert row["plain"] is None and row["marked"] is not None
    assert row["nbytes"] == 16
    assert (row["ab"], row["c"]) == ("3", None)
    assert row["z2"] == "Green Zone"


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_to("x", 0)).collect()] == [3.0, -3.0]


def test_counting_helpers(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 3)], "k string, v int")
    assert count_rows(df).first()[0] == 4
    assert count_where(df, F.col("v") == 3).first()[0] == 2
    assert count_distinct(df, "k").first()[0] == 2
    assert sorted(distinct_values(df, ["k"]).collect(), key=str) == sorted([(None,), ("a",), ("b",)], key=str)
    agg = {r["k"]: (r["n"], r["m"]) for r in group_aggregate(df, ["k"], {"n": F.count("v"), "m": exact_mean("v")}).collect()}
    assert agg["a"] == (1, 1.0)
    assert {r["k"]: r["avg"] for r in group_rounded_avg(df, "k", "v").collect()}["b"] == 3.0
    assert tuple(min_max(df, "v").first()) == (1, 3)


def test_small_relational_operators(spark):
    a = spark.createDataFrame([(1, "x", dt.datetime(2024, 1, 1)), (1, "y", dt.datetime(2024, 2, 1)), (2, "z", dt.datetime(2024, 1, 1))],
                              "k int, s string, t timestamp_ntz")
    assert project(a, {"key": "k"}).columns == ["key"]
    assert add_constants(a, {"service_type": "Yellow"}).select("service_type").distinct().first()[0] == "Yellow"
    assert keep_columns(a, {"k": "bigint", "brand": "string", "price": "double"}).select("brand", "price").first() == ("N/A", None)
    assert {r["k"]: r["s"] for r in latest_by_key(a, ["k"], "t").collect()} == {1: "y", 2: "z"}
    assert [r["k"] for r in sort_desc(a.select("k").distinct(), ["k"]).collect()] == [2, 1]
    assert preview(a, 1, ["s"]).first()["s"] == "x"
    assert anti_join(a, a.where("k = 1"), "k").count() == 1
    tagged = union_all_tagged({"Green": a.select("k"), "Yellow": a.select("k")}, "service_type")
    assert tagged.count() == 6 and tagged.where("service_type = 'Green'").count() == 3


def test_partition_stats_and_profile(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 0.0, "a"), (dt.date(2024, 1, 2), -0.0, "a "), (dt.date(2024, 1, 3), None, None)],
                               "d date, x double, s string")
    stats = partition_stats(df, "t", "d").collect()
    assert [(r["partition_id"], r["total_rows"]) for r in stats] == [("20240102", 2), ("20240103", 1)]
    prof = {r["column_name"]: r for r in profile_table(df).collect()}
    assert prof["x"]["distinct_count"] == 1 and prof["x"]["null_count"] == 1
    assert prof["s"]["distinct_count"] == 2 and prof["s"]["data_type"] == "string"
    approx = {r["column_name"]: r["distinct_count"] for r in profile_table(df, exact=False).collect()}
    assert approx == {c: r["distinct_count"] for c, r in prof.items()}
