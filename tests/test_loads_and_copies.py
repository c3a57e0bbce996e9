"""Document merges, evolving tables, lake copies, inferred types and files with differing types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.inspect import text_types
from farebox.plans import data_lake
from farebox.plans.trip_schemas import parse_flat_ddl
from farebox.sources.records import external_parquet_files
from oracle import assert_matches_sql


def test_lake_copies_keep_unusual_text(spark, scratch):
    # Made-up texts that are easily changed by a text format.
    texts = ["", None, " a ", "\t", 'say "x"', '"', "a,b", "back\\slash", "end\\", '\\"', "two\nlines", "two\r\nlines", "#x", "null", "NaN", "ü"]
    rows = [(t, i / 3, dt.datetime(2024, 1, 1, 0, 0, 0, i), None) for i, t in enumerate(texts)] * 2
    made = spark.createDataFrame(rows, "name string, amount double, time timestamp_ntz, never string")
    back = data_lake.write_lake_copies(made, scratch)
    for name in data_lake.LAKE_FORMATS:
        copy = back.where(F.col("file_format") == name).drop("file_format")
        assert copy.exceptAll(made).isEmpty() and copy.count() == len(rows)


def test_text_types_follow_every_value(spark):
    # Made-up CSV texts.
    rows = [(" 1", "1", "1.5", "2024-01-01 00:00:00", "N/A", None), ("+2 ", "99999999999999999999", "-2e3", "2024-01-01 00:00:00.5", "1", " ")]
    made = spark.createDataFrame(rows, "whole string, long string, number string, time string, mixed string, blank string")
    got = {r["column_name"]: r["data_type"] for r in text_types(made).collect()}
    assert got == {"whole": "bigint", "long": "double", "number": "double", "time": "timestamp", "mixed": "string", "blank": "string"}


def test_files_with_differing_types_read_as_one_table(spark, scratch):
    schema = parse_flat_ddl("n bigint, s string")
    spark.sql("SELECT 1L AS n, 'a' AS s").write.parquet(f"{scratch}/m-1")
    spark.sql("SELECT 2.0D AS n, 'b' AS s").write.parquet(f"{scratch}/m-2")
    assert external_parquet_files(spark, "months", f"{scratch}/m-*", schema).count() == 2
    spark.sql("SELECT CAST(NULL AS DOUBLE) AS n, 'c' AS s").write.parquet(f"{scratch}/m-3")
    external_parquet_files(spark, "months", f"{scratch}/m-*", schema)
    assert {(r["n"], r["s"]) for r in spark.table("months").collect()} == {(1, "a"), (2, "b"), (None, "c")}
    spark.sql("SELECT 2.5D AS n, 'd' AS s").write.parquet(f"{scratch}/m-4")
    with pytest.raises(Exception, match="no whole number"):
        external_parquet_files(spark, "months", f"{scratch}/m-*", schema).collect()
