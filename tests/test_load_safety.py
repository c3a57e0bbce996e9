"""Loads neither lose nor repeat rows without an error."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from farebox.functions.hashing import row_fingerprint_hex, two_decimals_text
from farebox.functions.time import file_order
from farebox.operators.graph import weighted_pagerank
from farebox.plans.products import product_records
from farebox.session import new_database
from farebox.plans.trip_layouts import partitioned_trips, run_vendor_trips_in_range, stored_layout
from farebox.sinks.merge import KeyViolation, insert_with_primary_key, key_bucket, merge_upsert, write_disposition
from farebox.sinks.tables import create_table, create_table_as
from farebox.sources.files import read_table
from farebox.sources.pages import read_listing_records, unique_pages


def test_an_exact_page_repeat_counts_once(spark):
    page = ("f", 1, "2024-01-01", "[1]")
    pages = spark.createDataFrame([page, page, ("f", 1, "2024-01-02", "[2]"), ("f", 2, "2024-01-01", "[3]")], "feed string, page_no long, fetched_at string, body string")
    assert sorted(r["body"] for r in unique_pages(pages).collect()) == ["[1]", "[3]"]


def test_page_bodies_are_not_shuffled(spark, sf001, capsys):
    pages = read_table(spark, sf001, "ride_pages")
    read_listing_records(pages).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_only_repeated_pages_are_replaced(spark):
    rows = [("f", 1, "2024-01-02", "[1]"), ("f", 1, "2024-01-01", "[2]"), ("f", 2, "2024-01-01", "[3]"), ("f", 3, "2024-01-01", " [ ] "),
            ("f", 4, "2024-01-01", "[4]"), ("g", 1, "2024-01-01", "[5, 6]"), ("g", 1, "2024-01-01", "[5, 6]")]
    pages = spark.createDataFrame(rows, "feed string, page_no long, fetched_at string, body string")
    found = read_listing_records(pages).orderBy("feed", "page_no", "record_idx").collect()
    assert [(r["feed"], r["page_no"], r["record"]) for r in found] == [("f", 1, "2"), ("f", 2, "3"), ("g", 1, "5"), ("g", 1, "6")]


def test_unconverged_ranks_raise(spark):
    nodes = spark.range(3)
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (1, 0, 2.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="still move"):
        weighted_pagerank(nodes, edges, max_iter=2)


def test_files_without_a_month_sort_last(spark):
    names = spark.createDataFrame([("b_2024-02.csv",), ("notes.csv",), ("z_2023-12.csv",)], "filename string")
    assert [r[0] for r in names.orderBy(file_order("filename")).collect()] == ["z_2023-12.csv", "b_2024-02.csv", "notes.csv"]


def test_a_truncated_product_document_fails(spark):
    # Deliberately cut short.
    docs = spark.createDataFrame([(1, "2024-01-01", '{"products": [{"id": 1}')], "doc_id long, fetched_at string, body string")
    with pytest.raises(Exception, match="MALFORMED"):
        product_records(docs).collect()


def test_a_null_amount_counts_as_empty_text(spark):
    row = spark.sql("SELECT CAST(NULL AS DOUBLE) AS fare").select(
        row_fingerprint_hex([F.lit("a"), two_decimals_text("fare")]).alias("x"), F.md5(F.lit("a")).alias("y")).first()
    assert row["x"] == row["y"]


def test_upsert_keeps_the_newer_version_and_replace_works_on_partitions(spark):
    table = f"{new_database(spark, 'upsert')}.t"
    create_table(spark, table, "k long, v long, day string", partition_by=["day"])
    frame = lambda *rows: spark.createDataFrame(list(rows), "k long, v long, day string")
    write_disposition(frame((1, 5, "a"), (2, 5, "a")), table, "append")
    merge_upsert(frame((1, 4, "b"), (2, 6, "b"), (3, 1, "a")), table, ["k"], "v")
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, 5, "a"), (2, 6, "b"), (3, 1, "a")]
    write_disposition(frame((9, 9, "a")), table, "replace")
    assert [tuple(r) for r in spark.table(table).collect()] == [(9, 9, "a")]


def test_an_upsert_rewrites_only_the_buckets_of_its_keys(spark):
    table = f"{new_database(spark, 'buckets')}.t"
    create_table(spark, table, "k long, v long, b int", partition_by=["b"])
    frame = lambda rows: spark.createDataFrame(rows, "k long, v long").withColumn("b", key_bucket(["k"], 8))
    files = lambda: dict(map(tuple, spark.table(table).select("b", F.input_file_name()).distinct().collect()))
    merge_upsert(frame([(k, 1) for k in range(40)]), table, ["k"], "v", prune_col="b")
    before = files()
    merge_upsert(frame([(3, 2), (3, 0)]), table, ["k"], "v", prune_col="b")
    after = files()
    touched = frame([(3, 2)]).first()["b"]
    assert {b for b in after if after[b] != before[b]} == {touched}
    merge_upsert(frame([]), table, ["k"], "v", prune_col="b")
    assert files() == after
    assert {(r["k"], r["v"]) for r in spark.table(table).collect()} == {(k, 2 if k == 3 else 1) for k in range(40)}
    assert spark.table(table).count() == 40


def test_a_day_layout_is_reused_until_its_source_changes(spark, scratch):
    def write(vendors):
        rows = spark.createDataFrame([(v,) for v in vendors], "VendorID string")
        rows.withColumn("tpep_pickup_datetime", F.expr("timestamp_ntz'2024-03-01 10:00:00'")).write.mode("append").parquet(
            f"{scratch}/yellow_trips.parquet")

    write(["1"])
    first = stored_layout(spark, scratch, partitioned_trips)
    assert stored_layout(spark, scratch, partitioned_trips).inputFiles() == first.inputFiles()
    write(["2", "1"])
    assert run_vendor_trips_in_range(spark, scratch).first()["trips"] == 2


def test_an_offending_key_counts_once(spark):
    table = f"{new_database(spark, 'keys')}.t"
    create_table(spark, table, "k long")
    insert_with_primary_key(spark.range(3).withColumnRenamed("id", "k"), table, "k")
    with pytest.raises(KeyViolation) as caught:
        insert_with_primary_key(spark.createDataFrame([(1,), (1,), (7,)], "k long"), table, "k")
    assert caught.value.offending_keys == 1 and spark.table(table).count() == 3


def test_a_failed_write_leaves_the_table(spark):
    table = f"{new_database(spark, 'failed')}.t"
    create_table_as(spark.range(4), table)
    with pytest.raises(Exception, match="broken"):
        create_table_as(spark.range(4).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), table)
    assert spark.table(table).count() == 4
