"""Answers from file statistics, and layouts that let filters skip rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import layout_report, trip_inventory
from farebox.sinks.tables import write_interleaved
from farebox.sources.files import read_table
from farebox.sources.footers import may_hold, stored_blocks
from oracle import assert_matches_sql


def test_inventory_is_answered_from_file_statistics(spark, sf001, capsys):
    found = trip_inventory.run_trip_file_inventory(spark, sf001)
    assert_matches_sql(found, sf001, trip_inventory.TRIP_FILE_INVENTORY_SQL)
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedAggregation: [COUNT(*), MIN(pickup_micros), MAX(pickup_micros)]" in plan


def test_clustered_trips_are_skipped_by_vendor_and_by_zone(spark, data_root):
    rows = {(r["layout"], r["filter_name"]): r for r in layout_report.run_trip_layout_scan_report(spark, f"{data_root}/sf0.1").collect()}
    total = read_table(spark, f"{data_root}/sf0.1", "yellow_trips").count()
    assert len(rows) == 9
    for name in ("days", "vendor", "zone"):
        matching = {rows[layout, name]["matching_rows"] for layout in ("plain", "partitioned", "clustered")}
        assert len(matching) == 1 and all(r["matching_rows"] <= r["rows_read"] <= total for r in rows.values())
    assert rows["partitioned", "days"]["rows_read"] == rows["partitioned", "days"]["matching_rows"]
    for name in ("vendor", "zone"):
        row = rows["clustered", name]
        assert row["rows_read"] - row["matching_rows"] <= 0.5 * (total - row["matching_rows"])


def test_interleaved_rows_are_all_kept_with_nulls_and_one_hot_value(spark, scratch):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("a"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 90).alias("b"), F.lit(None).cast("string").alias("c"), "id")
    write_interleaved(rows, f"{scratch}/z", ["a", "b", "c"])
    stored = spark.read.parquet(f"{scratch}/z")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 40_000
    blocks = stored_blocks(spark, f"{scratch}/z", ["a", "c"])
    assert blocks.where(may_hold("a", "17", "17")).agg(F.sum("row_count")).first()[0] < 25_000
    assert blocks.where(may_hold("c", "x", "x")).count() == 0
