"""Physical plans: pruned scans, partition filters, broadcast joins and no Python in the models."""

from __future__ import annotations

import datetime as dt

from farebox.plans import trip_layouts, trip_models
from farebox.session import new_work_dir
from farebox.sources.files import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_zones_by_broadcast_and_runs_no_python(spark, sf001):
    fact = trip_models.run_fact_trips(spark, sf001)
    text = plan_text(fact)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_mart_reads_only_needed_zone_columns(spark, sf001):
    text = plan_text(trip_models.run_monthly_zone_revenue(spark, sf001))
    zone_scan = [line for line in text.splitlines() if "taxi_zones" in line]
    assert zone_scan and all("service_zone" not in line for line in zone_scan)


def test_projection_reads_one_column(spark, sf001):
    df = read_table(spark, sf001, "yellow_trips").select("PULocationID").distinct()
    text = plan_text(df)
    assert "ReadSchema: struct<PULocationID:string>" in text


def test_day_filter_prunes_partitions(spark, sf001):
    path = new_work_dir(spark, "plan-partitioned")
    table = trip_layouts.partitioned_trips(read_table(spark, sf001, "yellow_trips"), path)
    probe = trip_layouts.vendor_trips_in_range(table, "1", dt.date(2024, 2, 1), dt.date(2024, 2, 3))
    text = plan_text(probe)
    assert "PartitionFilters: [isnotnull(pickup_day" in text
    days = {r["pickup_day"] for r in table.select("pickup_day").distinct().collect()}
    inside = table.where("pickup_day between date'2024-02-01' and date'2024-02-03'")
    read_files = inside.select("_metadata.file_path").distinct().collect()
    assert read_files and all("pickup_day=2024-02-0" in r[0] for r in read_files)
    assert len(days) > 3


def test_vendor_order_inside_dropoff_days(spark, sf001):
    path = new_work_dir(spark, "plan-clustered")
    table = trip_layouts.clustered_trips(read_table(spark, sf001, "yellow_trips"), path)
    files = spark.read.parquet(path).select("VendorID", "dropoff_day", "_metadata.file_path", "_metadata.row_index")
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("file_path").orderBy("row_index")
    prev = files.withColumn("prev", F.lag("VendorID").over(w))
    out_of_order = prev.where(F.col("prev").isNotNull() & F.col("VendorID").isNotNull() & (F.col("prev") > F.col("VendorID"))).count()
    assert out_of_order == 0
    assert table.count() == read_table(spark, sf001, "yellow_trips").count()


def test_monthly_load_lookup_reads_only_touched_months(spark, sf001):
    from pyspark.sql import functions as F

    from farebox.plans import monthly_loads as ml
    from farebox.session import new_database
    from farebox.sinks.merge import batch_prune_values, known_keys

    raw = read_table(spark, sf001, "yellow_trips")
    files = ml.monthly_files(raw)
    table = f"{new_database(spark, 'plan_load')}.t"
    ml.load_files_in_order(raw, table, "yellow", files[:3])
    # The stamped rows are written once; no later step of the merge reads the input again.
    staged = ml.stamped_rows(raw.where(F.col("filename") == files[3]), "yellow")
    assert "yellow_trips" not in plan_text(staged)
    months = batch_prune_values(staged, ml.PRUNE_COL)
    text = plan_text(known_keys(staged, table, "unique_row_id", ml.PRUNE_COL, months))
    assert any(f"{ml.PRUNE_COL}#" in part for part in text.split("PartitionFilters: [")[1:])
    assert "ReadSchema: struct<unique_row_id:string>" in text
    stored = {r[0] for r in spark.table(table).select(ml.PRUNE_COL).distinct().collect()}
    read = {r[0] for r in spark.table(table).where(F.col(ml.PRUNE_COL).isin([m for m in months if m])).select(ml.PRUNE_COL).distinct().collect()}
    assert read < stored


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
