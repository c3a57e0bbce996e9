"""How much of the yellow trips table typical filters read in three layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sinks.tables import write_files, write_interleaved, write_partitioned
from farebox.sources.files import read_table
from farebox.sources.footers import may_hold, stored_blocks

# Name, column and inclusive bounds of each filter; bounds are written so that they sort as text.
FILTERS = [
    ("days", "tpep_dropoff_datetime", "2024-03-01T00:00:00.000000", "2024-03-15T23:59:59.999999"),
    ("vendor", "VendorID", "1", "1"),
    ("zone", "PULocationID", "161", "161"),
]


def write_layouts(trips: DataFrame, folder: str) -> dict[str, str]:
    """Write trips as given, by dropoff day, and with like vendors and pickup zones together; returns the paths."""
    paths = {name: f"{folder}/{name}" for name in ("plain", "partitioned", "clustered")}
    write_files(trips, paths["plain"])
    write_partitioned(trips, paths["partitioned"], "tpep_dropoff_datetime", "dropoff_day")
    write_interleaved(trips, paths["clustered"], ["VendorID", "PULocationID"])
    return paths


def scan_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows that pass each filter in each layout, and all rows of the blocks that must be read to find them."""
    parts = []
    for layout, path in paths.items():
        rows, blocks = spark.read.parquet(path), stored_blocks(spark, path, [column for _, column, _, _ in FILTERS])
        for name, column, low, high in FILTERS:
            kind, label = rows.schema[column].dataType, [F.lit(layout).alias("layout"), F.lit(name).alias("filter_name")]
            passed = rows.where(F.col(column).between(F.lit(low).cast(kind), F.lit(high).cast(kind)))
            parts += [
                passed.agg(F.count(F.lit(1)).alias("matching_rows")).select(*label, "matching_rows", F.lit(0).alias("rows_read")),
                blocks.where(may_hold(column, low, high)).agg(F.sum("row_count").alias("rows_read")).select(
                    *label, F.lit(0).alias("matching_rows"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"))]
    return reduce(DataFrame.unionByName, parts).groupBy("layout", "filter_name").agg(
        F.sum("matching_rows").alias("matching_rows"), F.sum("rows_read").alias("rows_read"))


def run_trip_layout_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read by three filters from yellow trips stored plainly, by day, and by vendor and zone."""
    paths = write_layouts(read_table(spark, data_dir, "yellow_trips"), new_work_dir(spark, "trip-layouts"))
    return scan_report(spark, paths)
