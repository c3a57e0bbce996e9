"""Trip table layouts for pruning, the probe queries that use them, and catalog jobs.

The day-partitioned layouts let date filters open only matching partitions:
the filters below constrain the partition column as well as the timestamp,
because Spark prunes only on the partition column itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import int_code, trim_ws
from farebox.operators.inspect import describe_dataset, partition_stats, profile_table
from farebox.operators.relational import filter_date_between, filter_timestamp_range, rename_columns
from farebox.plans.trip_models import load_zone_lookup
from farebox.plans.trip_schemas import LEGACY_YELLOW_RENAMES, YELLOW_DDL
from farebox.session import new_database, new_work_dir
from farebox.sinks.fs import content_version, path_exists
from farebox.sinks.tables import create_table, create_table_as, insert_select, write_clustered, write_partitioned
from farebox.sources.files import read_table, table_path


def partitioned_trips(df: DataFrame, path: str) -> DataFrame:
    """Write yellow trips partitioned by pickup day (sorted by pickup time) and read them back."""
    write_partitioned(df, path, "tpep_pickup_datetime", "pickup_day", order_by=["tpep_pickup_datetime"])
    return df.sparkSession.read.parquet(path)


def clustered_trips(df: DataFrame, path: str) -> DataFrame:
    """Write yellow trips partitioned by dropoff day, ordered by vendor inside each day, and read them back."""
    write_clustered(df, path, "tpep_dropoff_datetime", "dropoff_day", cluster_by=["VendorID"])
    return df.sparkSession.read.parquet(path)


def run_partitioned_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written partitioned by pickup day and read back."""
    return partitioned_trips(read_table(spark, data_dir, "yellow_trips"), new_work_dir(spark, "yellow_by_pickup_day"))


def run_clustered_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written partitioned by dropoff day, vendor-ordered, and read back."""
    return clustered_trips(read_table(spark, data_dir, "yellow_trips"), new_work_dir(spark, "yellow_by_dropoff_day"))


def stored_layout(spark: SparkSession, data_dir: str, layout: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Yellow trips in a day layout, written once per session and read again by later reports.

    The layout is written anew when a file of the source table has changed.
    """
    source = table_path(data_dir, "yellow_trips")
    key = f"farebox.layout.{layout.__name__}.{source}"
    version = content_version(spark, source)
    written, _, path = spark.conf.get(key, "").partition(" ")
    if written == version and path_exists(spark, path):
        return spark.read.parquet(path)
    path = new_work_dir(spark, layout.__name__)
    table = layout(read_table(spark, data_dir, "yellow_trips"), path)
    spark.conf.set(key, f"{version} {path}")
    return table


def run_trip_day_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup-day partition of the partitioned yellow table, largest first."""
    table = stored_layout(spark, data_dir, partitioned_trips)
    return partition_stats(table, "yellow_trips", "pickup_day")


# Vendor and inclusive day range of the vendor trip count.
VENDOR_RANGE = ("1", dt.date(2024, 2, 1), dt.date(2024, 5, 31))


def vendor_trips_in_range(by_pickup_day: DataFrame, vendor: str, first_day, last_day) -> DataFrame:
    """Trips of one vendor (trimmed text, exact) picked up on whole days ``first_day``..``last_day``."""
    days = filter_date_between(by_pickup_day, "tpep_pickup_datetime", first_day, last_day, day_col="pickup_day")
    return days.agg(F.count_if(trim_ws("VendorID") == F.lit(vendor)).alias("trips"))


def run_vendor_trips_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor 1 trips picked up 1 February - 31 May 2024, read from the pickup-day layout."""
    table = stored_layout(spark, data_dir, partitioned_trips)
    return vendor_trips_in_range(table, *VENDOR_RANGE)


def vendors_in_date_range(by_dropoff_day: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct raw vendor texts of trips dropped off on whole days ``first_day``..``last_day``."""
    days = filter_date_between(by_dropoff_day, "tpep_dropoff_datetime", first_day, last_day, day_col="dropoff_day")
    return days.select("VendorID").distinct()


def vendors_timestamp_range(by_dropoff_day: DataFrame, lo, hi) -> DataFrame:
    """Distinct raw vendor texts of trips with ``lo <= dropoff <= hi``."""
    rows = filter_timestamp_range(by_dropoff_day, "tpep_dropoff_datetime", lo, hi, day_col="dropoff_day")
    return rows.select("VendorID").distinct()


def run_vendors_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors with dropoffs on 1-15 March 2024, read from the dropoff-day layout."""
    table = stored_layout(spark, data_dir, clustered_trips)
    return vendors_in_date_range(table, dt.date(2024, 3, 1), dt.date(2024, 3, 15))


def run_vendors_timestamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors with dropoffs from 1 March 00:00 to 15 March 00:00, read from the dropoff-day layout."""
    table = stored_layout(spark, data_dir, clustered_trips)
    return vendors_timestamp_range(table, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 15))


def run_profile_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw yellow trips."""
    return profile_table(read_table(spark, data_dir, "yellow_trips"))


# Tables of the trip dataset.
TRIP_DATASET_TABLES = [
    "yellow_trips", "green_trips", "legacy_yellow_trips", "fhv_trips",
    "taxi_zones", "ride_pages", "nested_rides", "product_docs",
]


def register_dataset(spark: SparkSession, data_dir: str, tables=TRIP_DATASET_TABLES, database: str | None = None) -> str:
    """Register Parquet tables in place as external tables of one catalog database."""
    db = database or new_database(spark, "trip_dataset")
    for name in tables:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{table_path(data_dir, name)}'")
    return db


def run_describe_trip_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of every table of the trip dataset, from the catalog."""
    return describe_dataset(spark, register_dataset(spark, data_dir))


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy yellow rows renamed and typed into yellow's 18 raw columns, in yellow's order."""
    renamed = rename_columns(legacy, LEGACY_YELLOW_RENAMES)
    return renamed.select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        int_code("payment_type").alias("payment_type"),
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        F.lit(None).cast("double").alias("congestion_surcharge"),
    )


def run_conform_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy yellow trips conformed and appended by position into a yellow trips table."""
    db = new_database(spark, "yellow_conform")
    table = f"{db}.yellow_tripdata"
    create_table(spark, table, YELLOW_DDL)
    insert_select(conform_legacy(read_table(spark, data_dir, "legacy_yellow_trips")), table)
    return spark.table(table)


def run_load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup loaded with declared types and published as a table."""
    db = new_database(spark, "zones")
    return create_table_as(load_zone_lookup(read_table(spark, data_dir, "taxi_zones")), f"{db}.taxi_zone_lookup")
