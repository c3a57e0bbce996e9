"""Row counts and time spans of stored trip files, from the files' own statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import epoch_micros, ntz_literal
from farebox.session import new_work_dir
from farebox.sources.files import read_table

PICKUP_COLUMNS = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}


def store_monthly_files(trips: DataFrame, service: str, folder: str) -> None:
    """Store a service's trips by monthly file.

    The pickup time is kept a second time as microseconds, because Spark answers bounds of
    numbers, but not of times, from file statistics.  It finds statistics by column position,
    so this column comes first in the files of every service.
    """
    timed = trips.select(epoch_micros(PICKUP_COLUMNS[service]).alias("pickup_micros"), "*")
    timed.hint("rebalance", "filename").write.partitionBy("filename").parquet(f"{folder}/service={service}")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first and last pickup of each stored monthly file; no trip row is read.

    Spark pushes these aggregates into the Parquet reader when it reads through the newer of
    its two file sources.  A session of its own holds that setting.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.sources.useV1SourceList", "")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    files = own.read.schema("pickup_micros bigint, service string, filename string").parquet(folder)
    found = files.groupBy("service", "filename").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("pickup_micros").alias("first"), F.max("pickup_micros").alias("last"))
    epoch = ntz_literal("1970-01-01 00:00:00")
    return found.select("service", "filename", "row_count", *[
        F.timestamp_add("MICROSECOND", F.col(bound), epoch).alias(f"{bound}_pickup") for bound in ("first", "last")])


def run_trip_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the monthly files of all three services."""
    folder = new_work_dir(spark, "monthly-files")
    for service in PICKUP_COLUMNS:
        store_monthly_files(read_table(spark, data_dir, f"{service}_trips"), service, folder)
    return file_inventory(spark, folder)


TRIP_FILE_INVENTORY_SQL = " UNION ALL ".join(
    f"""
SELECT '{service}' AS service, filename, count(*) AS row_count, min({pickup}) AS first_pickup, max({pickup}) AS last_pickup
FROM {service}_trips GROUP BY filename""" for service, pickup in PICKUP_COLUMNS.items())
