"""Row-level validation of raw yellow files: anomaly quarantine and code validation.

Both jobs tag every row in one pass and write clean and quarantined rows to
separate folders; the per-file counts are then read from what was written
(only the file name and partition columns are scanned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import int_code, is_int_code_or_null
from farebox.functions.time import file_month, month_start_date
from farebox.session import new_work_dir
from farebox.sources.files import read_table

# Amount columns that must not be negative on a clean row.
NON_NEGATIVE_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]

# Highest valid zone id.
MAX_ZONE_ID = 265


def _valid_zone(c: str) -> Column:
    v = int_code(c)
    return v.isNotNull() & v.between(1, MAX_ZONE_ID)


def anomaly_reason(df: DataFrame) -> Column:
    """The first anomaly of a raw yellow row, or ``clean``.

    Order: null vendor, bad zone id, dropoff before pickup, pickup outside the
    file's month and the month before, a negative amount, zero distance with a
    positive fare.
    """
    fm = file_month("filename")
    pm = month_start_date("tpep_pickup_datetime")
    outside = ~((pm == fm) | (pm == F.add_months(fm, -1)))
    negative = None
    for c in NON_NEGATIVE_AMOUNTS:
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    return (
        F.when(F.col("VendorID").isNull(), "null_vendor")
        .when(~(_valid_zone("PULocationID") & _valid_zone("DOLocationID")), "bad_zone")
        .when(F.coalesce(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"), F.lit(False)), "time_order")
        .when(F.coalesce(outside, F.lit(True)), "outside_file_month")
        .when(negative, "negative_amount")
        .when(F.coalesce((F.col("trip_distance") == 0) & (F.col("fare_amount") > 0), F.lit(False)), "zero_distance_paid")
        .otherwise("clean")
    )


def quarantine_anomalies(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows to ``<out_dir>/clean`` and tagged anomalies to ``<out_dir>/quarantine``.

    One pass writes both: rows are partitioned by reason, and the ``clean``
    partition is the clean table.  Returns rows per file and reason.
    """
    spark = raw.sparkSession
    tagged = raw.withColumn("reason", anomaly_reason(raw))
    # Rebalance by reason: adaptive execution splits the large "clean" share across
    # writers and packs rare reasons together, avoiding both skew and tiny files.
    tagged.hint("rebalance", "reason").write.mode("errorifexists").partitionBy("reason").parquet(f"{out_dir}/by_reason")
    written = spark.read.parquet(f"{out_dir}/by_reason")
    return written.groupBy("filename", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def quarantined_rows(out_dir: str, spark: SparkSession) -> DataFrame:
    """Quarantined rows with their reason, written by :func:`quarantine_anomalies`."""
    return spark.read.parquet(f"{out_dir}/by_reason").where(F.col("reason") != "clean")


def run_trip_anomaly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow rows split into clean and quarantined rows; counts per file and reason."""
    return quarantine_anomalies(read_table(spark, data_dir, "yellow_trips"), new_work_dir(spark, "yellow_quarantine"))


# Code columns checked by the validation, in checking order.
CODE_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]
FLAG_VALUES = ["Y", "N"]


def invalid_reason(df: DataFrame) -> Column:
    """Name of the first malformed code column of a row, or null when the row is valid."""
    expr = None
    for c in CODE_COLUMNS:
        bad = ~is_int_code_or_null(c)
        expr = F.when(bad, F.lit(c)) if expr is None else expr.when(bad, F.lit(c))
    flag = F.col("store_and_fwd_flag")
    return expr.when(flag.isNotNull() & ~flag.isin(FLAG_VALUES), F.lit("store_and_fwd_flag"))


def validate_files(raw: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rows with malformed codes and pass typed valid rows on; counts per file.

    Invalid rows keep all raw columns plus ``reason`` under ``<out_dir>/quarantine``;
    valid rows carry the four codes as bigint under ``<out_dir>/valid``.
    """
    spark = raw.sparkSession
    tagged = raw.withColumn("reason", invalid_reason(raw))
    # One tagged pass feeds both writes; the tag is cheap to recompute, so the
    # second write simply rescans the source instead of caching it.
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumns({c: int_code(c) for c in CODE_COLUMNS})
    valid.write.mode("errorifexists").parquet(f"{out_dir}/valid")
    q = spark.read.parquet(f"{out_dir}/quarantine").select("filename", F.lit(0).alias("v"), F.lit(1).alias("q"))
    v = spark.read.parquet(f"{out_dir}/valid").select("filename", F.lit(1).alias("v"), F.lit(0).alias("q"))
    both = v.unionByName(q)
    return both.groupBy("filename").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("v").cast("bigint").alias("valid_rows"),
        F.sum("q").cast("bigint").alias("quarantined_rows"),
    )


def run_validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow rows with malformed codes quarantined; counts per file."""
    return validate_files(read_table(spark, data_dir, "yellow_trips"), new_work_dir(spark, "yellow_validation"))
