"""How each monthly load changes revenue that was already reported for earlier months.

A later file may bring new trips of an earlier month, or a row that replaces the one
kept for a trip key.  Instead of rebuilding the fact table after every load, the job
follows each trip key through the loads: per key there is at most one candidate row a
load, and only the differences between successive winners are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casts import int_code, to_money
from farebox.functions.time import file_month, month_start
from farebox.operators.relational import dedupe_by_key, filter_not_null, join_dimension
from farebox.plans.trip_models import TripModels
from farebox.plans.trip_schemas import SERVICE_TIMES


def trip_versions(raw: DataFrame, service: str) -> DataFrame:
    """The row that staging keeps for each trip key, after every load that brought rows of it."""
    pickup = SERVICE_TIMES[service][0]
    key = ["VendorID", pickup]
    others = [c for c in raw.columns if c not in (*key, "filename")]
    arrived = filter_not_null(raw, "VendorID").withColumn("load_month", file_month("filename")).drop("filename")
    candidates = dedupe_by_key(arrived, [*key, "load_month"], order_by=others)
    so_far = Window.partitionBy(*key).orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = candidates.select(*key, "load_month", F.min(F.struct(*others)).over(so_far).alias("trip"))
    return kept.select(
        F.lit(service.capitalize()).alias("service_type"), "VendorID", F.col(pickup).alias("pickup_datetime"), "load_month",
        int_code("trip.PULocationID").alias("pickup_locationid"), int_code("trip.DOLocationID").alias("dropoff_locationid"),
        to_money("trip.total_amount").alias("total_amount"),
    )


def revenue_restatements(versions: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue before and after each load, for months it changed that were reported before it."""
    known = zones.where(F.col("borough") != F.lit("Unknown"))
    placed = join_dimension(
        versions, known, key="locationid",
        roles={"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"}, attributes=["borough"], how="left",
    )
    in_fact = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
    no_revenue = F.lit(0).cast("decimal(18,2)")
    counted = placed.select(
        "service_type", "VendorID", "pickup_datetime", "load_month",
        F.when(in_fact, 1).otherwise(0).alias("trips"),
        F.when(in_fact, F.coalesce("total_amount", no_revenue)).otherwise(no_revenue).alias("revenue"),
    )
    of_trip = Window.partitionBy("service_type", "VendorID", "pickup_datetime").orderBy("load_month")
    changes = counted.select(
        "service_type", "load_month", month_start("pickup_datetime").alias("revenue_month"),
        (F.col("trips") - F.lag("trips", 1, 0).over(of_trip)).alias("trips"),
        (F.col("revenue") - F.coalesce(F.lag("revenue").over(of_trip), no_revenue)).alias("revenue"),
    )
    per_load = changes.groupBy("service_type", "revenue_month", "load_month").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )
    # At most one row a load remains for each month, so these windows stay small.
    of_month = Window.partitionBy("service_type", "revenue_month").orderBy("load_month")
    up_to_load = of_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_load = of_month.rowsBetween(Window.unboundedPreceding, -1)
    totals = per_load.withColumns({
        "trips_after": F.sum("trips").over(up_to_load), "revenue_after": F.sum("revenue").over(up_to_load),
    })
    reported = totals.withColumn("reported", F.max("trips_after").over(before_load) > 0)
    return reported.where(F.col("reported") & ((F.col("trips") != 0) | (F.col("revenue") != 0))).select(
        "load_month", "service_type", "revenue_month",
        (F.col("trips_after") - F.col("trips")).alias("trips_before"), "trips_after",
        (F.col("revenue_after") - F.col("revenue")).cast("decimal(28,2)").alias("revenue_before"),
        F.col("revenue_after").cast("decimal(28,2)").alias("revenue_after"),
    )


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of both services whose reported revenue a later monthly load changed."""
    models = TripModels(spark, data_dir)
    versions = trip_versions(models.raw("green_trips"), "green").unionByName(trip_versions(models.raw("yellow_trips"), "yellow"))
    return revenue_restatements(versions, models.zones())
