"""Operational marts: monthly service KPIs and a daily data-quality summary of the model chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import day_of, month_start, seconds_between
from farebox.operators.aggregate import exact_mean
from farebox.plans.trip_models import TripModels, fact_trips
from farebox.sinks.tables import settled


def monthly_service_kpis(fact: DataFrame) -> DataFrame:
    """Per service and pickup month: trips, revenue, mean fare, distance and minutes, card-payment share."""
    minutes = seconds_between("pickup_datetime", "dropoff_datetime") / F.lit(60.0)
    agg = fact.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
        F.avg(minutes).alias("avg_minutes"),
        F.count_if(F.col("payment_type") == 1).alias("__card"),
    )
    return agg.select(
        "service_type", "month", "trips", "revenue", "avg_fare", "avg_distance", "avg_minutes",
        (F.col("__card") / F.col("trips")).cast("double").alias("card_share"),
    )


def daily_quality_summary(models: TripModels) -> DataFrame:
    """Per service and pickup day, where rows go on their way from raw files to the fact table.

    Each stage is aggregated to one row per service and day before the stages
    are put together, so that step sees at most a few hundred rows per year.
    """
    raws = []
    for service, table, pickup in (("Yellow", "yellow_trips", "tpep_pickup_datetime"), ("Green", "green_trips", "lpep_pickup_datetime")):
        raws.append(
            models.raw(table).groupBy(F.lit(service).alias("service_type"), day_of(pickup).alias("pickup_date")).agg(
                F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("VendorID").isNull()).alias("null_vendor_rows")
            )
        )
    raw = raws[0].unionByName(raws[1])
    # Written once: both the staged and the fact counts read the staged rows.
    yellow = settled(models.stg_yellow(), "staged-yellow-trips")
    green = settled(models.stg_green(), "staged-green-trips")
    staged = (
        yellow.withColumn("service_type", F.lit("Yellow"))
        .unionByName(green.withColumn("service_type", F.lit("Green")))
        .groupBy("service_type", day_of("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    fact = fact_trips(green, yellow, models.zones()).groupBy("service_type", day_of("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    keys = ["service_type", "pickup_date"]
    # Stacked and summed rather than joined, so that trips without a pickup time meet in one row too.
    counts = ["raw_rows", "null_vendor_rows", "staged_rows", "fact_rows"]
    stacked = raw.unionByName(staged, allowMissingColumns=True).unionByName(fact, allowMissingColumns=True)
    summed = stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return summed.select(
        *keys, "raw_rows", "null_vendor_rows",
        (F.col("raw_rows") - F.col("null_vendor_rows") - F.col("staged_rows")).alias("duplicate_rows_dropped"),
        "staged_rows",
        (F.col("staged_rows") - F.col("fact_rows")).alias("unknown_zone_rows"),
        "fact_rows",
    )


def run_monthly_service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per service from the trip fact table."""
    return monthly_service_kpis(TripModels(spark, data_dir).fact())


def run_daily_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row flow from raw files to the fact table per service."""
    return daily_quality_summary(TripModels(spark, data_dir))
