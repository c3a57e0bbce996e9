"""Hourly taxi demand per pickup zone, forecast from the demand of past months.

A zone's demand in an hour of the week is its own average over the training weeks, drawn
towards what the zone's total and the weekly rhythm of its borough suggest.  The fewer
trips a zone has, the more the second part steadies the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import day_of, weekday_monday1
from farebox.plans.trip_models import TripModels
from farebox.session import new_work_dir

# Weeks that the expected rhythm counts for beside a zone's own weeks.
RHYTHM_WEEKS = 10.0


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone, day and hour with at least one trip."""
    return fact.groupBy(
        "pickup_locationid", day_of("pickup_datetime").alias("day"), F.hour("pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))


def zone_hours(zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every known zone with every hour of the days ``first`` to ``last``."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day")))
    known = zones.where(F.col("borough") != F.lit("Unknown")).select(F.col("locationid").alias("pickup_locationid"), "borough")
    return known.withColumn("day", days).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def weekly_forecast(demand: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected trips per zone, weekday and hour, from the demand on the days ``first`` to ``last``."""
    grid = zone_hours(zones, first, last).join(demand, ["pickup_locationid", "day", "hour"], "left")
    by_hour = grid.groupBy("borough", "pickup_locationid", weekday_monday1("day").alias("weekday"), "hour").agg(
        F.sum(F.coalesce("trips", F.lit(0))).alias("trips"), F.count(F.lit(1)).alias("weeks")
    )
    zone = by_hour.groupBy("pickup_locationid").agg((F.sum("trips") / F.sum("weeks")).alias("zone_rate"))
    rhythm = by_hour.groupBy("borough", "weekday", "hour").agg((F.sum("trips") / F.sum("weeks")).alias("hour_rate"))
    level = by_hour.groupBy("borough").agg((F.sum("trips") / F.sum("weeks")).alias("mean_rate"))
    joined = by_hour.join(zone, "pickup_locationid").join(rhythm, ["borough", "weekday", "hour"]).join(level, "borough")
    expected = F.when(F.col("mean_rate") > 0, F.col("zone_rate") * F.col("hour_rate") / F.col("mean_rate")).otherwise(0.0)
    predicted = (F.col("trips") + F.lit(RHYTHM_WEEKS) * expected) / (F.col("weeks") + F.lit(RHYTHM_WEEKS))
    return joined.select("pickup_locationid", "weekday", "hour", predicted.alias("predicted_trips"))


def forecast_demand(
    demand: DataFrame, zones: DataFrame, train: tuple[dt.date, dt.date], target: tuple[dt.date, dt.date]
) -> DataFrame:
    """Actual and predicted trips for every known zone and hour of the ``target`` days.

    Only demand on the ``train`` days enters the predictions.
    """
    learned = weekly_forecast(demand.where(F.col("day").between(*train)), zones, *train)
    hours = zone_hours(zones, *target).withColumn("weekday", weekday_monday1("day"))
    known = hours.join(learned, ["pickup_locationid", "weekday", "hour"]).join(demand, ["pickup_locationid", "day", "hour"], "left")
    return known.select(
        "pickup_locationid", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"), "predicted_trips",
    )


def run_zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """June's hourly demand per zone, forecast from January to May."""
    models = TripModels(spark, data_dir)
    path = new_work_dir(spark, "hourly-demand")
    hourly_demand(models.fact()).write.parquet(path)
    return forecast_demand(
        spark.read.parquet(path), models.zones(),
        train=(dt.date(2024, 1, 1), dt.date(2024, 5, 31)), target=(dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
    )
