"""How many trips are under way at once.

Starts and ends are summed by instant before anything is ordered, so a day's work is bounded by
its instants, however many trips it has.  Each day starts from the trips that the days before
left under way; only these daily totals are ordered across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import day_of
from farebox.plans.trip_models import TripModels

KEY = ["service_type", "trip_day"]


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Per service and day, the most trips under way at one instant, and the first such instant.

    A trip is under way from its pickup up to, not including, its dropoff.  A day that no trip
    starts or ends on counts too while trips go on.
    """
    real = fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    change = F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    changes = real.select("service_type", change.alias("c")).groupBy("service_type", F.col("c.at").alias("at")).agg(
        F.sum("c.change").alias("change")).withColumn("trip_day", day_of("at"))

    by_day = Window.partitionBy("service_type").orderBy("trip_day")
    days = changes.groupBy(*KEY).agg(F.sum("change").alias("net")).select(
        *KEY, F.sum("net").over(by_day).alias("left"), F.lead("trip_day").over(by_day).alias("next_day"),
        (F.sum("net").over(by_day) - F.col("net")).alias("brought"))
    # What the day before left is a change at midnight.
    midnight = F.col("trip_day").cast("timestamp_ntz")
    opened = days.select("service_type", midnight.alias("at"), F.col("brought").alias("change"), "trip_day")
    instants = changes.unionByName(opened).groupBy(*KEY, "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy(*KEY).orderBy("at"))
    busy = instants.withColumn("trips", running).groupBy(*KEY).agg(
        F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_start"))
    quiet = days.where((F.col("left") > 0) & (F.datediff("next_day", "trip_day") > 1)).select(
        "service_type", F.explode(F.sequence(F.date_add("trip_day", 1), F.date_sub("next_day", 1))).alias("trip_day"),
        F.col("left").alias("peak_trips")).withColumn("peak_start", midnight)
    return busy.where("peak_trips > 0").unionByName(quiet)


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of trips under way per service and day."""
    return peak_trips_under_way(TripModels(spark, data_dir).fact())
