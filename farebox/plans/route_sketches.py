"""Distinct routes over any range of days, from one small stored summary a day.

A summary is a HyperLogLog sketch of the day's routes.  Sketches of several days merge into the
sketch of all their trips, so no range ever reads trips again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import day_of
from farebox.plans.trip_models import TripModels
from farebox.sinks.tables import settled

# Sketches of 2**14 registers: 16 KB at most, and a standard error below 1%.
LOG_REGISTERS = 14
SPANS = (7, 28)


def daily_route_sketches(fact: DataFrame) -> DataFrame:
    """One sketch of the (pickup zone, dropoff zone) pairs of each pickup day."""
    route = F.concat_ws(">", F.col("pickup_locationid").cast("string"), F.col("dropoff_locationid").cast("string"))
    return fact.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(F.hll_sketch_agg(route, LOG_REGISTERS).alias("routes"))


def distinct_routes_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of distinct routes from ``first`` to ``last``, both days included; 0 without trips."""
    merged = sketches.where(F.col("pickup_date").between(first, last)).agg(F.hll_union_agg("routes").alias("routes"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).cast("double").alias("routes_estimate"))


def trailing_distinct_routes(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For every day with trips, the estimated distinct routes of the ``span_days`` days that end with it."""
    # A day's sketch counts towards its own range and those of the days after it.
    reached = sketches.select(
        F.explode(F.lit(list(spans))).alias("span_days"), "pickup_date", "routes",
    ).select("span_days", "routes", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)).alias("_later"), "pickup_date").select(
        "span_days", "routes", F.date_add("pickup_date", F.col("_later")).alias("pickup_date"))
    days = sketches.select("pickup_date")
    return reached.join(days, "pickup_date", "left_semi").groupBy("pickup_date", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("routes")).cast("double").alias("routes_estimate"))


def run_trailing_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes of both services over the trailing 7 and 28 days."""
    return trailing_distinct_routes(settled(daily_route_sketches(TripModels(spark, data_dir).fact()), "route-sketches"))
