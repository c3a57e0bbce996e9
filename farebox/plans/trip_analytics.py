"""Reports over the trip fact table, the revenue mart and raw trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casts import int_code, trim_ws
from farebox.functions.time import day_of, month_start, seconds_between, weekday_monday1
from farebox.plans.trip_models import TripModels

# Money sums of single-trip decimal(18,2) amounts.
SUM_TYPE = "decimal(28,2)"


def daily_zone_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup day and pickup zone id."""
    return fact.groupBy(
        "service_type", day_of("pickup_datetime").alias("pickup_date"), "pickup_locationid"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(SUM_TYPE).alias("total_amount"))


def hourly_demand_profile(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone, weekday (1 Monday .. 7 Sunday) and hour of day, both services."""
    return fact.groupBy(
        "pickup_locationid",
        weekday_monday1("pickup_datetime").alias("weekday"),
        F.hour("pickup_datetime").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def top_routes_by_month(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent (pickup zone, dropoff zone) name pairs per service and month.

    Pairs are counted first (partial aggregation), so the ranking window only
    sees one row per pair and month, at most zones squared per partition.
    """
    pairs = fact.groupBy(
        "service_type", month_start("pickup_datetime").alias("month"), "pickup_zone", "dropoff_zone"
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("service_type", "month").orderBy(F.desc("trips"), F.asc("pickup_zone"), F.asc("dropoff_zone"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("service_type", "month", "rank", "pickup_zone", "dropoff_zone", "trips")


def rolling_zone_revenue_7d(fact: DataFrame) -> DataFrame:
    """Each day's revenue and the trailing seven-day revenue per service and pickup zone.

    Days are aggregated first; the range window then spans at most seven daily
    rows of one zone, so no raw trips are buffered per window partition.
    """
    daily = fact.groupBy("service_type", "pickup_locationid", day_of("pickup_datetime").alias("pickup_date")).agg(
        F.sum("total_amount").alias("day_total")
    )
    day_no = F.unix_date("pickup_date")
    w = Window.partitionBy("service_type", "pickup_locationid").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "service_type", "pickup_locationid", "pickup_date",
        F.col("day_total").cast(SUM_TYPE).alias("day_total"),
        F.sum("day_total").over(w).cast(SUM_TYPE).alias("total_7d"),
    )


def revenue_rollup_borough(fact: DataFrame) -> DataFrame:
    """Trips and revenue at four levels: borough and month, borough, service, and all.

    The finest level is aggregated from the trips once; the roll-up then works
    on that small result.
    """
    fine = fact.groupBy("service_type", "pickup_borough", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )
    rolled = fine.rollup("service_type", "pickup_borough", "month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total_amount").cast(SUM_TYPE).alias("total_amount"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "borough_month")
        .when(F.col("gid") == 1, "borough")
        .when(F.col("gid") == 3, "service")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "service_type", "pickup_borough", "month", "trips", "total_amount")


def tip_share_by_payment(fact: DataFrame) -> DataFrame:
    """Tips as a share of fares per service and payment type."""
    agg = fact.groupBy("service_type", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").cast(SUM_TYPE).alias("tip_total"),
        F.sum("fare_amount").cast(SUM_TYPE).alias("fare_total"),
    )
    share = F.when(F.col("fare_total") != 0, F.col("tip_total").cast("double") / F.col("fare_total").cast("double"))
    return agg.withColumn("tip_share", share)


def revenue_month_over_month(mart: DataFrame) -> DataFrame:
    """Change of each mart row's total against the same zone and service one calendar month earlier."""
    w = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_total = F.lag("revenue_monthly_total_amount").over(w)
    is_previous = prev_month == F.add_months(F.to_date("revenue_month"), -1).cast("timestamp_ntz")
    out = mart.select(
        "revenue_zone", "service_type", "revenue_month",
        F.col("revenue_monthly_total_amount").alias("total"),
        F.when(is_previous, prev_total).alias("previous_total"),
    )
    return out.withColumn("change", (F.col("total") - F.col("previous_total")).cast("decimal(29,2)"))


def trip_duration_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per pickup zone.

    ``percentile_approx`` keeps a mergeable sketch per group, so a very busy
    zone is summarized inside each task; the rank error is at most
    ``1/accuracy`` of the zone's trips.
    """
    minutes = seconds_between("pickup_datetime", "dropoff_datetime") / F.lit(60.0)
    pct = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return fact.groupBy("pickup_locationid").agg(F.count(F.lit(1)).alias("trips"), pct.alias("p")).select(
        "pickup_locationid", "trips", F.col("p")[0].alias("p50_minutes"), F.col("p")[1].alias("p90_minutes")
    )


def approx_daily_distinct_routes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (pickup, dropoff) zone pairs per pickup day."""
    pair = F.struct("pickup_locationid", "dropoff_locationid")
    return fact.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("routes_estimate")
    )


def fhv_base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """For-hire trips per normalized dispatching base and month."""
    return fhv.groupBy(
        F.upper(trim_ws("dispatching_base_num")).alias("base"), month_start("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("PUlocationID").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_rides"),
    )


def zero_fare_trips(yellow: DataFrame) -> DataFrame:
    """Number of trips whose fare is zero (negative zero included)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def distinct_pickup_zones(yellow: DataFrame) -> DataFrame:
    """Exact number of distinct integer pickup zone ids (' 161' and '161' are one)."""
    return yellow.agg(F.count_distinct(int_code("PULocationID")).alias("zones"))


def run_daily_zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per service, pickup day and zone."""
    return daily_zone_trip_counts(TripModels(spark, data_dir).fact())


def run_hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone, weekday and hour."""
    return hourly_demand_profile(TripModels(spark, data_dir).fact())


def run_top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent zone pairs per service and month."""
    return top_routes_by_month(TripModels(spark, data_dir).fact())


def run_rolling_zone_revenue_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day revenue per service and zone."""
    return rolling_zone_revenue_7d(TripModels(spark, data_dir).fact())


def run_revenue_rollup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue rolled up from borough and month to all."""
    return revenue_rollup_borough(TripModels(spark, data_dir).fact())


def run_tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip share of fares per service and payment type."""
    return tip_share_by_payment(TripModels(spark, data_dir).fact())


def run_revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per zone and service."""
    return revenue_month_over_month(TripModels(spark, data_dir).mart())


def run_trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per pickup zone."""
    return trip_duration_percentiles(TripModels(spark, data_dir).fact())


def run_approx_daily_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs per pickup day."""
    return approx_daily_distinct_routes(TripModels(spark, data_dir).fact())


def run_fhv_base_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per dispatching base and month."""
    return fhv_base_monthly_trips(TripModels(spark, data_dir).raw("fhv_trips"))


def run_zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return zero_fare_trips(TripModels(spark, data_dir).raw("yellow_trips"))


def run_distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer pickup zones among yellow trips."""
    return distinct_pickup_zones(TripModels(spark, data_dir).raw("yellow_trips"))
