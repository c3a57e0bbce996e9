"""Trip models: staging, zone dimension, trip fact and monthly revenue mart.

Raw trip files -> ``stg_*_trips`` (drop null vendors, one row per vendor and
pickup time, typed and decoded) -> ``fact_trips`` (both services, known zones,
zone names) -> ``monthly_zone_revenue`` (sums and means per zone name, month and
service).  Catalyst sees one plan: two dedupe aggregates, two broadcast zone
joins and one final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import MONEY, coalesce_default, int_code, to_money
from farebox.functions.codes import payment_type_description
from farebox.functions.hashing import surrogate_key
from farebox.functions.text import replace_text
from farebox.functions.time import month_start
from farebox.operators.aggregate import exact_mean
from farebox.operators.relational import dedupe_by_key, filter_not_null, join_dimension, test_run_limit
from farebox.plans.trip_schemas import SERVICE_TIMES
from farebox.sources.files import read_table

STAGING_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
]

FACT_DDL = (
    "tripid string, vendorid bigint, service_type string, ratecodeid bigint, pickup_locationid bigint, pickup_borough string, "
    "pickup_zone string, dropoff_locationid bigint, dropoff_borough string, dropoff_zone string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, passenger_count bigint, trip_distance decimal(18,2), trip_type bigint, "
    "fare_amount decimal(18,2), extra decimal(18,2), mta_tax decimal(18,2), tip_amount decimal(18,2), tolls_amount decimal(18,2), "
    "ehail_fee decimal(18,2), improvement_surcharge decimal(18,2), total_amount decimal(18,2), payment_type bigint, payment_type_description string"
)

MART_DDL = (
    "revenue_zone string, revenue_month timestamp_ntz, service_type string, revenue_monthly_fare decimal(28,2), "
    "revenue_monthly_extra decimal(28,2), revenue_monthly_mta_tax decimal(28,2), revenue_monthly_tip_amount decimal(28,2), "
    "revenue_monthly_tolls_amount decimal(28,2), revenue_monthly_ehail_fee decimal(28,2), revenue_monthly_improvement_surcharge decimal(28,2), "
    "revenue_monthly_total_amount decimal(28,2), total_monthly_trips bigint, avg_monthly_passenger_count double, avg_monthly_trip_distance double"
)

# Amount columns of the staging models, all decimal(18,2).
AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]


def trip_id(pickup: str) -> Column:
    """The id of a trip from its raw vendor and its pickup time in column ``pickup``."""
    return surrogate_key(["VendorID", F.date_format(pickup, "yyyy-MM-dd HH:mm:ss")], sep="-")


def _stage(raw: DataFrame, service: str, is_test_run: bool = False) -> DataFrame:
    raw_cols = [c for c in raw.columns if c != "filename"]
    kept = filter_not_null(raw.select(*raw_cols), "VendorID")
    one_per_trip = dedupe_by_key(kept, ["VendorID", SERVICE_TIMES[service][0]])
    return test_run_limit(staged_columns(one_per_trip, service), is_test_run, "tripid", 100)


def staged_columns(one_per_trip: DataFrame, service: str) -> DataFrame:
    """The 21 staging columns of raw rows that are already one a trip."""
    pickup, dropoff = SERVICE_TIMES[service]
    if service == "yellow":
        trip_type = F.lit(1).cast("bigint")
        ehail = F.lit(0).cast(MONEY)
    else:
        trip_type = int_code("trip_type")
        ehail = to_money("ehail_fee")
    return one_per_trip.select(
        trip_id(pickup).alias("tripid"),
        int_code("VendorID").alias("vendorid"),
        int_code("RatecodeID").alias("ratecodeid"),
        int_code("PULocationID").alias("pickup_locationid"),
        int_code("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        to_money("fare_amount").alias("fare_amount"),
        to_money("extra").alias("extra"),
        to_money("mta_tax").alias("mta_tax"),
        to_money("tip_amount").alias("tip_amount"),
        to_money("tolls_amount").alias("tolls_amount"),
        ehail.alias("ehail_fee"),
        to_money("improvement_surcharge").alias("improvement_surcharge"),
        to_money("total_amount").alias("total_amount"),
        coalesce_default(F.col("payment_type").cast("bigint"), 0).alias("payment_type"),
        payment_type_description("payment_type").alias("payment_type_description"),
    )


def stg_yellow_trips(raw: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Stage raw yellow trips into the 21 staging columns (trip type 1, no e-hail fee)."""
    return _stage(raw, "yellow", is_test_run)


def stg_green_trips(raw: DataFrame, is_test_run: bool = False) -> DataFrame:
    """Stage raw green trips into the 21 staging columns; the congestion surcharge is not carried."""
    return _stage(raw, "green", is_test_run)


def load_zone_lookup(raw_zones: DataFrame) -> DataFrame:
    """Typed zone lookup: numeric id, texts kept exactly (``NA`` and ``N/A`` stay text)."""
    return raw_zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Zone dimension: borough-zone labels renamed to the green label ('Boro' -> 'Green')."""
    return lookup.select(
        "locationid", "borough", "zone",
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Both services' staged trips restricted to known pickup and dropoff zones, with zone names."""
    return between_known_zones(
        green.withColumn("service_type", F.lit("Green")).unionByName(yellow.withColumn("service_type", F.lit("Yellow"))), zones)


def between_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows of staged trips with their ``service_type``, restricted to known pickup and dropoff zones.

    Zones with borough ``Unknown`` count as unknown.  The zone dimension is
    broadcast when small enough, so the busiest pickup zone causes no skew.
    """
    known = zones.where(F.col("borough") != F.lit("Unknown"))
    joined = join_dimension(
        trips, known, key="locationid",
        roles={"pickup": "pickup_locationid", "dropoff": "dropoff_locationid"},
        attributes=["borough", "zone"],
    )
    return joined.select(*FACT_COLUMNS)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service: eight sums, a count and two means."""
    grouped = fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    sums = {
        "fare_amount": "revenue_monthly_fare",
        "extra": "revenue_monthly_extra",
        "mta_tax": "revenue_monthly_mta_tax",
        "tip_amount": "revenue_monthly_tip_amount",
        "tolls_amount": "revenue_monthly_tolls_amount",
        "ehail_fee": "revenue_monthly_ehail_fee",
        "improvement_surcharge": "revenue_monthly_improvement_surcharge",
        "total_amount": "revenue_monthly_total_amount",
    }
    return grouped.agg(
        *[F.sum(src).cast("decimal(28,2)").alias(dst) for src, dst in sums.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


class TripModels:
    """The model chain over one folder of raw tables, built lazily and shared by queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stg_yellow(self, is_test_run: bool = False) -> DataFrame:
        return stg_yellow_trips(self.raw("yellow_trips"), is_test_run)

    def stg_green(self, is_test_run: bool = False) -> DataFrame:
        return stg_green_trips(self.raw("green_trips"), is_test_run)

    def lookup(self) -> DataFrame:
        return load_zone_lookup(self.raw("taxi_zones"))

    def zones(self) -> DataFrame:
        return dim_zones(self.lookup())

    def fact(self) -> DataFrame:
        return fact_trips(self.stg_green(), self.stg_yellow(), self.zones())

    def mart(self) -> DataFrame:
        return monthly_zone_revenue(self.fact())


def run_stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips from ``<data_dir>/yellow_trips.parquet``."""
    return TripModels(spark, data_dir).stg_yellow()


def run_stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips from ``<data_dir>/green_trips.parquet``."""
    return TripModels(spark, data_dir).stg_green()


def run_stg_trips_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development build of yellow staging, capped to the 100 smallest trip ids."""
    return TripModels(spark, data_dir).stg_yellow(is_test_run=True)


def run_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension from ``<data_dir>/taxi_zones.parquet``."""
    return TripModels(spark, data_dir).zones()


def run_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact table over both services."""
    return TripModels(spark, data_dir).fact()


def run_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue mart."""
    return TripModels(spark, data_dir).mart()
