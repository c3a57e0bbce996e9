"""For-hire trips between known zones, with borough and zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import join_dimension
from farebox.plans.trip_models import TripModels
from farebox.session import new_database
from farebox.sinks.tables import create_table_as


def fact_fhv_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips whose pickup and dropoff zones are known; repeated rows stay.

    Zone ids arrive as doubles: a null, fractional or unmatched id drops the trip.
    """
    joined = join_dimension(
        trips, zones.where(F.col("borough") != F.lit("Unknown")), key="locationid",
        roles={"pickup": "PUlocationID", "dropoff": "DOlocationID"}, attributes=["borough", "zone"],
    )
    return joined.select(
        "dispatching_base_num", F.col("Affiliated_base_number").alias("affiliated_base_number"),
        "pickup_datetime", F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"), "pickup_borough", "pickup_zone",
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"), "dropoff_borough", "dropoff_zone",
        F.col("SR_Flag").alias("sr_flag"),
    )


def run_fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The for-hire fact, published as a table."""
    models = TripModels(spark, data_dir)
    return create_table_as(fact_fhv_trips(models.raw("fhv_trips"), models.zones()), f"{new_database(spark, 'fhv')}.fact_fhv_trips")


# Reference SQL (DuckDB dialect) of the fact.
FACT_FHV_TRIPS_SQL = """
SELECT t.dispatching_base_num, t.Affiliated_base_number AS affiliated_base_number,
       t.pickup_datetime, t.dropOff_datetime AS dropoff_datetime,
       p.LocationID AS pickup_locationid, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       d.LocationID AS dropoff_locationid, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, t.SR_Flag AS sr_flag
FROM fhv_trips t
JOIN taxi_zones p ON t.PUlocationID = p.LocationID AND p.Borough <> 'Unknown'
JOIN taxi_zones d ON t.DOlocationID = d.LocationID AND d.Borough <> 'Unknown'
"""
