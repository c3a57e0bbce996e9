"""Places where many API rides start; these rides carry coordinates but no zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.proximity import dense_clusters
from farebox.operators.relational import latest_by_key
from farebox.plans.documents import ride_time
from farebox.sources.files import read_table

# Rides start near each other up to this distance, and a busy place has at least this many rides.
NEAR_M, BUSY = 500.0, 5


def pickup_hotspots(rides: DataFrame) -> DataFrame:
    """Hotspots of the latest version of each ride, named by their smallest ride key."""
    found = dense_clusters(rides, "record_hash", "start_lat", "start_lon", NEAR_M, BUSY)
    return found.withColumnsRenamed({"cluster": "hotspot_id", "points": "ride_count"})


def run_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots of all nested rides; of tied versions of a ride the greatest in column order counts."""
    versions = read_table(spark, data_dir, "nested_rides").select(
        "record_hash", "vendor_name",
        ride_time("time.pickup").alias("pickup"), ride_time("time.dropoff").alias("dropoff"),
        F.col("coordinates.start.lon").alias("start_lon"), F.col("coordinates.start.lat").alias("start_lat"),
        F.col("coordinates.end.lon").alias("end_lon"), F.col("coordinates.end.lat").alias("end_lat"), "updated_at",
    )
    return pickup_hotspots(latest_by_key(versions, ["record_hash"], "updated_at"))


# Reference SQL (DuckDB dialect): all pairs of rides are compared, so it suits small tables only.
PICKUP_HOTSPOTS_SQL = """
WITH RECURSIVE latest AS (
  SELECT record_hash, coordinates."start".lat AS lat, coordinates."start".lon AS lon
  FROM nested_rides
  QUALIFY row_number() OVER (
    PARTITION BY record_hash
    ORDER BY updated_at DESC, vendor_name DESC NULLS LAST, time.pickup DESC NULLS LAST, time.dropoff DESC NULLS LAST,
             lon DESC NULLS LAST, lat DESC NULLS LAST) = 1
),
ride AS (SELECT * FROM latest WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
near AS (
  SELECT a.record_hash AS a, b.record_hash AS b
  FROM ride a JOIN ride b ON abs(a.lat - b.lat) < 0.01
  WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) <= 500
),
dense AS (SELECT a AS ride FROM near GROUP BY a HAVING count(*) >= 5),
link AS (SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
member AS (SELECT a AS record_hash, min(b) AS hotspot_id FROM reach GROUP BY a)
SELECT hotspot_id, count(*) AS ride_count, avg(lat) AS center_lat, avg(lon) AS center_lon
FROM member JOIN ride USING (record_hash)
GROUP BY hotspot_id
"""
