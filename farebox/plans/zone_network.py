"""Zone importance in the network of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.graph import weighted_pagerank
from farebox.plans.trip_models import TripModels

# Damping of the random walk and convergence threshold of the zone ranks.
DAMPING = 0.85
TOLERANCE = 1e-12


def zone_flow_rank(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """PageRank of zones with trip counts from pickup to dropoff zone as edge weights.

    Trips are counted per zone pair first (partial aggregation), so the graph
    has at most one edge per zone pair whatever the number of trips.
    """
    edges = fact.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    return weighted_pagerank(zones.select("locationid"), edges, DAMPING, TOLERANCE, node_col="locationid")


def run_zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the 265 zones over trips between them."""
    m = TripModels(spark, data_dir)
    return zone_flow_rank(m.fact(), m.lookup())
