"""Data tests over raw, staged and fact trips, and the full model build with its test report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import (
    DataTest,
    DataTestFailed,
    RowTest,
    fused_report,
    with_key_matches,
    check_accepted_values,
    check_freshness,
    check_not_null,
    check_positive_values,
    check_relationships,
    check_unique,
    enforce,
    quality_report,
)
from farebox.plans.trip_models import TripModels, dim_zones, fact_trips, load_zone_lookup, monthly_zone_revenue, stg_green_trips, stg_yellow_trips
from farebox.session import new_database
from farebox.sinks.tables import materialize, settled

# Payment codes a staged trip may carry.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def run_check_unique_tripid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids occurring more than once in the fact table (ids repeat across services)."""
    return check_unique(TripModels(spark, data_dir).fact(), "tripid", "occurrences")


def run_check_not_null_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow rows without a vendor, all columns unchanged."""
    return check_not_null(TripModels(spark, data_dir).raw("yellow_trips"), "VendorID")


def run_check_pickup_zone_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow pickup zone ids missing from the full zone lookup, with row counts."""
    m = TripModels(spark, data_dir)
    missing = check_relationships(m.stg_yellow(), "pickup_locationid", m.lookup(), "locationid")
    return missing.groupBy("pickup_locationid").agg(F.count(F.lit(1)).alias("row_count"))


def run_check_payment_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow payment types outside codes 1-6, with row counts."""
    bad = check_accepted_values(TripModels(spark, data_dir).stg_yellow(), "payment_type", ACCEPTED_PAYMENT_TYPES)
    return bad.groupBy("payment_type").agg(F.count(F.lit(1)).alias("row_count"))


def run_check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips whose total amount is below zero."""
    return check_positive_values(TripModels(spark, data_dir).stg_yellow(), "total_amount").select("tripid", "total_amount")


# Freshness parameters of the yellow source.
FRESHNESS_NOW = dt.datetime(2024, 7, 1, 0, 0, 0)
FRESHNESS_MAX_AGE_HOURS = 48.0


def run_check_trip_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest yellow pickup against 2024-07-01 00:00 with a 48-hour limit."""
    fresh = check_freshness(
        TripModels(spark, data_dir).raw("yellow_trips"), "tpep_pickup_datetime", FRESHNESS_MAX_AGE_HOURS, FRESHNESS_NOW
    )
    return fresh.select(F.col("max_value").alias("max_pickup"), "age_hours", "status")


def staging_report(model: str, staged: DataFrame, lookup: DataFrame, dropoff_severity: str) -> DataFrame:
    """The five declared tests of a staging model in two passes: row tests fused, then uniqueness."""
    joined, missing = with_key_matches(staged, ["pickup_locationid", "dropoff_locationid"], lookup, "locationid")
    row_tests = [
        RowTest("not_null", "tripid", "warn", F.col("tripid").isNull()),
        RowTest("relationships", "pickup_locationid", "warn", F.col(missing["pickup_locationid"])),
        RowTest("relationships", "dropoff_locationid", dropoff_severity, F.col(missing["dropoff_locationid"])),
        RowTest("accepted_values", "payment_type", "warn",
                F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(ACCEPTED_PAYMENT_TYPES)),
    ]
    fused = fused_report(model, joined, row_tests)
    unique = quality_report(staged.sparkSession, [DataTest(model, "unique", "tripid", "warn", lambda: check_unique(staged, "tripid"))])
    return unique.unionByName(fused)


def build_trip_models(spark: SparkSession, data_dir: str, database: str | None = None, raise_on_error: bool = True) -> dict:
    """Build lookup, staging views, dimension, fact and mart tables, then run the 11 data tests.

    Models are built in dependency order into ``database`` (a new one by
    default).  The test report is written as table ``data_test_report`` before
    the build fails on an error-severity test (raising :class:`DataTestFailed`
    when ``raise_on_error``).  Returns the database name and report rows.
    """
    db = database or new_database(spark, "trip_models")
    raw = TripModels(spark, data_dir)
    lookup = materialize(load_zone_lookup(raw.raw("taxi_zones")), f"{db}.taxi_zone_lookup", "table")
    # Staging stays a view, over rows written once: the fact table and the staging tests
    # (two passes per model) all read them.
    stg_green = settled(stg_green_trips(raw.raw("green_trips")), "staged-green-trips")
    stg_yellow = settled(stg_yellow_trips(raw.raw("yellow_trips")), "staged-yellow-trips")
    materialize(stg_green, f"{db}_stg_green_trips", "view")
    materialize(stg_yellow, f"{db}_stg_yellow_trips", "view")
    zones = materialize(dim_zones(lookup), f"{db}.dim_zones", "table")
    fact = materialize(fact_trips(stg_green, stg_yellow, zones), f"{db}.fact_trips", "table")
    mart = materialize(monthly_zone_revenue(fact), f"{db}.monthly_zone_revenue", "table")
    mart_test = DataTest("monthly_zone_revenue", "not_null", "revenue_monthly_total_amount", "error",
                         lambda: check_not_null(mart, "revenue_monthly_total_amount"))
    report_df = (
        staging_report("stg_green_trips", stg_green, lookup, "error")
        .unionByName(staging_report("stg_yellow_trips", stg_yellow, lookup, "warn"))
        .unionByName(quality_report(spark, [mart_test]))
    )
    report = materialize(report_df, f"{db}.data_test_report", "table")
    rows = [r.asDict() for r in report.collect()]
    if raise_on_error:
        enforce(rows)
    return {"database": db, "report": rows}


def run_trip_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole model chain, run the data tests and return the written test report.

    The build itself fails when an error-severity test fails; the report is
    written before that, so it is returned either way.
    """
    db = new_database(spark, "trip_models")
    try:
        build_trip_models(spark, data_dir, database=db, raise_on_error=True)
    except DataTestFailed:
        pass
    return spark.table(f"{db}.data_test_report")
