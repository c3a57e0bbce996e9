"""Tables that loads keep up to date equal those built from all rows at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import revenue_refresh, revenue_refresh_sql
from farebox.plans.trip_models import TripModels, fact_trips, stg_green_trips, stg_yellow_trips
from farebox.session import new_work_dir
from farebox.streaming.fact_trips import current_fact_trips, maintain_fact_trips
from oracle import assert_matches_sql, assert_same_rows


def test_refreshed_revenue_matches_a_rebuild_after_every_load(spark, sf001):
    assert_matches_sql(revenue_refresh.run_zone_revenue_refresh(spark, sf001), sf001, revenue_refresh_sql.ZONE_REVENUE_REFRESH_SQL)


def trips(spark, rows):
    """Made-up yellow trips: vendor, pickup, pickup zone and fare."""
    columns = TripModels(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).raw("yellow_trips").drop("filename").schema
    values = []
    for vendor, pickup, zone, fare in rows:
        given = {"VendorID": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup, "PULocationID": zone,
                 "DOLocationID": "4", "fare_amount": fare, "trip_distance": 1.0, "passenger_count": 1}
        values.append(tuple(given.get(f.name) for f in columns))
    return spark.createDataFrame(values, columns)


JANUARY, MARCH = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 3, 5, 8)


def test_a_load_changes_only_the_months_it_affects(spark, sf0001):
    mart = revenue_refresh.RevenueMart(spark, TripModels(spark, sf0001).zones(), new_work_dir(spark, "small-mart"))
    first = trips(spark, [("1", JANUARY, "4", 5.0), ("1", MARCH, "4", 7.0)])
    assert mart.load({"yellow": first}, dt.date(2024, 3, 1)) == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    assert mart.load({"yellow": first}, dt.date(2024, 3, 1)) == []
    # A row that sorts first replaces January's trip, whose new zone is unknown; March comes again unchanged.
    second = trips(spark, [("1", JANUARY, "264", 5.0), ("1", MARCH, "4", 7.0)]).withColumn(
        "passenger_count", F.when(F.col("PULocationID") == "264", F.lit(None)).otherwise(F.col("passenger_count")))
    assert mart.load({"yellow": second}, dt.date(2024, 4, 1)) == [dt.date(2024, 1, 1)]
    left = mart.current().collect()
    assert [(r["revenue_month"], r["changed_by_load"], float(r["revenue_monthly_fare"])) for r in left] == [(dt.datetime(2024, 3, 1), dt.date(2024, 3, 1), 7.0)]


def test_streamed_fact_trips_do_not_depend_on_the_order_of_files(spark, sf0001, scratch):
    models = TripModels(spark, sf0001)
    folders = {service: f"{scratch}/{service}" for service in ("yellow", "green")}
    for folder in folders.values():
        os.makedirs(folder)

    def arrive(service: str, month: str, again: str = "") -> None:
        rows = models.raw(f"{service}_trips").where(F.col("filename").contains(month)).drop("filename")
        staged = f"{scratch}/staged-{service}-{month}{again}"
        rows.coalesce(1).write.parquet(staged)
        part = next(name for name in os.listdir(staged) if name.startswith("part-"))
        os.rename(f"{staged}/{part}", f"{folders[service]}/{again}{service}_tripdata_{month}.parquet")

    stopped = []

    def stop_once(epoch: int) -> None:
        if not stopped:
            stopped.append(epoch)
            raise RuntimeError("stopped after writing, before recording progress")

    run = lambda **more: maintain_fact_trips(spark, folders, models.zones(), f"{scratch}/fact", f"{scratch}/progress", "parquet", **more)
    for month in ("2024-04", "2024-02"):
        arrive("yellow", month)
    arrive("green", "2024-03")
    with pytest.raises(Exception):
        run(after_batch_written=stop_once)
    run()
    arrive("yellow", "2024-03")
    arrive("yellow", "2024-04", "again-")
    arrive("green", "2024-02")
    run()
    seen = F.col("filename").rlike("2024-0[234]")
    green, yellow = (models.raw(f"{s}_trips").where(seen & ~((F.lit(s) == "green") & F.col("filename").contains("2024-04"))) for s in ("green", "yellow"))
    expected = fact_trips(stg_green_trips(green), stg_yellow_trips(yellow), models.zones())
    assert_same_rows(current_fact_trips(spark, f"{scratch}/fact").collect(), expected.collect())


def test_a_late_trip_does_not_write_its_whole_month_again(spark, sf0001, scratch):
    arrivals, fact, hour = f"{scratch}/late-arrivals", f"{scratch}/late-fact", dt.timedelta(hours=1)

    def load(*rows) -> None:
        trips(spark, rows).coalesce(1).write.mode("append").parquet(arrivals)
        maintain_fact_trips(spark, {"yellow": arrivals}, TripModels(spark, sf0001).zones(), fact, f"{scratch}/late-progress", "parquet")

    # Made-up trips; the later file brings a new one and moves another to an unknown zone, in a row that sorts first.
    load(*[("2", MARCH + n * hour, "4", 7.0) for n in range(20)])
    load(("2", MARCH - hour, "4", 5.0), ("2", MARCH, "264", 5.0))
    assert spark.read.parquet(f"{fact}/yellow/rows/load_batch=1").count() <= 2
    left = sorted(r["pickup_datetime"] for r in current_fact_trips(spark, fact).collect())
    assert left == [MARCH - hour] + [MARCH + n * hour for n in range(1, 20)]
