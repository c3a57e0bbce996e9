"""Restatements, price history, for-hire fact and demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans import demand_forecast, fhv_trips, nested_rides_sql, products, revenue_restatements, revenue_restatements_sql
from farebox.plans.trip_models import TripModels
from oracle import assert_matches_sql


def test_restatements_equal_a_fact_rebuilt_after_every_load(spark, sf001):
    got = revenue_restatements.run_revenue_restatements(spark, sf001)
    assert got.count() > 0
    assert_matches_sql(got, sf001, revenue_restatements_sql.REVENUE_RESTATEMENTS_SQL)


def test_for_hire_fact_matches_sql(spark, sf001):
    assert_matches_sql(fhv_trips.run_fact_fhv_trips(spark, sf001), sf001, fhv_trips.FACT_FHV_TRIPS_SQL)


def test_price_history_matches_sql(spark, sf001):
    got = products.run_product_price_history(spark, sf001)
    assert_matches_sql(got, sf001, nested_rides_sql.PRODUCT_PRICE_HISTORY_SQL)


def test_price_history_of_returning_and_unusual_prices(spark):
    # Made-up documents: a price returns, two documents share a fetch time, and some prices are no numbers.
    days = [dt.datetime(2024, 1, 30) + dt.timedelta(days=i) for i in range(6)]
    bodies = ["5.0", "5", '6.5}, {"id": 1, "price": 7.0', "5.0", '"9.0"', '"NaN"']
    rows = [(i, days[i], '{"products": [{"id": 1, "price": %s}]}' % price) for i, price in enumerate(bodies)]
    rows.append((9, days[3], '{"products": [{"id": 1, "price": 8.0}, {"id": null, "price": 3.0}]}'))
    docs = spark.createDataFrame(rows, "doc_id bigint, fetched_at timestamp_ntz, body string")
    got = [tuple(r) for r in products.price_history(docs).orderBy("valid_from").collect()]
    assert got == [(1, 5.0, days[0], days[2], False), (1, 7.0, days[2], days[3], False), (1, 8.0, days[3], None, True)]


def test_forecast_covers_every_zone_hour_and_beats_last_week(spark, sf001):
    got = demand_forecast.run_zone_demand_forecast(spark, sf001)
    models = TripModels(spark, sf001)
    zones = models.zones().where(F.col("borough") != "Unknown").count()
    last_week = demand_forecast.hourly_demand(models.fact()).where(F.col("day").between(dt.date(2024, 5, 25), dt.date(2024, 5, 31)))
    repeated = last_week.select("pickup_locationid", F.weekday("day").alias("weekday"), "hour", F.col("trips").alias("repeated"))
    hours = got.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    compared = hours.join(repeated, ["pickup_locationid", "weekday", "hour"], "left").na.fill(0, ["repeated"])

    def error(column):
        return F.sqrt(F.avg((F.col("actual_trips") - F.col(column)) ** 2))

    row = compared.agg(
        F.count("predicted_trips").alias("n"), F.min("predicted_trips").alias("least"), F.sum("actual_trips").alias("trips"),
        error("predicted_trips").alias("ours"), error("repeated").alias("theirs"),
    ).first()
    assert row["n"] == zones * 30 * 24 and row["least"] >= 0 and row["trips"] > 0
    assert row["ours"] <= 0.9 * row["theirs"], (row["ours"], row["theirs"])
