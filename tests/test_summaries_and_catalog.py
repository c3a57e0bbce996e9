"""Stored day summaries, trips under way and the product catalog."""

from __future__ import annotations

import datetime as dt
import json

from farebox.plans import product_catalog, route_sketches, trips_under_way, trips_under_way_sql
from farebox.plans.trip_models import TripModels
from farebox.plans.trip_models_sql import FACT_TRIPS_SQL
from farebox.session import new_work_dir
from oracle import assert_matches_sql, duck_rows


def test_trailing_routes_are_close_to_exact_counts_and_never_read_trips_again(spark, sf001, capsys):
    exact = f"""
    WITH routes AS (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS day, pickup_locationid * 1000 + dropoff_locationid AS route FROM ({FACT_TRIPS_SQL})),
    days AS (SELECT DISTINCT day FROM routes)
    SELECT d.day, s, count(DISTINCT route) FROM days d, (VALUES (7), (28)) AS spans(s) JOIN routes r ON r.day BETWEEN d.day - (s - 1) AND d.day GROUP BY ALL"""
    expected = {(day, span): n for day, span, n in duck_rows(sf001, exact)[1]}
    found = route_sketches.run_trailing_distinct_routes(spark, sf001)
    rows = {(r["pickup_date"], r["span_days"]): r["routes_estimate"] for r in found.collect()}
    assert rows.keys() == expected.keys()
    assert all(abs(rows[key] - n) <= 0.05 * n for key, n in expected.items())
    found.explain("formatted")
    assert "yellow_trips" not in capsys.readouterr().out


def test_any_range_of_days_is_answered_from_summaries(spark):
    day = dt.datetime(2024, 1, 1)
    fact = spark.createDataFrame([(day + dt.timedelta(days=i % 4), i % 9, 1) for i in range(90)], "pickup_datetime timestamp_ntz, pickup_locationid long, dropoff_locationid long")
    sketches = route_sketches.daily_route_sketches(fact)
    between = lambda a, b: round(route_sketches.distinct_routes_between(sketches, dt.date(2024, 1, a), dt.date(2024, 1, b)).first()[0])
    assert between(1, 4) == 9 and between(9, 12) == 0


def test_peak_trips_match_reference_sql(spark, sf001):
    assert_matches_sql(trips_under_way.run_peak_trips_under_way(spark, sf001), sf001, trips_under_way_sql.PEAK_TRIPS_UNDER_WAY_SQL)


def test_trips_over_midnight_count_on_every_day_they_touch(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    trips = [(at(1, 22), at(4, 0)), (at(1, 23), at(2, 0)), (at(2, 5), at(2, 6)), (at(2, 6), at(2, 7)), (at(9, 1), at(9, 1))]
    fact = spark.createDataFrame([("Green", a, b) for a, b in trips], "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r["trip_day"].day, r["peak_trips"], r["peak_start"]) for r in trips_under_way.peak_trips_under_way(fact).collect()}
    assert found == {(1, 2, at(1, 23)), (2, 2, at(2, 5)), (3, 1, at(3, 0))}


def test_catalog_matches_reference_sql(spark, sf001):
    assert_matches_sql(product_catalog.run_product_catalog(spark, sf001), sf001, product_catalog.PRODUCT_CATALOG_SQL)


def test_catalog_tells_absent_fields_from_cleared_ones_and_texts_from_numbers(spark):
    given = [
        {"id": 1, "title": "a", "price": 5, "stock": 3, "brand": "x"}, {"id": 1, "title": None, "price": "6", "stock": 4.5},
        {"id": "1", "title": "other"}, {"title": "no id"}, {"id": 2, "brand": None, "description": ""}]
    docs = [(2, dt.datetime(2024, 1, 1), json.dumps({"products": given})), (1, dt.datetime(2024, 1, 2), json.dumps({"products": [{"id": 2, "rating": 4}]})),
            (3, dt.datetime(2024, 1, 3), '{"products": []}'), (4, dt.datetime(2024, 1, 3), "[]")]
    stored = product_catalog.store_documents(spark.createDataFrame(docs, "doc_id long, fetched_at timestamp_ntz, body string"), new_work_dir(spark, "docs"))
    found = {r["product_id"]: r for r in product_catalog.product_catalog(stored).collect()}
    assert found.keys() == {1, 2}
    assert tuple(found[1])[1:] == (None, None, "x", None, 5.0, None, 3, 2, dt.datetime(2024, 1, 1))
    assert tuple(found[2])[1:] == (None, None, None, "", None, 4.0, None, 2, dt.datetime(2024, 1, 2))
