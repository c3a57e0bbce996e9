"""Laws of the loads, normalization and approximate reports, checked on the given tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from farebox.plans import api_rides, monthly_loads, trip_analytics, trip_models, zone_network
from farebox.plans.monthly_loads import backfill, load_files_in_order, loaded_rows, monthly_files
from farebox.session import new_database
from farebox.sources.files import read_table
from oracle import assert_same_rows


def test_loading_files_twice_equals_once(spark, sf001):
    raw = read_table(spark, sf001, "yellow_trips")
    db = new_database(spark, "prop_twice")
    table = f"{db}.t"
    files = monthly_files(raw)
    first = load_files_in_order(raw, table, "yellow", files)
    second = load_files_in_order(raw, table, "yellow", files)
    assert sum(first.values()) == loaded_rows(spark, table).count()
    assert sum(second.values()) == 0


def test_one_job_backfill_equals_sequential_loads(spark, sf001):
    raw = read_table(spark, sf001, "yellow_trips")
    files = monthly_files(raw)
    db = new_database(spark, "prop_backfill")
    load_files_in_order(raw, f"{db}.seq", "yellow", files)
    result = backfill(raw, f"{db}.one", "yellow", "2023-12", "2024-06")
    assert result["skipped_months"] == ["2023-12"]
    assert_same_rows(loaded_rows(spark, f"{db}.one").collect(), loaded_rows(spark, f"{db}.seq").collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = trip_models.run_monthly_zone_revenue(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = trip_models.run_monthly_zone_revenue(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(other, base)


def test_paged_load_row_ids_are_distinct_and_stable(spark, sf001):
    a = api_rides.run_paged_rides_load(spark, sf001)
    b = api_rides.run_paged_rides_load(spark, sf001)
    assert a.select("_row_id").distinct().count() == a.count()
    assert a.select("_load_id").distinct().count() == 1
    assert_same_rows(a.select("_row_id").collect(), b.select("_row_id").collect())


def test_percentiles_within_rank_bound(spark, sf001):
    fact = trip_models.run_fact_trips(spark, sf001)
    got = {r["pickup_locationid"]: r for r in trip_analytics.trip_duration_percentiles(fact).collect()}
    minutes = (F.unix_micros(F.col("dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("pickup_datetime").cast("timestamp"))) / 6e7
    per_zone = fact.groupBy("pickup_locationid").agg(F.sort_array(F.collect_list(minutes)).alias("d")).collect()
    for row in per_zone:
        d = row["d"]
        n = len(d)
        g = got[row["pickup_locationid"]]
        assert g["trips"] == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            ranks = [i + 1 for i, v in enumerate(d) if abs(v - g[col]) < 1e-9]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_distinct_routes_within_five_percent(spark, sf001):
    fact = trip_models.run_fact_trips(spark, sf001)
    est = {r["pickup_date"]: r["routes_estimate"] for r in trip_analytics.approx_daily_distinct_routes(fact).collect()}
    exact = fact.groupBy(F.to_date("pickup_datetime").alias("d")).agg(
        F.count_distinct("pickup_locationid", "dropoff_locationid").alias("n")
    ).collect()
    for r in exact:
        assert abs(est[r["d"]] - r["n"]) <= 0.05 * r["n"]


def test_zone_rank_is_the_fixed_point(spark, sf0001):
    got = {r["locationid"]: r["rank"] for r in zone_network.run_zone_flow_rank(spark, sf0001).collect()}
    m = trip_models.TripModels(spark, sf0001)
    edges = m.fact().groupBy("pickup_locationid", "dropoff_locationid").count().collect()
    ids = sorted(got)
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.array([got[v] for v in ids])
    moved = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 0.0)
    nxt = 0.15 / len(ids) + 0.85 * (r @ moved + r[out == 0].sum() / len(ids))
    assert abs(r.sum() - 1.0) < 1e-9
    assert np.abs(nxt - r).max() < 1e-10


def test_incremental_rerun_loads_nothing_and_history_is_ordered(spark, sf001):
    hist = api_rides.run_rides_load_history(spark, sf001).collect()
    assert [r["run_no"] for r in hist] == [1, 2, 3]
    assert hist[0]["cursor_after"] is None
    assert hist[2]["rows_loaded"] == 0 and hist[2]["cursor_after"] == hist[1]["cursor_after"]


def test_monthly_load_reruns_are_rejected_when_they_insert(spark, sf001):
    assert monthly_loads.run_monthly_load_green(spark, sf001).count() > 0


def test_model_build_fails_on_error_tests_after_writing_report(spark, sf001):
    import pytest

    from farebox.operators.quality import DataTestFailed
    from farebox.plans.trip_checks import build_trip_models

    db = new_database(spark, "prop_build")
    with pytest.raises(DataTestFailed) as failed:
        build_trip_models(spark, sf001, database=db)
    assert ("stg_green_trips", "relationships", "dropoff_locationid", 1) in failed.value.failed
    report = spark.table(f"{db}.data_test_report").collect()
    assert len(report) == 11
    assert spark.table(f"{db}.fact_trips").count() > 0


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    base_mart = trip_models.run_monthly_zone_revenue(spark, sf001).collect()
    base_minutes = api_rides.run_avg_ride_duration_minutes(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        mart = trip_models.run_monthly_zone_revenue(spark, sf001).collect()
        minutes = api_rides.run_avg_ride_duration_minutes(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(mart, base_mart)
    assert_same_rows(minutes, base_minutes)
