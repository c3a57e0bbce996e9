"""Taking a loaded file out of a trips table."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import monthly_loads as ml
from farebox.session import new_database
from farebox.sources.files import read_table


def test_a_withdrawal_can_be_repeated_and_empties_months_that_lose_all_rows(spark, sf0001):
    raw = read_table(spark, sf0001, "yellow_trips")
    # A made-up file whose only trip lies in a month of its own.
    odd = raw.limit(1).withColumns({
        "filename": F.lit("yellow_tripdata_2024-09.csv"), "tpep_pickup_datetime": F.lit("2031-05-01 10:00:00").cast("timestamp_ntz")})
    files = raw.unionByName(odd)
    table = f"{new_database(spark, 'withdrawal')}.yellow_tripdata"
    ml.load_months_one_job(files, table, "yellow")
    before = sorted(map(str, spark.table(table).where("filename <> 'yellow_tripdata_2024-09.csv'").collect()))
    assert ml.withdraw_file(files, table, "yellow", "yellow_tripdata_2024-09.csv") == 1
    assert sorted(map(str, spark.table(table).collect())) == before
    assert ml.withdraw_file(files, table, "yellow", "yellow_tripdata_2024-09.csv") == 0
    assert ml.withdraw_file(files, table, "yellow", "never-loaded.csv") == 0
    assert ml.load_month(raw, table, "yellow") == 0
