"""Reference SQL (DuckDB dialect) for the API ride listing queries."""

# Listing records: unique pages below each feed's first empty page, one row per record.
LISTING_RECORDS_SQL = """
WITH p AS (
  SELECT feed, page_no, arg_min(body, fetched_at) AS body FROM ride_pages GROUP BY feed, page_no
), e AS (
  SELECT feed, min(page_no) AS end_page FROM p WHERE regexp_matches(body, '^\\s*\\[\\s*\\]\\s*$') GROUP BY feed
), l AS (
  SELECT p.* FROM p LEFT JOIN e USING (feed) WHERE e.end_page IS NULL OR p.page_no < e.end_page
)
SELECT feed, page_no, unnest(CAST(json(body) AS JSON[])) AS rec FROM l
"""


def _int(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*(-?[0-9]+)\\s*$', 1), '') AS BIGINT)"


def _ts(x: str) -> str:
    return f"TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S')"


TYPED_RIDES_SQL = f"""
SELECT TRY_CAST(rec->>'End_Lat' AS DOUBLE) AS end_lat, TRY_CAST(rec->>'End_Lon' AS DOUBLE) AS end_lon,
       TRY_CAST(rec->>'Fare_Amt' AS DOUBLE) AS fare_amt, {_int("rec->>'Passenger_Count'")} AS passenger_count,
       rec->>'Payment_Type' AS payment_type, {_int("rec->>'Rate_Code'")} AS rate_code,
       TRY_CAST(rec->>'Start_Lat' AS DOUBLE) AS start_lat, TRY_CAST(rec->>'Start_Lon' AS DOUBLE) AS start_lon,
       TRY_CAST(rec->>'Tip_Amt' AS DOUBLE) AS tip_amt, TRY_CAST(rec->>'Tolls_Amt' AS DOUBLE) AS tolls_amt,
       TRY_CAST(rec->>'Total_Amt' AS DOUBLE) AS total_amt, TRY_CAST(rec->>'Trip_Distance' AS DOUBLE) AS trip_distance,
       {_ts("rec->>'Trip_Dropoff_DateTime'")} AS trip_dropoff_date_time,
       {_ts("rec->>'Trip_Pickup_DateTime'")} AS trip_pickup_date_time,
       TRY_CAST(rec->>'mta_tax' AS DOUBLE) AS mta_tax, rec->>'store_and_forward' AS store_and_forward,
       TRY_CAST(rec->>'surcharge' AS DOUBLE) AS surcharge, rec->>'vendor_name' AS vendor_name
FROM ({LISTING_RECORDS_SQL})
"""

RIDE_CURSOR_BOUNDS_SQL = f"""
SELECT min(trip_dropoff_date_time) AS min_dropoff, max(trip_dropoff_date_time) AS max_dropoff FROM ({TYPED_RIDES_SQL})
"""

AVG_RIDE_DURATION_MINUTES_SQL = f"""
SELECT count(*) FILTER (WHERE trip_pickup_date_time IS NOT NULL AND trip_dropoff_date_time IS NOT NULL) AS rides,
       avg(date_diff('minute', date_trunc('minute', trip_pickup_date_time), date_trunc('minute', trip_dropoff_date_time))) AS avg_minutes
FROM ({TYPED_RIDES_SQL})
"""

INCREMENTAL_RIDES_LOAD_SQL = f"""
SELECT DISTINCT * FROM ({TYPED_RIDES_SQL}) WHERE trip_dropoff_date_time >= TIMESTAMP '2024-03-01 00:00:00'
"""

RIDES_WRITE_DISPOSITION_SQL = f"""
SELECT 'append' AS target_table, CAST(r AS INTEGER) AS run_no, t.* FROM ({TYPED_RIDES_SQL}) t, range(1, 3) AS runs(r)
UNION ALL
SELECT 'replace', CAST(2 AS INTEGER), t.* FROM ({TYPED_RIDES_SQL}) t
"""
