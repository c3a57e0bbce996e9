"""Reference SQL (DuckDB dialect) for the operational marts."""

from farebox.plans.trip_models_sql import FACT_TRIPS_SQL, STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

MONTHLY_SERVICE_KPIS_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_distance,
       avg((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS avg_minutes,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS DOUBLE) / count(*) AS card_share
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
"""

DAILY_QUALITY_SUMMARY_SQL = f"""
WITH raw AS (
  SELECT 'Yellow' AS service_type, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS raw_rows,
         count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows FROM yellow_trips GROUP BY 1, 2
  UNION ALL
  SELECT 'Green', CAST(lpep_pickup_datetime AS DATE), count(*), count(*) FILTER (WHERE VendorID IS NULL) FROM green_trips GROUP BY 1, 2
), staged AS (
  SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS staged_rows FROM (
    SELECT 'Yellow' AS service_type, pickup_datetime FROM ({STG_YELLOW_TRIPS_SQL})
    UNION ALL SELECT 'Green', pickup_datetime FROM ({STG_GREEN_TRIPS_SQL})
  ) GROUP BY 1, 2
), fact AS (
  SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS fact_rows FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
)
SELECT r.service_type, r.pickup_date, r.raw_rows, r.null_vendor_rows,
       r.raw_rows - r.null_vendor_rows - coalesce(s.staged_rows, 0) AS duplicate_rows_dropped,
       coalesce(s.staged_rows, 0) AS staged_rows,
       coalesce(s.staged_rows, 0) - coalesce(f.fact_rows, 0) AS unknown_zone_rows,
       coalesce(f.fact_rows, 0) AS fact_rows
FROM raw r LEFT JOIN staged s USING (service_type, pickup_date) LEFT JOIN fact f USING (service_type, pickup_date)
"""
