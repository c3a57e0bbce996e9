"""Reference SQL (DuckDB dialect) stating what the trip models compute.

Tests run these over the raw tables registered as views under their names and
compare the results with the Spark models row for row.
"""

# Text code -> bigint: optional minus sign and digits after trimming white space.
_INT = "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*(-?[0-9]+)\\s*$', 1), '') AS BIGINT)"


def _int(c: str) -> str:
    return _INT.format(c=c)


_PAYMENT = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
)

_YELLOW_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
        "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    ]
)

_GREEN_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
        "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
    ]
)

STG_YELLOW_TRIPS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime ORDER BY {_YELLOW_ORDER}) AS rn
  FROM yellow_trips WHERE VendorID IS NOT NULL
)
SELECT md5(VendorID || '-' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       {_int('VendorID')} AS vendorid, {_int('RatecodeID')} AS ratecodeid,
       {_int('PULocationID')} AS pickup_locationid, {_int('DOLocationID')} AS dropoff_locationid,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, CAST(1 AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST(0 AS DECIMAL(18,2)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       COALESCE(payment_type, 0) AS payment_type, {_PAYMENT} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STG_GREEN_TRIPS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY {_GREEN_ORDER}) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL
)
SELECT md5(VendorID || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       {_int('VendorID')} AS vendorid, {_int('RatecodeID')} AS ratecodeid,
       {_int('PULocationID')} AS pickup_locationid, {_int('DOLocationID')} AS dropoff_locationid,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, {_int('trip_type')} AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,2)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       COALESCE(payment_type, 0) AS payment_type, {_PAYMENT} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STG_TRIPS_TEST_RUN_SQL = f"""
SELECT * FROM ({STG_YELLOW_TRIPS_SQL}) ORDER BY tripid LIMIT 100
"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STG_GREEN_TRIPS_SQL})
  UNION ALL BY NAME
  SELECT *, 'Yellow' AS service_type FROM ({STG_YELLOW_TRIPS_SQL})
), zones AS (
  SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough != 'Unknown'
)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""
