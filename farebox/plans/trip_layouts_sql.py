"""Reference SQL (DuckDB dialect) for the layouts, probes, profiles and row validation."""

from farebox.plans.trip_schemas import schema_of

_INT = "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*(-?[0-9]+)\\s*$', 1), '') AS BIGINT)"

PARTITIONED_TRIPS_TABLE_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_day FROM yellow_trips"

CLUSTERED_TRIPS_TABLE_SQL = "SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_day FROM yellow_trips"

TRIP_DAY_PARTITION_COUNTS_SQL = """
SELECT 'yellow_trips' AS table_name, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2
"""

VENDOR_TRIPS_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE regexp_replace(VendorID, '^\\s+|\\s+$', '', 'g') = '1'
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-05-31'
"""

VENDORS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""

VENDORS_TIMESTAMP_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND tpep_dropoff_datetime <= TIMESTAMP '2024-03-15 00:00:00'
"""


def _profile_sql() -> str:
    parts = []
    fields = schema_of("yellow").fields + []
    names = [(f.name, f.dataType.simpleString()) for f in fields] + [("filename", "string")]
    for name, typ in names:
        value = f"CASE WHEN {name} = 0 THEN 0.0 ELSE {name} END" if typ == "double" else name
        parts.append(
            f"SELECT '{name}' AS column_name, '{typ}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {value}) AS distinct_count FROM yellow_trips"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_YELLOW_TRIPS_SQL = _profile_sql()

CONFORM_LEGACY_TRIPS_SQL = f"""
SELECT vendor_id AS VendorID, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count, trip_distance, rate_code AS RatecodeID, store_and_fwd_flag,
       pickup_location_id AS PULocationID, dropoff_location_id AS DOLocationID,
       {_INT.format(c='payment_type')} AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       imp_surcharge AS improvement_surcharge, total_amount, CAST(NULL AS DOUBLE) AS congestion_surcharge
FROM legacy_yellow_trips
"""

LOAD_ZONE_LOOKUP_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
"""


def _zone_ok(c: str) -> str:
    v = _INT.format(c=c)
    return f"({v} IS NOT NULL AND {v} BETWEEN 1 AND 265)"


_FM = "CAST(regexp_extract(filename, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE)"
_PM = "CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)"

TRIP_ANOMALY_QUARANTINE_SQL = f"""
SELECT filename, reason, count(*) AS row_count FROM (
  SELECT filename,
    CASE WHEN VendorID IS NULL THEN 'null_vendor'
         WHEN NOT ({_zone_ok('PULocationID')} AND {_zone_ok('DOLocationID')}) THEN 'bad_zone'
         WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'time_order'
         WHEN coalesce(NOT ({_PM} = {_FM} OR {_PM} = {_FM} - INTERVAL 1 MONTH), TRUE) THEN 'outside_file_month'
         WHEN coalesce(fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0
                       OR improvement_surcharge < 0 OR total_amount < 0, FALSE) THEN 'negative_amount'
         WHEN trip_distance = 0 AND fare_amount > 0 THEN 'zero_distance_paid'
         ELSE 'clean' END AS reason
  FROM yellow_trips
) GROUP BY 1, 2
"""


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {_INT.format(c=c)} IS NULL)"


VALIDATE_TRIP_FILES_SQL = f"""
SELECT filename, count(*) AS row_count,
       count(*) FILTER (WHERE NOT bad) AS valid_rows, count(*) FILTER (WHERE bad) AS quarantined_rows
FROM (
  SELECT filename,
         ({_bad('VendorID')} OR {_bad('RatecodeID')} OR {_bad('PULocationID')} OR {_bad('DOLocationID')}
          OR (store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N'))) AS bad
  FROM yellow_trips
) GROUP BY 1
"""
