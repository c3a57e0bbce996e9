"""Reference SQL (DuckDB dialect) for the trip reports and data tests."""

from farebox.plans.trip_models_sql import FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP)"

DAILY_ZONE_TRIP_COUNTS_SQL = f"""
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, pickup_locationid,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT pickup_locationid, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

TOP_ROUTES_BY_MONTH_SQL = f"""
WITH pairs AS (
  SELECT service_type, {_MONTH} AS month, pickup_zone, dropoff_zone, count(*) AS trips
  FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_type, month
                 ORDER BY trips DESC, pickup_zone ASC, dropoff_zone ASC) AS INTEGER) AS rank
  FROM pairs
)
SELECT service_type, month, rank, pickup_zone, dropoff_zone, trips FROM ranked WHERE rank <= 10
"""

ROLLING_ZONE_REVENUE_7D_SQL = f"""
WITH daily AS (
  SELECT service_type, pickup_locationid, CAST(pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS day_total
  FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3
)
SELECT service_type, pickup_locationid, pickup_date, CAST(day_total AS DECIMAL(28,2)) AS day_total,
       CAST(sum(day_total) OVER (PARTITION BY service_type, pickup_locationid ORDER BY pickup_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS total_7d
FROM daily
"""

REVENUE_ROLLUP_BOROUGH_SQL = f"""
SELECT CASE GROUPING(service_type, pickup_borough, month) WHEN 0 THEN 'borough_month' WHEN 1 THEN 'borough'
            WHEN 3 THEN 'service' ELSE 'all' END AS level,
       service_type, pickup_borough, month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT *, {_MONTH} AS month FROM ({FACT_TRIPS_SQL}))
GROUP BY ROLLUP (service_type, pickup_borough, month)
"""

TIP_SHARE_BY_PAYMENT_SQL = f"""
SELECT service_type, payment_type_description, count(*) AS trips,
       CAST(sum(tip_amount) AS DECIMAL(28,2)) AS tip_total, CAST(sum(fare_amount) AS DECIMAL(28,2)) AS fare_total,
       CASE WHEN sum(fare_amount) != 0 THEN CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) END AS tip_share
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT a.revenue_zone, a.service_type, a.revenue_month, a.revenue_monthly_total_amount AS total,
       b.revenue_monthly_total_amount AS previous_total,
       CAST(a.revenue_monthly_total_amount - b.revenue_monthly_total_amount AS DECIMAL(29,2)) AS change
FROM m a LEFT JOIN m b
  ON a.revenue_zone = b.revenue_zone AND a.service_type = b.service_type
 AND b.revenue_month = a.revenue_month - INTERVAL 1 MONTH
"""

FHV_BASE_MONTHLY_TRIPS_SQL = """
SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
       count(*) AS trips,
       count(*) FILTER (WHERE PUlocationID IS NULL) AS unknown_pickup_zone,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared_rides
FROM fhv_trips GROUP BY 1, 2
"""

ZERO_FARE_TRIPS_SQL = "SELECT count(*) FILTER (WHERE fare_amount = 0) AS trips FROM yellow_trips"

DISTINCT_PICKUP_ZONES_SQL = """
SELECT count(DISTINCT TRY_CAST(NULLIF(regexp_extract(PULocationID, '^\\s*(-?[0-9]+)\\s*$', 1), '') AS BIGINT)) AS zones
FROM yellow_trips
"""

CHECK_UNIQUE_TRIPID_SQL = f"""
SELECT tripid, count(*) AS occurrences FROM ({FACT_TRIPS_SQL})
WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NOT_NULL_VENDOR_SQL = "SELECT * FROM yellow_trips WHERE VendorID IS NULL"

CHECK_PICKUP_ZONE_RELATIONSHIP_SQL = f"""
SELECT pickup_locationid, count(*) AS row_count FROM ({STG_YELLOW_TRIPS_SQL})
WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1
"""

CHECK_PAYMENT_TYPE_VALUES_SQL = f"""
SELECT payment_type, count(*) AS row_count FROM ({STG_YELLOW_TRIPS_SQL})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1
"""

CHECK_NEGATIVE_AMOUNTS_SQL = f"SELECT tripid, total_amount FROM ({STG_YELLOW_TRIPS_SQL}) WHERE total_amount < 0"

CHECK_TRIP_FRESHNESS_SQL = """
SELECT max(tpep_pickup_datetime) AS max_pickup,
       (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(tpep_pickup_datetime))) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(tpep_pickup_datetime))) / 3600000000.0 <= 48
            THEN 'pass' ELSE 'error' END AS status
FROM yellow_trips
"""


def _staging_tests(model: str, sql: str, dropoff_severity: str) -> str:
    def row(test, col, sev, failures):
        return (f"SELECT '{model}' AS model, '{test}' AS test, '{col}' AS column_name, '{sev}' AS severity, "
                f"CAST(({failures}) AS BIGINT) AS failures")

    rel = "SELECT count(*) FROM ({s}) WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT LocationID FROM taxi_zones)"
    return " UNION ALL ".join([
        row("unique", "tripid", "warn", f"SELECT count(*) FROM (SELECT tripid FROM ({sql}) WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
        row("not_null", "tripid", "warn", f"SELECT count(*) FROM ({sql}) WHERE tripid IS NULL"),
        row("relationships", "pickup_locationid", "warn", rel.format(s=sql, c="pickup_locationid")),
        row("relationships", "dropoff_locationid", dropoff_severity, rel.format(s=sql, c="dropoff_locationid")),
        row("accepted_values", "payment_type", "warn",
            f"SELECT count(*) FROM ({sql}) WHERE payment_type IS NOT NULL AND payment_type NOT IN (1,2,3,4,5,6)"),
    ])


TRIP_MODELS_BUILD_SQL = f"""
WITH t AS (
  {_staging_tests('stg_green_trips', STG_GREEN_TRIPS_SQL, 'error')}
  UNION ALL
  {_staging_tests('stg_yellow_trips', STG_YELLOW_TRIPS_SQL, 'warn')}
  UNION ALL
  SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
         CAST((SELECT count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}) WHERE revenue_monthly_total_amount IS NULL) AS BIGINT)
)
SELECT model, test, column_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM t
"""
