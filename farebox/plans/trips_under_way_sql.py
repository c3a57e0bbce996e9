"""Reference SQL (DuckDB dialect) of the trips under way: every trip is cut into the days it touches."""

from farebox.plans.trip_models_sql import FACT_TRIPS_SQL

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH parts AS (
  SELECT service_type, CAST(d AS DATE) AS trip_day, greatest(pickup_datetime, d) AS since, least(dropoff_datetime, d + INTERVAL 1 DAY) AS until
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
        FROM ({FACT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime)
), changes AS (
  SELECT service_type, trip_day, since AS moment, 1 AS change FROM parts UNION ALL SELECT service_type, trip_day, until, -1 FROM parts
), running AS (
  SELECT service_type, trip_day, moment, sum(sum(change)) OVER (PARTITION BY service_type, trip_day ORDER BY moment) AS trips
  FROM changes GROUP BY service_type, trip_day, moment
)
SELECT service_type, trip_day, CAST(max(trips) AS BIGINT) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_start FROM running GROUP BY ALL
"""
