"""Reference SQL (DuckDB dialect) of the revenue restatements: the fact is rebuilt after every load."""

from farebox.plans.trip_models_sql import _GREEN_ORDER, _YELLOW_ORDER, _int


def _state(service: str, pickup: str, order: str) -> str:
    """Fact rows of one service as they stand after each load month."""
    return f"""
SELECT load_month, '{service.capitalize()}' AS service_type, date_trunc('month', {pickup}) AS revenue_month, total_amount
FROM (SELECT l.load_month, t.*, row_number() OVER (PARTITION BY l.load_month, VendorID, {pickup} ORDER BY {order}) AS rn
      FROM loads l JOIN {service}_trips t ON regexp_extract(t.filename, '\\d{{4}}-\\d{{2}}') <= strftime(l.load_month, '%Y-%m')
      WHERE VendorID IS NOT NULL) r
WHERE rn = 1 AND {_int('PULocationID')} IN (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown')
  AND {_int('DOLocationID')} IN (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown')
"""


REVENUE_RESTATEMENTS_SQL = f"""
WITH loads AS (
  SELECT DISTINCT CAST(regexp_extract(filename, '\\d{{4}}-\\d{{2}}') || '-01' AS DATE) AS load_month
  FROM (SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips)
), states AS (
  SELECT load_month, service_type, revenue_month, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(18,2))) AS revenue
  FROM ({_state('green', 'lpep_pickup_datetime', _GREEN_ORDER)} UNION ALL {_state('yellow', 'tpep_pickup_datetime', _YELLOW_ORDER)})
  GROUP BY ALL
), spots AS (SELECT DISTINCT service_type, revenue_month FROM states),
filled AS (
  SELECT s.service_type, s.revenue_month, l.load_month, coalesce(t.trips, 0) AS trips, coalesce(t.revenue, 0) AS revenue
  FROM spots s CROSS JOIN loads l LEFT JOIN states t USING (service_type, revenue_month, load_month)
), compared AS (
  SELECT *, lag(trips) OVER w AS trips_before, lag(revenue) OVER w AS revenue_before,
         max(trips) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most_before
  FROM filled WINDOW w AS (PARTITION BY service_type, revenue_month ORDER BY load_month)
)
SELECT load_month, service_type, revenue_month, trips_before, trips AS trips_after, revenue_before, revenue AS revenue_after
FROM compared WHERE most_before > 0 AND (trips <> trips_before OR revenue <> revenue_before)
"""
