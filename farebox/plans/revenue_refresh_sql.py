"""Reference SQL (DuckDB dialect) of the refreshed revenue mart: the mart is rebuilt after every load."""

from farebox.plans.trip_models_sql import FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STG_GREEN_TRIPS_SQL, STG_YELLOW_TRIPS_SQL

_LOADED = "(SELECT * FROM loads JOIN {0} ON regexp_extract(filename, '\\d{{4}}-\\d{{2}}') <= strftime(load_month, '%Y-%m')) AS {0}"


def _after_each_load(sql: str, table: str) -> str:
    """A staging query over the rows loaded by then, for every load month."""
    return (sql.replace(f"FROM {table} ", f"FROM {_LOADED.format(table)} ").replace("PARTITION BY ", "PARTITION BY load_month, ")
            .replace("AS tripid,", "AS tripid, load_month,"))


_STAGED = {sql: _after_each_load(sql, table) for sql, table in ((STG_GREEN_TRIPS_SQL, "green_trips"), (STG_YELLOW_TRIPS_SQL, "yellow_trips"))}
_FACT = FACT_TRIPS_SQL
for _plain, _loaded in _STAGED.items():
    _FACT = _FACT.replace(_plain, _loaded)
_FACT = _FACT.replace("SELECT t.tripid,", "SELECT t.load_month, t.tripid,")
_MART = MONTHLY_ZONE_REVENUE_SQL.replace(FACT_TRIPS_SQL, _FACT).replace("GROUP BY 1, 2, 3", "GROUP BY ALL").replace(
    "SELECT pickup_zone AS revenue_zone,", "SELECT pickup_zone AS revenue_zone, load_month,", 1)

ZONE_REVENUE_REFRESH_SQL = f"""
WITH loads AS (
  SELECT DISTINCT CAST(regexp_extract(filename, '\\d{{4}}-\\d{{2}}') || '-01' AS DATE) AS load_month
  FROM (SELECT filename FROM yellow_trips UNION ALL SELECT filename FROM green_trips)
), numbered AS (SELECT load_month, row_number() OVER (ORDER BY load_month) AS load_no FROM loads),
states AS (
  SELECT revenue_zone, revenue_month, service_type, load_no, load_month, state
  FROM (SELECT *, to_json(struct_pack(
          f := revenue_monthly_fare, e := revenue_monthly_extra, t := revenue_monthly_mta_tax, p := revenue_monthly_tip_amount,
          o := revenue_monthly_tolls_amount, h := revenue_monthly_ehail_fee, i := revenue_monthly_improvement_surcharge,
          s := revenue_monthly_total_amount, n := total_monthly_trips, c := avg_monthly_passenger_count,
          d := avg_monthly_trip_distance)) AS state FROM ({_MART}))
  JOIN numbered USING (load_month)
), compared AS (
  SELECT *, lag(load_no) OVER w IS NOT DISTINCT FROM load_no - 1 AND lag(state) OVER w = state AS same
  FROM states WINDOW w AS (PARTITION BY revenue_zone, revenue_month, service_type ORDER BY load_no)
), last_change AS (
  SELECT revenue_zone, revenue_month, service_type, max(load_month) AS changed_by_load FROM compared WHERE NOT same GROUP BY ALL
)
SELECT m.*, changed_by_load FROM ({MONTHLY_ZONE_REVENUE_SQL}) m JOIN last_change USING (revenue_zone, revenue_month, service_type)
"""
