"""Reference SQL (DuckDB dialect) for the monthly loads and the late-rows report."""


def _fp(pickup: str, dropoff: str, amounts: bool = True) -> str:
    parts = [
        "coalesce(VendorID, '')",
        f"coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '')",
        f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), '')",
        "coalesce(PULocationID, '')",
        "coalesce(DOLocationID, '')",
    ]
    if amounts:
        parts += ["coalesce(printf('%.2f', fare_amount), '')", "coalesce(printf('%.2f', trip_distance), '')"]
    return "md5(" + " || ".join(parts) + ")"


YELLOW_FP = _fp("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_FP = _fp("lpep_pickup_datetime", "lpep_dropoff_datetime")

_YELLOW_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)
_GREEN_COLS = (
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
    "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge"
)


def _first_file_load(table: str, fp: str, cols: str, where: str = "TRUE") -> str:
    return f"""
WITH s AS (SELECT {fp} AS unique_row_id, filename, {cols} FROM {table} WHERE {where}),
f AS (SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM s)
SELECT unique_row_id, filename, {cols} FROM f WHERE filename = first_file
"""


MONTHLY_LOAD_YELLOW_SQL = _first_file_load("yellow_trips", YELLOW_FP, _YELLOW_COLS)

MONTHLY_LOAD_GREEN_SQL = _first_file_load("green_trips", GREEN_FP, _GREEN_COLS)

MONTHLY_LOAD_YELLOW_WAREHOUSE_SQL = _first_file_load(
    "yellow_trips", "unhex(" + _fp("tpep_pickup_datetime", "tpep_dropoff_datetime", amounts=False) + ")", _YELLOW_COLS
)

# Loading all other files in month order.
WITHDRAW_TRIP_FILE_SQL = _first_file_load("yellow_trips", YELLOW_FP, _YELLOW_COLS, "filename <> 'yellow_tripdata_2024-03.csv'")

_LATER = "filename >= 'yellow_tripdata_2024-03' AND filename < 'yellow_tripdata_2024-07'"
_EARLIER = "filename >= 'yellow_tripdata_2023-12' AND filename < 'yellow_tripdata_2024-03'"

BACKFILL_TRIP_MONTHS_SQL = f"""
WITH later AS ({_first_file_load('yellow_trips', YELLOW_FP, _YELLOW_COLS, _LATER)}),
earlier AS ({_first_file_load('yellow_trips', YELLOW_FP, _YELLOW_COLS, _EARLIER)})
SELECT * FROM later
UNION ALL
SELECT * FROM earlier WHERE unique_row_id NOT IN (SELECT unique_row_id FROM later)
"""

LATE_ROWS_REPORT_SQL = f"""
WITH s AS (
  SELECT {YELLOW_FP} AS fp, filename,
         CAST(regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS fm,
         CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pm
  FROM yellow_trips
), f AS (
  SELECT *, min(fm) OVER (PARTITION BY fp) AS first_fm,
         row_number() OVER (PARTITION BY fp, filename) AS k
  FROM s
)
SELECT filename, count(*) AS row_count,
       count(*) FILTER (WHERE pm < fm) AS late_rows,
       count(*) FILTER (WHERE first_fm < fm) AS resent_rows,
       count(*) FILTER (WHERE k > 1) AS repeat_rows
FROM f GROUP BY filename
"""
