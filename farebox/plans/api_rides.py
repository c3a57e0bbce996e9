"""API ride records: paged listing loads, incremental cursor loads, history and dispositions.

Stored API pages (``feed, page_no, fetched_at, body``) are turned into typed,
snake-cased ride rows with load lineage.  A destination is a catalog database
holding the loaded tables plus two append-only bookkeeping tables: the load
history (one row per run) and the cursor state.  Data is always written before
state, and every write is repeatable, so a crash between the two is safe to replay.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import ntz_literal

from farebox.operators.aggregate import avg_duration_minutes, min_max
from farebox.operators.inspect import count_values
from farebox.operators.normalize import (
    FIELD_KINDS,
    LOAD_ID,
    ROW_ID,
    count_field_kinds,
    evolve_schema,
    infer_json_field_types,
    stable_row_id,
    type_of_kinds,
    typed_json_fields,
)
from farebox.sinks.destination import Destination
from farebox.sinks.merge import rows_equal_key, write_disposition
from farebox.sinks.tables import create_table
from farebox.sources.files import read_table
from farebox.sources.pages import read_listing_record_maps, read_listing_records

# Fields of an API ride record: source key, column name, type.  Column order is
# the sorted order of the source keys.
RIDE_FIELDS = [
    ("End_Lat", "end_lat", "double"),
    ("End_Lon", "end_lon", "double"),
    ("Fare_Amt", "fare_amt", "double"),
    ("Passenger_Count", "passenger_count", "bigint"),
    ("Payment_Type", "payment_type", "string"),
    ("Rate_Code", "rate_code", "bigint"),
    ("Start_Lat", "start_lat", "double"),
    ("Start_Lon", "start_lon", "double"),
    ("Tip_Amt", "tip_amt", "double"),
    ("Tolls_Amt", "tolls_amt", "double"),
    ("Total_Amt", "total_amt", "double"),
    ("Trip_Distance", "trip_distance", "double"),
    ("Trip_Dropoff_DateTime", "trip_dropoff_date_time", "timestamp"),
    ("Trip_Pickup_DateTime", "trip_pickup_date_time", "timestamp"),
    ("mta_tax", "mta_tax", "double"),
    ("store_and_forward", "store_and_forward", "string"),
    ("surcharge", "surcharge", "double"),
    ("vendor_name", "vendor_name", "string"),
]
RIDE_COLUMNS = [name for _, name, _ in RIDE_FIELDS]
CURSOR_FIELD = "trip_dropoff_date_time"
_SQL_TYPES = {"timestamp": "timestamp_ntz", "bigint": "bigint", "double": "double", "string": "string"}
RIDES_DDL = ", ".join(f"{name} {_SQL_TYPES[t]}" for _, name, t in RIDE_FIELDS)

def listing_records(pages: DataFrame) -> DataFrame:
    """Records of the stored listings with their position (feed, page, index)."""
    return read_listing_records(pages)


def listing_record_maps(pages: DataFrame) -> DataFrame:
    """Records of the stored listings as field maps, each page body parsed once."""
    return read_listing_record_maps(pages)


def typed_rides(records: DataFrame, load_id: str | None = None, fields: Sequence = RIDE_FIELDS) -> DataFrame:
    """Typed ride rows; with ``load_id``, plus ``_load_id`` and a position-based ``_row_id``.

    ``records`` carries either ``record`` (JSON text) or ``fields`` (a text map).
    """
    col = "fields" if "fields" in records.columns else "record"
    typed = typed_json_fields(records, fields, record_col=col, keep=["feed", "page_no", "record_idx"])
    if load_id is None:
        return typed.drop("feed", "page_no", "record_idx")
    with_id = stable_row_id(typed, position_cols=["feed", "page_no", "record_idx"])
    return with_id.withColumn(LOAD_ID, F.lit(load_id)).drop("feed", "page_no", "record_idx")


def load_listing(dest: Destination, pages: DataFrame, target: str, disposition: str = "append") -> dict:
    """Load every listed record of stored pages into ``target`` with load lineage; record the run."""
    run_no, target_run = dest._next_numbers(target)
    load_id = f"{run_no:06d}-{uuid.uuid4().hex[:8]}"
    rows = typed_rides(listing_record_maps(pages), load_id)
    create_table(dest.spark, dest.t(target), RIDES_DDL + f", {LOAD_ID} string, {ROW_ID} string")
    written = write_disposition(rows, dest.t(target), disposition)
    dest.record(run_no, load_id, target, target_run, disposition, written, None)
    return {"run_no": run_no, "load_id": load_id, "rows_loaded": written}


def incremental_load(dest: Destination, pages: DataFrame, target: str, initial, field: str = CURSOR_FIELD) -> dict:
    """Load records whose cursor is at or after the stored cursor (``initial`` on the first run).

    Records equal in all fields count once; records already loaded at the
    cursor boundary are not loaded again; a null cursor never loads.  Data is
    appended first, then the new cursor (the largest loaded value) is stored,
    then the run is recorded.
    """
    spark = dest.spark
    run_no, target_run = dest._next_numbers(target)
    load_id = f"{run_no:06d}-{uuid.uuid4().hex[:8]}"
    create_table(spark, dest.t(target), RIDES_DDL + f", {LOAD_ID} string")
    cursor = dest.cursor(target, field)
    start = cursor if cursor is not None else initial
    start_c = ntz_literal(start)
    candidates = typed_rides(listing_record_maps(pages)).where(F.col(field) >= start_c).dropDuplicates(RIDE_COLUMNS)
    loaded_at_boundary = spark.table(dest.t(target)).where(F.col(field) >= start_c).select(
        rows_equal_key(RIDE_COLUMNS).alias("__k")
    )
    fresh = candidates.withColumn("__k", rows_equal_key(RIDE_COLUMNS)).join(loaded_at_boundary, "__k", "left_anti").drop("__k")
    obs = Observation(f"incremental_{uuid.uuid4().hex[:8]}")
    fresh.withColumn(LOAD_ID, F.lit(load_id)).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.max(field).alias("max_cursor")
    ).write.insertInto(dest.t(target))
    rows = int(obs.get["rows"])
    new_cursor = obs.get["max_cursor"] if rows else None
    known = [c for c in (cursor, new_cursor) if c is not None]
    cursor_after = max(known) if known else None
    dest.save_cursor(target, field, cursor_after, load_id, run_no)
    dest.record(run_no, load_id, target, target_run, "append", rows, cursor_after)
    return {"run_no": run_no, "rows_loaded": rows, "cursor_after": cursor_after}


# Cursor start of the incremental ride loads.
INCREMENTAL_START = dt.datetime(2024, 3, 1, 0, 0, 0)


def run_paged_rides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored API listing loaded as typed rows with load lineage."""
    dest = Destination(spark)
    load_listing(dest, read_table(spark, data_dir, "ride_pages"), "rides")
    return spark.table(dest.t("rides")).select(*RIDE_COLUMNS, LOAD_ID, ROW_ID)


def run_incremental_rides_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs from 2024-03-01; the second must load nothing."""
    dest = Destination(spark)
    pages = read_table(spark, data_dir, "ride_pages")
    incremental_load(dest, pages, "rides_incremental", INCREMENTAL_START)
    second = incremental_load(dest, pages, "rides_incremental", INCREMENTAL_START)
    if second["rows_loaded"]:
        raise RuntimeError(f"a rerun on unchanged input loaded {second['rows_loaded']} rows")
    return spark.table(dest.t("rides_incremental")).select(*RIDE_COLUMNS)


def run_rides_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history after one full load and two incremental runs."""
    dest = Destination(spark)
    pages = read_table(spark, data_dir, "ride_pages")
    load_listing(dest, pages, "rides")
    incremental_load(dest, pages, "rides_incremental", INCREMENTAL_START)
    incremental_load(dest, pages, "rides_incremental", INCREMENTAL_START)
    return dest.history().select("run_no", "target", "rows_loaded", "cursor_after").orderBy("run_no")


def run_rides_write_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of two append loads and two replace loads, with the run that wrote them."""
    dest = Destination(spark)
    pages = read_table(spark, data_dir, "ride_pages")
    for _ in range(2):
        load_listing(dest, pages, "rides_append", "append")
    for _ in range(2):
        load_listing(dest, pages, "rides_replace", "replace")
    runs = dest.history().select(F.col("load_id").alias(LOAD_ID), F.col("target_run").alias("run_no"))
    parts = []
    for target, label in (("rides_append", "append"), ("rides_replace", "replace")):
        rows = spark.table(dest.t(target)).join(runs, LOAD_ID)
        parts.append(rows.select(F.lit(label).alias("target_table"), "run_no", *RIDE_COLUMNS))
    return parts[0].unionByName(parts[1])


def run_ride_field_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized name and inferred type of every field in the API records."""
    return infer_json_field_types(listing_records(read_table(spark, data_dir, "ride_pages")))


def run_ride_cursor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest dropoff time of the listed API rides."""
    rows = typed_rides(listing_record_maps(read_table(spark, data_dir, "ride_pages")))
    return min_max(rows, CURSOR_FIELD, "min_dropoff", "max_dropoff")


def run_avg_ride_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ride duration in crossed minute boundaries."""
    rows = typed_rides(listing_record_maps(read_table(spark, data_dir, "ride_pages")))
    return avg_duration_minutes(rows, "trip_pickup_date_time", "trip_dropoff_date_time")


def load_with_inferred_schema(dest: Destination, records: DataFrame, target: str) -> dict:
    """Load JSON records whose fields and types are inferred; the table gains fields and widens types.

    A field gets its column in the first run that brings a value for it; older rows read null.
    Its type fits the values of all runs, which are known from the counts each run leaves
    behind, so earlier records are not read again.
    """
    spark = dest.spark
    run_no, target_run = dest._next_numbers(target)
    load_id = f"{run_no:06d}-{uuid.uuid4().hex[:8]}"
    dest.save_field_kinds(target, target_run, count_field_kinds(records))
    seen = _types_over_runs(dest.field_kinds(target)).collect()
    fields = sorted((r["source_name"], r["name"], r["data_type"]) for r in seen)
    typed = typed_rides(records, load_id, fields)
    if not spark.catalog.tableExists(dest.t(target)):
        ddl = ", ".join(f"{n} {_SQL_TYPES[t]}" for _, n, t in fields) + f", {ROW_ID} string, {LOAD_ID} string"
        create_table(spark, dest.t(target), ddl)
    aligned = evolve_schema(spark, dest.t(target), typed)
    written = write_disposition(aligned, dest.t(target), "append")
    dest.record(run_no, load_id, target, target_run, "append", written, None)
    return {"run_no": run_no, "rows_loaded": written, "columns": [n for _, n, _ in fields]}


def _types_over_runs(kinds: DataFrame) -> DataFrame:
    """The type that the values of all runs fit, one row per field."""
    total = kinds.groupBy("source_name", "name").agg(*[F.sum(c).alias(c) for c in FIELD_KINDS])
    return total.select("source_name", "name", type_of_kinds().alias("data_type"))


def evolved_columns(dest: Destination, target: str) -> DataFrame:
    """Columns of a table loaded by :func:`load_with_inferred_schema`: the run that added each, types and values."""
    kinds = dest.field_kinds(target)
    added = kinds.groupBy("name").agg(
        F.min("target_run").alias("added_by_run"), F.min_by(type_of_kinds(), "target_run").alias("type_when_added")
    )
    values = count_values(dest.spark.table(dest.t(target)).drop(LOAD_ID, ROW_ID)).withColumnRenamed("column_name", "name")
    joined = added.join(_types_over_runs(kinds), "name").join(values, "name")
    return joined.select(F.col("name").alias("column_name"), "added_by_run", "type_when_added", "data_type", "value_count")


def run_rides_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs over the listing: first pages of each feed, then the rest; columns appear as values do."""
    dest = Destination(spark)
    records = listing_records(read_table(spark, data_dir, "ride_pages"))
    load_with_inferred_schema(dest, records.where(F.col("page_no") == 1), "rides_evolving")
    load_with_inferred_schema(dest, records.where(F.col("page_no") > 1), "rides_evolving")
    return spark.table(dest.t("rides_evolving"))
