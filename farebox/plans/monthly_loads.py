"""Repeatable monthly trip loads: fingerprint, stamp and insert-only merge.

Each monthly file is one batch.  Every staged row gets ``unique_row_id`` (a
fingerprint of the trip's identifying fields) and ``filename``; a row is
inserted only when its fingerprint is not yet in the target, so reloading a
month inserts nothing.  The target is partitioned by pickup month: a
fingerprint contains the pickup time, so a batch's lookup reads only the
target months the batch touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.hashing import row_fingerprint_bytes, row_fingerprint_hex, timestamp_text, two_decimals_text
from farebox.functions.time import file_month, file_order, month_start_date
from farebox.plans.trip_schemas import SERVICE_TIMES, schema_of
from farebox.session import new_database
from farebox.sinks.merge import batch_prune_values, first_file_rows, in_partitions, merge_files_insert_only, merge_insert_only
from farebox.sinks.tables import create_table, settled, swap_in_partitions
from farebox.sources.files import read_table

# Partition column of load targets: first day of the pickup month.
PRUNE_COL = "pickup_month"


def fingerprint_parts(service: str, with_amounts: bool = True) -> list[Column]:
    """Identifying fields of a trip, formatted as text in fingerprint order.

    Vendor, pickup and dropoff times, pickup and dropoff zones and, with
    ``with_amounts``, fare and distance printed with two decimals.
    """
    pickup, dropoff = SERVICE_TIMES[service]
    parts = [
        F.col("VendorID"), timestamp_text(pickup), timestamp_text(dropoff),
        F.col("PULocationID"), F.col("DOLocationID"),
    ]
    if with_amounts:
        parts += [two_decimals_text("fare_amount"), two_decimals_text("trip_distance")]
    return parts


def stamp_batch(batch: DataFrame, service: str, binary: bool = False) -> DataFrame:
    """Add ``unique_row_id`` and keep ``filename`` in front of the raw columns.

    ``binary=False``: hex MD5 of seven fields; ``binary=True``: 16-byte MD5 of
    the first five (fare and distance excluded).
    """
    raw_cols = [f.name for f in schema_of(service).fields]
    fid = row_fingerprint_bytes(fingerprint_parts(service, False)) if binary else row_fingerprint_hex(fingerprint_parts(service))
    return batch.select(fid.alias("unique_row_id"), F.col("filename"), *raw_cols)


def declared_batch(raw: DataFrame, service: str) -> DataFrame:
    """A monthly file's rows in the service's declared column types, plus ``filename``."""
    schema: StructType = schema_of(service)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], F.col("filename"))


def create_load_target(spark: SparkSession, table: str, service: str, binary: bool = False) -> None:
    """Create the trips load target if absent: id, filename, raw columns; partitioned by pickup month."""
    id_type = "binary" if binary else "string"
    ddl = f"unique_row_id {id_type}, filename string, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema_of(service).fields
    ) + f", {PRUNE_COL} date"
    create_table(
        spark, table, ddl, partition_by=[PRUNE_COL],
        comments={"unique_row_id": "fingerprint of the trip's identifying fields", "filename": "source monthly file"},
    )


def with_pickup_month(stamped: DataFrame, service: str) -> DataFrame:
    """Add the load target's partition column: the first day of the pickup month."""
    pickup = SERVICE_TIMES[service][0]
    return stamped.withColumn(PRUNE_COL, month_start_date(pickup))


def stamped_rows(batch: DataFrame, service: str, binary: bool = False) -> DataFrame:
    """A batch's rows as the load target takes them, written once because a merge reads them several times."""
    return settled(with_pickup_month(stamp_batch(declared_batch(batch, service), service, binary), service), "stamped-trips")


def load_month(batch: DataFrame, table: str, service: str, binary: bool = False) -> int:
    """Load one monthly file's rows into ``table`` with the insert-only rule; returns rows inserted."""
    spark = batch.sparkSession
    create_load_target(spark, table, service, binary)
    staged = stamped_rows(batch, service, binary)
    return merge_insert_only(staged, table, "unique_row_id", prune_col=PRUNE_COL)


def load_months_one_job(batch: DataFrame, table: str, service: str, binary: bool = False) -> int:
    """Load several monthly files in one job; the earliest file wins a shared fingerprint.

    Equivalent to loading the files one after another in month order.
    """
    spark = batch.sparkSession
    create_load_target(spark, table, service, binary)
    ordered = stamped_rows(batch, service, binary).withColumn("__file_order", file_order("filename"))
    return merge_files_insert_only(ordered, table, "unique_row_id", "__file_order", prune_col=PRUNE_COL)


def withdraw_file(files: DataFrame, table: str, service: str, filename: str) -> int:
    """Take a loaded file's rows out of ``table`` and bring in rows that it had kept out.

    ``files`` holds the monthly files still at hand.  A fingerprint that the withdrawn file was
    the first to bring now comes from the next file that holds it, as if the withdrawn one had
    never been loaded.  Only the pickup months of its rows are rewritten; a stopped withdrawal
    can be repeated.  Returns the number of rows taken out.
    """
    stored = files.sparkSession.table(table)
    freed = settled(stored.where(F.col("filename") == filename).select("unique_row_id", PRUNE_COL), "freed-rows")
    months = batch_prune_values(freed, PRUNE_COL)
    if not months:
        return 0
    others = in_partitions(stamped_rows(files.where(F.col("filename") != filename), service), PRUNE_COL, months)
    held_back = settled(others.join(freed.select("unique_row_id"), "unique_row_id", "left_semi"), "held-back-rows")
    ordered = held_back.withColumn("__file_order", file_order("filename"))
    returned = first_file_rows(ordered, "unique_row_id", "__file_order").select(*stored.columns)
    kept = in_partitions(stored, PRUNE_COL, months).where(~F.col("filename").eqNullSafe(F.lit(filename)))
    swap_in_partitions(kept.unionByName(returned), table, emptied=months)
    return freed.count()


def monthly_files(raw: DataFrame) -> list[str]:
    """Distinct file names of a raw trips table, in month order (a handful per year)."""
    rows = raw.select("filename").distinct().withColumn("m", file_month("filename")).orderBy("m", "filename").collect()
    return [r["filename"] for r in rows]


def load_files_in_order(raw: DataFrame, table: str, service: str, files: Sequence[str], binary: bool = False) -> dict[str, int]:
    """Load each file of ``files`` in turn; returns rows inserted per file."""
    return {f: load_month(raw.where(F.col("filename") == f), table, service, binary) for f in files}


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """The load target without its partition column."""
    return spark.table(table).drop(PRUNE_COL)


def _monthly_load(spark: SparkSession, data_dir: str, service: str, binary: bool = False) -> DataFrame:
    raw = read_table(spark, data_dir, f"{service}_trips")
    db = new_database(spark, f"{service}_load")
    table = f"{db}.{service}_tripdata"
    load_months_one_job(raw, table, service, binary)
    # A rerun of a loaded month must insert nothing.
    first = raw.agg(F.min_by("filename", file_order("filename"))).first()[0]
    again = load_month(raw.where(F.col("filename") == first), table, service, binary)
    if again:
        raise RuntimeError(f"reloading {first} inserted {again} rows")
    return loaded_rows(spark, table)


def run_monthly_load_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow monthly files loaded into an empty target; the earliest file keeps a shared fingerprint."""
    return _monthly_load(spark, data_dir, "yellow")


def run_monthly_load_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green monthly files loaded into an empty target; the earliest file keeps a shared fingerprint."""
    return _monthly_load(spark, data_dir, "green")


# The file that the withdrawal job takes out.
FAULTY_FILE = "yellow_tripdata_2024-03.csv"


def run_withdraw_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded yellow trips after March's file has proved faulty and is withdrawn."""
    raw = read_table(spark, data_dir, "yellow_trips")
    table = f"{new_database(spark, 'yellow_withdrawal')}.yellow_tripdata"
    load_months_one_job(raw, table, "yellow")
    withdraw_file(raw, table, "yellow", FAULTY_FILE)
    return loaded_rows(spark, table)


def months_between(first: str, last: str) -> list[str]:
    """``yyyy-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill(raw: DataFrame, table: str, service: str, first_month: str, last_month: str) -> dict:
    """Reload past months ``first_month``..``last_month`` in one job without duplicating rows.

    Months without a file are skipped.  A row is inserted when its fingerprint
    is in neither the target nor an earlier backfilled file; rows already in
    the target stay as they are.
    """
    wanted = set(months_between(first_month, last_month))
    files = [f for f in monthly_files(raw) if _month_label(f) in wanted]
    skipped = sorted(wanted - {_month_label(f) for f in files})
    if not files:
        return {"files": [], "skipped_months": skipped, "inserted": 0}
    batch = raw.where(F.col("filename").isin(files))
    inserted = load_months_one_job(batch, table, service)
    return {"files": files, "skipped_months": skipped, "inserted": inserted}


def _month_label(filename: str) -> str | None:
    import re

    m = re.search(r"(\d{4}-\d{2})", filename)
    return m.group(1) if m else None


def run_backfill_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """March-June loaded first, then December 2023-February 2024 backfilled (twice)."""
    raw = read_table(spark, data_dir, "yellow_trips")
    db = new_database(spark, "yellow_backfill")
    table = f"{db}.yellow_tripdata"
    later = [f for f in monthly_files(raw) if _month_label(f) in set(months_between("2024-03", "2024-06"))]
    load_months_one_job(raw.where(F.col("filename").isin(later)), table, "yellow")
    backfill(raw, table, "yellow", "2023-12", "2024-02")
    second = backfill(raw, table, "yellow", "2023-12", "2024-02")
    if second["inserted"]:
        raise RuntimeError(f"repeated backfill inserted {second['inserted']} rows")
    return loaded_rows(spark, table)


def late_rows_report(raw: DataFrame, service: str = "yellow") -> DataFrame:
    """Per monthly file: rows, late rows, rows re-sent from an earlier file and in-file repeats.

    Rows are first counted per (fingerprint, file) with map-side combining, so
    the per-fingerprint window sees at most one row per file.
    """
    pickup = SERVICE_TIMES[service][0]
    fid = row_fingerprint_hex(fingerprint_parts(service))
    fm = file_month("filename")
    per_fp_file = raw.groupBy(fid.alias("fp"), F.col("filename")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(month_start_date(pickup) < fm).alias("late"),
    ).withColumn("fm", file_month("filename"))
    # At most one row per file remains for each fingerprint, so the window's
    # groups are bounded by the number of files.
    flagged = per_fp_file.withColumn("first_fm", F.min("fm").over(Window.partitionBy("fp")))
    return flagged.groupBy("filename").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.sum(F.when(F.col("first_fm") < F.col("fm"), F.col("n")).otherwise(0)).cast("bigint").alias("resent_rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeat_rows"),
    )


def run_late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, re-sent and repeated rows per yellow monthly file."""
    return late_rows_report(read_table(spark, data_dir, "yellow_trips"))
