"""Streaming ingestion of stored API pages, honouring each feed's end-of-listing page.

Pages arrive as files in a watched folder; stream progress lives in the
checkpoint.  The listing state - each feed's first empty page and the pages
already emitted - is kept as small Spark tables beside the output, one folder
per micro-batch.  A batch reads only the state of earlier batches and
overwrites its own output and state folders, so a batch replayed after a stop
gives the same rows and nothing is lost or repeated.  Everything runs as
DataFrame operations: page bodies are parsed by Spark and never pass through
Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.api_rides import RIDES_DDL, typed_rides
from farebox.sinks.tables import settled
from farebox.sources.pages import is_empty_page, page_record_maps, unique_pages
from farebox.streaming.trip_files import BATCH_COL, MAX_FILE_AGE, read_batches, write_batch

PAGE_SCHEMA = "feed string, page_no bigint, fetched_at timestamp_ntz, body string"
EMITTED_SCHEMA = f"feed string, page_no bigint, {BATCH_COL} bigint"
ENDS_SCHEMA = f"feed string, end_page bigint, {BATCH_COL} bigint"
ROWS_SCHEMA = f"{RIDES_DDL}, {BATCH_COL} bigint"


def _state_dirs(out_dir: str) -> tuple[str, str]:
    base = out_dir.rstrip("/")
    return f"{base}_state/emitted", f"{base}_state/ends"


def listed_new_pages(spark: SparkSession, batch: DataFrame, epoch_id: int, emitted_dir: str, ends_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pages of a micro-batch that belong to their feed's listing and were not emitted before.

    Returns those pages and the batch's end-page markers (one row per feed).
    """
    pages = unique_pages(batch)
    batch_ends = pages.where(is_empty_page(F.col("body"))).groupBy("feed").agg(F.min("page_no").alias("end_page"))
    prior_ends = read_batches(spark, ends_dir, ENDS_SCHEMA).where(F.col(BATCH_COL) < epoch_id).select("feed", "end_page")
    ends = prior_ends.unionByName(batch_ends).groupBy("feed").agg(F.min("end_page").alias("end_page"))
    listed = (
        pages.join(ends, "feed", "left")
        .where(F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page")))
        .where(~is_empty_page(F.col("body")))
        .drop("end_page")
    )
    emitted = read_batches(spark, emitted_dir, EMITTED_SCHEMA).where(F.col(BATCH_COL) < epoch_id).select("feed", "page_no")
    fresh = listed.join(emitted, ["feed", "page_no"], "left_anti")
    return fresh, batch_ends


def ingest_page_stream(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str) -> None:
    """Turn every stored page that has arrived into typed ride rows under ``out_dir``, then stop.

    Runs as an ``availableNow`` stream; a micro-batch takes every page file that has arrived.
    """
    emitted_dir, ends_dir = _state_dirs(out_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh, batch_ends = listed_new_pages(spark, batch, epoch_id, emitted_dir, ends_dir)
        fresh = settled(fresh, "new-pages")
        write_batch(typed_rides(page_record_maps(fresh)), out_dir, epoch_id)
        write_batch(fresh.select("feed", "page_no"), emitted_dir, epoch_id)
        write_batch(batch_ends, ends_dir, epoch_id)

    pages = spark.readStream.schema(PAGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(watch_dir)
    query = (
        pages.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_page_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by :func:`ingest_page_stream`, without the batch column."""
    return read_batches(spark, out_dir, ROWS_SCHEMA).drop(BATCH_COL)
