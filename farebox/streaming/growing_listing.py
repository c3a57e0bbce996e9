"""Following a growing API listing: each run loads the pages that no earlier run has loaded.

The position lives in the stream's checkpoint.  A batch writes its rides into a folder of its
own, so that a failed run, repeated, reads the same pages again and replaces what it had written.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.normalize import typed_json_fields
from farebox.plans.api_rides import RIDE_FIELDS, RIDES_DDL
from farebox.sources.page_listing import JsonPageRanges, JsonPages
from farebox.sources.pages import page_record_maps
from farebox.streaming.trip_files import BATCH_COL, read_batches, write_batch

RIDES_SCHEMA = f"feed string, page_no bigint, {RIDES_DDL}, run int, {BATCH_COL} bigint"


def load_new_pages(spark: SparkSession, url: str, feeds: Sequence[str], rides_dir: str, checkpoint: str, run: int) -> None:
    """Append the rides of all pages that the listing has gained since the last run, marked with ``run``."""
    spark.dataSource.register(JsonPages)
    spark.dataSource.register(JsonPageRanges)
    handled = []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # One row for each feed.
        ranges = {row["feed"]: (row["first_page"], row["end_page"]) for row in batch.collect()}
        pages = spark.read.format("json_pages").options(url=url, ranges=json.dumps(ranges)).load()
        rides = typed_json_fields(page_record_maps(pages), RIDE_FIELDS, record_col="fields", keep=["feed", "page_no"])
        write_batch(rides.withColumn("run", F.lit(run)), rides_dir, epoch_id)
        handled.append(epoch_id)

    ranges = spark.readStream.format("json_page_ranges").options(url=url, feeds=json.dumps(list(feeds))).load()
    while True:
        # The first pass after a failure repeats the failed batch only, so passes go on until one finds nothing.
        before = len(handled)
        query = (ranges.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if len(handled) == before:
            return


def loaded_rides(spark: SparkSession, rides_dir: str) -> DataFrame:
    """All rides loaded so far, with their feed, page and run."""
    return read_batches(spark, rides_dir, RIDES_SCHEMA).drop(BATCH_COL)


def pages_by_run(spark: SparkSession, rides_dir: str, feeds: Sequence[str], runs: int) -> DataFrame:
    """Pages and records that each run loaded from each feed, and the last page loaded by then."""
    every = spark.createDataFrame([(feed,) for feed in feeds], "feed string").select(
        F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"), "feed")
    by_page = loaded_rides(spark, rides_dir).groupBy("run", "feed", "page_no").count()
    loaded = by_page.groupBy("run", "feed").agg(
        F.count("page_no").alias("pages"), F.sum("count").alias("records"), F.max("page_no").alias("last"))
    so_far = Window.partitionBy("feed").orderBy("run")
    return every.join(loaded, ["run", "feed"], "left").select(
        "run", "feed",
        F.coalesce("pages", F.lit(0)).alias("pages_loaded"),
        F.coalesce("records", F.lit(0)).alias("records_loaded"),
        F.max("last").over(so_far).alias("last_page"))
