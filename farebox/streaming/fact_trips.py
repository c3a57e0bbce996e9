"""The trip fact table, kept up to date while monthly files of both services stream in.

A load writes the fact rows of its own trips only, and lists those of them that earlier loads
had brought too.  Readers leave out a listed trip's earlier rows.  So what a load writes grows
with its files, not with the months that these touch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.standing_trips import StandingTrips
from farebox.plans.trip_models import FACT_DDL, between_known_zones, staged_columns, trip_id
from farebox.streaming.trip_files import BATCH_COL, read_batches, trip_file_stream, write_batch

REPLACED_DDL = f"VendorID string, pickup_datetime timestamp_ntz, {BATCH_COL} bigint"


def maintain_fact_trips(
    spark: SparkSession, watch_dirs: Mapping[str, str], zones: DataFrame, out_dir: str, checkpoint: str, fmt: str = "csv",
    after_batch_written: Callable[[int], None] | None = None,
) -> None:
    """Bring the fact table under ``out_dir`` up to date with all files that have arrived, then stop.

    ``watch_dirs`` names the folder of each service.  A row that arrives later may replace an
    earlier one of the same trip, and takes the trip out of the table if its zones are unknown.
    """
    for service, folder in watch_dirs.items():
        trips, fact = StandingTrips(spark, f"{out_dir}/candidates"), f"{out_dir}/{service}"

        def handle(batch: DataFrame, epoch_id: int) -> None:
            months = trips.add(batch, service, epoch_id)
            write_batch(trips.sent_again(service, months, epoch_id), f"{fact}/replaced", epoch_id)
            again = read_batches(spark, f"{fact}/replaced", REPLACED_DDL).where(F.col(BATCH_COL) == epoch_id)
            staged = staged_columns(trips.changed(service, months, epoch_id, again), service)
            write_batch(between_known_zones(staged.withColumn("service_type", F.lit(service.capitalize())), zones), f"{fact}/rows", epoch_id)
            # Written last: readers take in a load once it is listed here.
            write_batch(spark.range(1).select(F.lit(True).alias("complete")), f"{fact}/loads", epoch_id)
            if after_batch_written is not None:
                after_batch_written(epoch_id)

        query = (
            trip_file_stream(spark, folder, service, fmt).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{checkpoint}/{service}").trigger(availableNow=True).start())
        query.awaitTermination()


def current_fact_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact table of both services as it stands."""
    green, yellow = (_current(spark, f"{out_dir}/{service}") for service in ("green", "yellow"))
    return green.unionByName(yellow)


def _current(spark: SparkSession, fact: str) -> DataFrame:
    """Rows of complete loads, without those of trips that a later load brought again."""
    loads = [row[0] for row in read_batches(spark, f"{fact}/loads", f"complete boolean, {BATCH_COL} bigint").select(BATCH_COL).collect()]
    rows, replaced = (
        read_batches(spark, f"{fact}/{part}", schema).where(F.col(BATCH_COL).isin(loads))
        for part, schema in (("rows", f"{FACT_DDL}, {BATCH_COL} bigint"), ("replaced", REPLACED_DDL)))
    again = replaced.select(trip_id("pickup_datetime").alias("tripid"), "pickup_datetime", BATCH_COL).alias("again")
    later = (F.col("trip.tripid") == F.col("again.tripid")) & F.col("trip.pickup_datetime").eqNullSafe(F.col("again.pickup_datetime")) & (
        F.col(f"trip.{BATCH_COL}") < F.col(f"again.{BATCH_COL}"))
    return rows.alias("trip").join(again, later, "left_anti").drop(BATCH_COL)
