"""The raw row that stands for each trip, kept up to date while files arrive in any order.

Staging picks one row per vendor and pickup time, the first in a fixed order.  That choice can
be made bit by bit: the first of each load's first rows is the first of all.  So each load only
adds its own candidates, and a month of trips is staged from the candidates of that month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import month_start_date
from farebox.operators.relational import dedupe_by_key, filter_not_null
from farebox.plans.monthly_loads import PRUNE_COL
from farebox.plans.trip_models import fact_trips, stg_green_trips, stg_yellow_trips
from farebox.plans.trip_schemas import SERVICE_TIMES, schema_of
from farebox.sinks.merge import batch_prune_values, in_partitions
from farebox.streaming.trip_files import BATCH_COL, read_batches, write_batch


class StandingTrips:
    """Candidate rows of both services under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _stored(self, service: str) -> DataFrame:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_of(service).fields)
        return read_batches(self.spark, f"{self.folder}/{service}", f"{columns}, {BATCH_COL} bigint, {PRUNE_COL} date")

    def add(self, trips: DataFrame, service: str, load: int) -> list:
        """Keep a load's candidate for each of its trips; returns the pickup months of these trips."""
        pickup = SERVICE_TIMES[service][0]
        known = filter_not_null(trips.select(*[f.name for f in schema_of(service).fields]), "VendorID")
        # The month leads the key: rows then come sorted by it, and are written without another shuffle or sort.
        candidates = dedupe_by_key(known.withColumn(PRUNE_COL, month_start_date(pickup)), [PRUNE_COL, "VendorID", pickup])
        write_batch(candidates, f"{self.folder}/{service}", load, [PRUNE_COL], rebalance=False)
        return batch_prune_values(self._stored(service).where(f"{BATCH_COL} = {load}"), PRUNE_COL)

    def sent_again(self, service: str, months: list, load: int) -> DataFrame:
        """Vendor and pickup time of a load's trips that earlier loads hold too; only these two columns are compared."""
        pickup = F.col(SERVICE_TIMES[service][0]).alias("pickup_datetime")
        stored = in_partitions(self._stored(service), PRUNE_COL, months)
        new = stored.where(F.col(BATCH_COL) == load).select("VendorID", pickup)
        return new.alias("trip").join(
            stored.where(F.col(BATCH_COL) < load).select("VendorID", pickup).alias("again"), _same_trip("pickup_datetime"), "left_semi")

    def changed(self, service: str, months: list, load: int, again: DataFrame) -> DataFrame:
        """The standing row of each of a load's trips; only those sent ``again`` are compared with earlier loads."""
        pickup = SERVICE_TIMES[service][0]
        stored = in_partitions(self._stored(service).where(F.col(BATCH_COL) <= load), PRUNE_COL, months).alias("trip")
        first_seen = stored.where(F.col(BATCH_COL) == load).join(again.alias("again"), _same_trip(pickup), "left_anti")
        several = stored.join(again.alias("again"), _same_trip(pickup), "left_semi").drop(BATCH_COL)
        return first_seen.drop(BATCH_COL).unionByName(dedupe_by_key(several, ["VendorID", pickup])).drop(PRUNE_COL)

    def fact(self, zones: DataFrame, months: list) -> DataFrame:
        """The trip fact rows of some months, with their month."""
        rows = {service: in_partitions(self._stored(service), PRUNE_COL, months).drop(BATCH_COL, PRUNE_COL) for service in ("green", "yellow")}
        fact = fact_trips(stg_green_trips(rows["green"]), stg_yellow_trips(rows["yellow"]), zones)
        return fact.withColumn(PRUNE_COL, month_start_date("pickup_datetime"))


def _same_trip(pickup: str) -> Column:
    """A row ``trip`` is of the same vendor and pickup time as a row ``again``; a missing time equals another."""
    return (F.col("trip.VendorID") == F.col("again.VendorID")) & F.col(f"trip.{pickup}").eqNullSafe(F.col("again.pickup_datetime"))
