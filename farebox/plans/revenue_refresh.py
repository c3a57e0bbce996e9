"""The monthly revenue mart, kept current after every load by rewriting only the months that changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import file_month
from farebox.plans.monthly_loads import PRUNE_COL
from farebox.plans.standing_trips import StandingTrips
from farebox.plans.trip_models import MART_DDL, TripModels, monthly_zone_revenue
from farebox.session import new_work_dir
from farebox.sinks.merge import batch_prune_values
from farebox.plans.month_versions import MonthVersions
from farebox.sinks.tables import settled

GROUP = ["revenue_zone", "revenue_month", "service_type"]


class RevenueMart:
    """A stored mart with the load that last changed each row."""

    def __init__(self, spark: SparkSession, zones: DataFrame, folder: str):
        self.zones = zones
        self.trips = StandingTrips(spark, f"{folder}/trips")
        self.stored = MonthVersions(spark, f"{folder}/mart", f"{MART_DDL}, changed_by_load date")

    def load(self, files: dict[str, DataFrame], month: dt.date) -> list:
        """Take in one month's file of each service; returns the pickup months whose revenue changed."""
        number = month.year * 12 + month.month
        months = sorted({m for service, rows in files.items() for m in self.trips.add(rows, service, number)}, key=str)
        now = monthly_zone_revenue(self.trips.fact(self.zones, months))
        compared = settled(self._compare(now, self.stored.current(months), month), "compared-revenue")
        changed = sorted(batch_prune_values(compared.where("changed"), PRUNE_COL), key=str)
        if changed:
            kept = compared.where("present").drop("changed", "present")
            self.stored.replace(kept.join(compared.where("changed").select(PRUNE_COL).distinct(), PRUNE_COL, "left_semi"), changed, number)
        return changed

    @staticmethod
    def _compare(now: DataFrame, before: DataFrame, month: dt.date) -> DataFrame:
        """Rows now and before side by side: which are ``present``, and which have ``changed``, appeared or vanished."""
        values = [c for c in now.columns if c not in GROUP]
        new = now.select(F.struct(*now.columns).alias("new"))
        old = before.select(F.struct(*now.columns, "changed_by_load").alias("old"))
        joined = new.join(old, reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in GROUP]), "full")
        same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in values])
        changed = F.col("new").isNull() | F.col("old").isNull() | ~same
        when = F.coalesce("new.revenue_month", "old.revenue_month").cast("date")
        return joined.select(
            "new.*", F.when(changed, F.lit(month)).otherwise(F.col("old.changed_by_load")).alias("changed_by_load"),
            when.alias(PRUNE_COL), changed.alias("changed"), F.col("new").isNotNull().alias("present"))

    def current(self) -> DataFrame:
        """The mart as it stands."""
        return self.stored.current().drop(PRUNE_COL)


def run_zone_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart after loading the monthly files of both services one month after another."""
    models = TripModels(spark, data_dir)
    raw = {service: models.raw(f"{service}_trips").withColumn("_month", file_month("filename")) for service in ("yellow", "green")}
    mart = RevenueMart(spark, models.zones(), new_work_dir(spark, "revenue-mart"))
    months = raw["yellow"].select("_month").union(raw["green"].select("_month")).distinct()
    for month in sorted(row["_month"] for row in months.collect()):
        files = {service: rows.where(F.col("_month") == F.lit(month)).drop("_month") for service, rows in raw.items()}
        mart.load(files, month)
    return mart.current()
