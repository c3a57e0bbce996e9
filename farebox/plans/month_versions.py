"""A table whose months are replaced whole, so that a load rewrites only the months it changes.

Every load writes its months into a folder of its own and then lists them.  Readers take each
month from the last load that listed it: they never see half a load, and a load repeated after
a failure replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.monthly_loads import PRUNE_COL
from farebox.sinks.merge import in_partitions
from farebox.streaming.trip_files import BATCH_COL, read_batches, write_batch


class MonthVersions:
    """Rows of ``schema``, kept by month (``pickup_month``) under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.rows_dir, self.months_dir = f"{folder}/rows", f"{folder}/months"
        self.schema = f"{schema}, {BATCH_COL} bigint, {PRUNE_COL} date"

    def replace(self, rows: DataFrame, months: list, load: int) -> None:
        """Make ``rows`` the content of ``months``; a listed month without rows becomes empty."""
        write_batch(rows, self.rows_dir, load, [PRUNE_COL])
        write_batch(self.spark.createDataFrame([(month,) for month in months], f"{PRUNE_COL} date"), self.months_dir, load)

    def current(self, months: list | None = None) -> DataFrame:
        """The latest rows, of ``months`` only if given, with their month."""
        listed = read_batches(self.spark, self.months_dir, f"{PRUNE_COL} date, {BATCH_COL} bigint")
        # One row a month.
        latest = listed.groupBy(F.col(PRUNE_COL).alias("_month")).agg(F.max(BATCH_COL).alias("_load"))
        rows = read_batches(self.spark, self.rows_dir, self.schema)
        if months is not None:
            rows = in_partitions(rows, PRUNE_COL, months)
        return rows.join(latest, (F.col(BATCH_COL) == F.col("_load")) & F.col(PRUNE_COL).eqNullSafe(F.col("_month"))).drop(
            BATCH_COL, "_month", "_load")
