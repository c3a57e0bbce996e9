"""The same rows in a data lake as Parquet, CSV and JSON lines, each copy checked value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import union_all_tagged
from farebox.plans.api_rides import listing_record_maps, typed_rides
from farebox.session import new_work_dir
from farebox.sinks.tables import write_files
from farebox.sources.files import read_table

_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark's name and options of each format; quotes are doubled in CSV, so that a backslash is an ordinary character.
LAKE_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": ("csv", _TIMES | {
        "header": "true", "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }),
    "jsonl": ("json", _TIMES),
}


# Reading with this mark for null keeps a quoted empty field apart from an absent one; both are null by default.
_ABSENT = {"csv": {"nullValue": "\u0001absent\u0001"}}


def write_lake_copies(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` in each format under ``folder`` and return what the copies hold, with ``file_format``.

    Every distinct row must occur as often in each copy as in ``rows``; otherwise the job fails.
    """
    spark = rows.sparkSession
    copies: dict[str, DataFrame] = {}
    for name, (fmt, options) in LAKE_FORMATS.items():
        # Later copies are made from the first, so that the rows are computed once for writing.
        write_files(copies.get("parquet", rows), f"{folder}/{name}", fmt, options=options)
        copies[name] = spark.read.format(fmt).options(**options, **_ABSENT.get(name, {})).schema(rows.schema).load(f"{folder}/{name}")
    compared = union_all_tagged({"written": rows, **copies}, "file_format")
    counts = compared.groupBy(*rows.columns).agg(*[F.count_if(F.col("file_format") == name).alias(f"in_{name}") for name in ("written", *copies)])
    differs = reduce(lambda a, b: a | b, [F.col(f"in_{name}") != F.col("in_written") for name in copies])
    wrong = counts.where(differs).first()
    if wrong is not None:
        raise RuntimeError(f"a copy under {folder} differs from the rows written: {wrong}")
    return union_all_tagged(copies, "file_format").select("file_format", *rows.columns)


def run_rides_to_data_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed API rides as read back from their three copies."""
    rides = typed_rides(listing_record_maps(read_table(spark, data_dir, "ride_pages")))
    return write_lake_copies(rides, new_work_dir(spark, "ride-lake"))
