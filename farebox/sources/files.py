"""File sources: Parquet, CSV (inferred, strict, lenient external) and format by extension."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farebox.functions.casts import strict_cast

# Text layout of timestamps in trip CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# File name extensions read by :func:`read_by_extension`, longest first.
EXTENSION_FORMATS = (("csv.gz", "csv.gz"), ("csv", "csv"), ("parquet", "parquet"))


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as ``<data_dir>/<name>.parquet`` with its stored types."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read Parquet with the types stored in the files; a glob or list reads many files as one table."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read headered CSV (plain or gzip, by extension) with column types inferred from the data.

    Inference needs an extra pass over the input; production loads should use
    :func:`read_csv_strict` with a declared schema instead.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("preferDate", "false")
        .csv(paths)
    )


def _csv_reader(spark: SparkSession, schema: StructType | str, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", mode)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
    )


def read_csv_strict(spark: SparkSession, path: str | Sequence[str], schema: StructType | str) -> DataFrame:
    """Load headered CSV by column position into declared types.

    Any line that does not parse, or has a wrong number of values, fails the
    read (``FAILFAST``).  An empty field reads as null; other text is kept exactly.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return _csv_reader(spark, schema, "FAILFAST").csv(paths)


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Quoted empty fields of a CSV file read as null, like unquoted ones."""
    return df.select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_csv_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Headered CSV files with every column as text, white space kept."""
    kept = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return spark.read.options(header="true", **kept).csv(list(paths))


def with_source_file(df: DataFrame, alias: str = "filename") -> DataFrame:
    """Add the name of the file each row was read from (file scans only)."""
    return df.withColumn(alias, F.col("_metadata.file_name"))


def _count_fields(line):
    """Number of comma-separated values in a raw CSV line, quoted commas excluded."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def external_csv_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | str,
) -> str:
    """Declare a table over CSV files left in place, plus a typed view ``<name>_typed``.

    The table reads every declared column as text in ``PERMISSIVE`` mode and
    keeps each malformed line's raw text.  The typed view ignores surplus
    trailing values, rejects short lines (they are never padded with nulls) and
    casts the text strictly into the declared types; an empty field is null.
    Returns the name of the typed view.  ``<name>_short_lines`` lists rejected lines.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    text_cols = ", ".join(f"`{f.name}` string" for f in declared.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({text_cols}, _corrupt_record string) USING csv "
        f"OPTIONS (header 'true', mode 'PERMISSIVE', columnNameOfCorruptRecord '_corrupt_record', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') LOCATION '{location}'"
    )
    raw = spark.table(name).withColumn("filename", F.col("_metadata.file_name"))
    n = len(declared.fields)
    # A short line is malformed, has fewer values than declared and so a padded
    # (null) last column.  Every declared column is referenced so that the CSV
    # reader parses whole lines even when a query needs few columns (with
    # column pruning it would otherwise skip the width check).
    last = F.col(f"`{declared.fields[-1].name}`")
    every_column = F.length(F.concat_ws(",", *[F.col(f"`{f.name}`") for f in declared.fields])) >= F.lit(0)
    short = (
        F.col("_corrupt_record").isNotNull() & last.isNull() & every_column
        & (_count_fields(F.col("_corrupt_record")) < n)
    )
    raw.where(short).createOrReplaceTempView(f"{name.replace('.', '_')}_short_lines")
    typed = raw.where(~short).select(
        *[_typed_text(f) for f in declared.fields],
        "filename",
    )
    view = f"{name.replace('.', '_')}_typed"
    typed.createOrReplaceTempView(view)
    return view


def rejected_line_counts(spark: SparkSession, name: str) -> DataFrame:
    """Short lines per file that the external CSV table ``name`` rejects."""
    short = spark.table(f"{name.replace('.', '_')}_short_lines")
    return short.groupBy("filename").agg(F.count(F.lit(1)).alias("rejected_lines"))


def _typed_text(field: StructField):
    text = F.col(f"`{field.name}`")
    if field.dataType.simpleString() == "string":
        return text.alias(field.name)
    if field.dataType.simpleString() in ("timestamp_ntz", "timestamp"):
        parsed = F.to_timestamp_ntz(text, F.lit(CSV_TIMESTAMP_FORMAT)).cast(field.dataType)
        return F.when(text != "", parsed).alias(field.name)
    return F.when(text != "", strict_cast(text, field.dataType)).alias(field.name)


def format_of(path: str) -> str:
    """The readable format of a file from its extension; any other extension is rejected."""
    base = os.path.basename(path.rstrip("/")).lower()
    for ext, fmt in EXTENSION_FORMATS:
        if base.endswith("." + ext):
            return fmt
    raise ValueError(f"unsupported file type: {path} (expected .csv, .csv.gz or .parquet)")


def read_by_extension(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV, gzip CSV or Parquet chosen by the file name, in the declared types.

    Raises ``ValueError`` naming the file for any other extension.
    """
    fmt = format_of(path)
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return read_csv_strict(spark, path, declared)


def read_monthly_files(
    spark: SparkSession,
    root: str,
    service: str,
    months: Sequence[str],
    schema: StructType | str,
    pattern: str = "{service}_tripdata_{month}.csv",
) -> tuple[DataFrame | None, list[str]]:
    """Read the monthly files of ``service`` for ``months`` (``yyyy-MM``) that exist.

    Missing months are skipped.  Returns the rows (with ``filename``) and the
    list of files read, in month order.
    """
    from farebox.sinks.fs import path_exists

    found = []
    for month in sorted(months):
        p = f"{root.rstrip('/')}/{pattern.format(service=service, month=month)}"
        if path_exists(spark, p):
            found.append(p)
    if not found:
        return None, []
    reader = _csv_reader(spark, schema, "FAILFAST")
    df = reader.csv(found)
    return with_source_file(df), found
