"""JSON, in-memory and seed sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from farebox.sinks.fs import matching_paths


def read_json_records(spark: SparkSession, path: str | Sequence[str], records_key: str | None = None,
                      schema: StructType | str | None = None) -> DataFrame:
    """Rows from JSON files holding an array of objects, or the array under ``records_key``.

    Files are read whole (``multiLine``); with ``records_key`` each file's
    array is unnested with ``inline`` so every object becomes a row.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("multiLine", "true")
    if schema is not None and records_key is None:
        reader = reader.schema(schema)
    df = reader.json(paths)
    if records_key is None:
        return df
    field = df.schema[records_key].dataType
    if not isinstance(field, ArrayType):
        raise ValueError(f"{records_key} is not a list in {paths}")
    return df.select(F.inline(F.col(records_key)))


def read_records(spark: SparkSession, records: Sequence[Mapping], schema: StructType | str | None = None) -> DataFrame:
    """Small in-memory nested records as a ``DataFrame`` (for tests and hand-fed loads)."""
    return spark.createDataFrame([dict(r) for r in records], schema)


def external_parquet_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """One table over many Parquet files left in place (a folder or glob), registered in the catalog."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def _in_type(column: str, field: StructField):
    """A stored column in its declared type; a number with a fraction does not pass as a whole one."""
    value = F.col(f"`{column}`")
    if field.dataType.typeName() != "long":
        return value.cast(field.dataType).alias(field.name)
    whole = value.cast("bigint")
    fraction = F.raise_error(F.concat(F.lit(f"{field.name} is no whole number: "), value.cast("string"))).cast("bigint")
    return F.when(value.isNull() | (whole == value), whole).otherwise(fraction).alias(field.name)


def external_parquet_files(spark: SparkSession, name: str, pattern: str, schema: StructType) -> DataFrame:
    """One view over the Parquet files that match ``pattern``, in declared types, with each row's ``filename``.

    The files stay as they are.  Files that store a column in different types are read
    apart, each group in one scan.  Declaring the view again takes in files added since.
    """
    groups: dict[tuple, list[str]] = {}
    for path in matching_paths(spark, pattern):
        stored = spark.read.parquet(path).schema
        groups.setdefault(tuple((f.name, f.dataType.simpleString()) for f in stored.fields), []).append(path)
    if not groups:
        raise FileNotFoundError(f"no file matches {pattern}")
    parts = [
        spark.read.parquet(*paths).select(*[_in_type(f.name, f) for f in schema.fields], F.col("_metadata.file_name").alias("filename"))
        for paths in groups.values()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    rows.createOrReplaceTempView(name)
    return rows


def load_seed(spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None,
              table: str | None = None) -> DataFrame:
    """Load a small lookup CSV with a header; ``column_types`` overrides chosen columns' types.

    Text is kept exactly (``NA`` and ``N/A`` stay text).  With ``table`` the
    seed is published as a table and the table is returned.
    """
    df = (
        spark.read.option("header", "true").option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    overrides = {k.lower(): v for k, v in (column_types or {}).items()}
    typed = df.select(*[F.col(f"`{c}`").cast(overrides.get(c.lower(), "string")).alias(c) for c in df.columns])
    if table is None:
        return typed
    from farebox.sinks.tables import create_table_as

    return create_table_as(typed, table)
