"""Table inspection: partition sizes, dataset listing and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from farebox.functions.casts import parse_timestamp, trim_ws


def partition_stats(df: DataFrame, table_name: str, partition_col: str, id_format: str = "yyyyMMdd") -> DataFrame:
    """Rows per partition: ``table_name, partition_id, total_rows``, largest first.

    Only the partition column is read, so the scan touches no data columns.
    """
    counts = df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("total_rows"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.date_format(partition_col, id_format).alias("partition_id"),
        "total_rows",
    ).orderBy(F.desc("total_rows"), F.asc("partition_id"))


DESCRIBE_SCHEMA = "table_name string, column_name string, ordinal int, data_type string"


def describe_dataset(spark: SparkSession, database: str) -> DataFrame:
    """Every table of ``database`` with its columns in order and their Spark SQL types.

    Only catalog metadata is read; it is one row per column, not per data row.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        schema: StructType = spark.table(f"{database}.{t.name}").schema
        for i, f in enumerate(schema.fields, start=1):
            rows.append((t.name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    """One row with a column's type, row count, null count and exact distinct count."""
    # Grouping treats 0.0 and -0.0 as one value.
    values = df.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    ).select(
        F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
        "row_count", "null_count", "distinct_count",
    )


def profile_table(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per column: type, row count, null count and distinct count of non-null values.

    Floating zeros of either sign count as one value.  For exact distinct counts each
    column is read on its own and its equal values are counted before the shuffle, so a
    frequent value costs no more than a rare one.  ``exact=False`` profiles all columns in
    one pass with HyperLogLog sketches (relative error ``rsd``).
    """
    if exact:
        return reduce(DataFrame.unionByName, [_profile_column(df, f) for f in df.schema.fields])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        aggs += [F.count(c).alias(f"n{i}"), F.approx_count_distinct(c, rsd).alias(f"d{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', n{i}, d{i}" for i, f in enumerate(df.schema.fields)
    )
    long = wide.selectExpr("__rows", f"stack({len(df.schema.fields)}, {stack}) AS (column_name, data_type, non_null, distinct_count)")
    return long.select(
        "column_name", "data_type",
        F.col("__rows").cast("bigint").alias("row_count"),
        (F.col("__rows") - F.col("non_null")).cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
    )


def count_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-null values per column as rows ``column_name, value_count``, for each group of ``by``."""
    columns = [c for c in df.columns if c not in by]
    counted = df.groupBy(*by).agg(*[F.count(f"`{c}`").alias(c) for c in columns])
    return counted.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value_count")) for c in columns
    ])))


def text_types(df: DataFrame) -> DataFrame:
    """The narrowest type that every value of each text column fits: ``column_name, data_type``.

    White space around a value is ignored and a blank value counts as none.  All values
    decide: one that does not fit changes the type.  A column without values is ``string``.
    """
    trimmed = df.select(*[trim_ws(f"`{c}`").alias(c) for c in df.columns])

    def column_type(name: str):
        value = F.col(f"`{name}`")
        given = F.count_if(value != "")
        whole = F.count_if(value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull())
        number = F.count_if(value.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"))
        time = F.count_if(parse_timestamp(value).isNotNull())
        return (
            F.when(given == 0, "string").when(whole == given, "bigint").when(number == given, "double")
            .when(time == given, "timestamp").otherwise("string")
        )

    types = trimmed.agg(*[column_type(c).alias(c) for c in df.columns])
    return types.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("data_type")) for c in df.columns
    ])))
