"""Table writes: creation, materialization, appends, reloads, layouts and verified writes.

Plain Parquet tables are used throughout.  Writes never overwrite a table that
the same plan reads; replacements go to a new location that is then swapped in.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.time import day_of
from farebox.operators.interleave import interleaved_key
from farebox.session import new_work_dir
from farebox.sinks.fs import list_dir


def _database_location(spark: SparkSession, table: str) -> str:
    db = table.split(".")[0] if "." in table else spark.catalog.currentDatabase()
    info = spark.sql(f"DESCRIBE DATABASE {db}").collect()
    for r in info:
        if r[0] == "Location":
            return r[1].rstrip("/")
    raise RuntimeError(f"database {db} has no location")


def table_location(spark: SparkSession, table: str, version: str | None = None) -> str:
    """A fresh storage folder for ``table`` inside its database folder."""
    leaf = table.split(".")[-1]
    return f"{_database_location(spark, table)}/{leaf}/{version or uuid.uuid4().hex[:12]}"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
    comments: Mapping[str, str] | None = None,
    location: str | None = None,
) -> None:
    """Create an empty Parquet table if it does not exist, with optional column descriptions."""
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    cols = []
    for f in declared.fields:
        comment = (comments or {}).get(f.name)
        text = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        cols.append(text)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = location or table_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet{parts} LOCATION '{loc}'")


def _register(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Point ``name`` at data already written to ``path``, with all its partitions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a query as a new table (replacing its registration) and return the table.

    The rows are written first, so a failed write leaves an existing table as it was.
    """
    path = table_location(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return _register(df.sparkSession, name, path, df.schema, partition_by)


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so later steps read them unchanged.

    A join with a settled side can also split a hot key, which Spark does not do when that
    side is aggregated in the same plan.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publish a model as a temporary view (``kind='view'``) or a table (``kind='table'``)."""
    if kind == "view":
        df.createOrReplaceTempView(name.replace(".", "_"))
        return df
    if kind == "table":
        return create_table_as(df, name)
    raise ValueError(f"unknown materialization {kind!r}")


def insert_select(df: DataFrame, name: str) -> int:
    """Append rows into an existing table by column position; returns rows written."""
    obs = Observation(f"insert_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return int(obs.get["rows"])


def truncate_reload(df: DataFrame, name: str) -> None:
    """Empty a staging table and refill it, keeping its definition.

    ``df`` must not read ``name`` itself; Spark rejects overwriting a table
    that the plan reads.
    """
    df.write.insertInto(name, overwrite=True)


def swap_in(df: DataFrame, name: str) -> DataFrame:
    """Replace a table's contents with rows that may come from the table itself.

    The data is written to a new folder first; only then is the table pointed at it, so a
    reader never sees a mix.  A partitioned table is registered anew, because its old
    partitions keep their folders otherwise.
    """
    spark = df.sparkSession
    path = table_location(spark, name)
    parts = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    if parts:
        schema = spark.table(name).schema
        df.write.partitionBy(*parts).parquet(path)
        return _register(spark, name, path, schema, parts)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def swap_in_partitions(df: DataFrame, name: str, emptied: Sequence[object] = ()) -> DataFrame:
    """Replace the partitions that the rows of ``df`` fall in and leave the others untouched.

    ``df`` may read the table, and must hold all rows of those partitions.  The table is
    partitioned by one column.  New files are complete before a partition is pointed at them;
    partitions switch one after another.  Partitions of the values in ``emptied`` that get no
    rows are taken out of the table.
    """
    spark = df.sparkSession
    path = table_location(spark, name)
    column = next(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    spec = lambda partition: "{}='{}'".format(*partition.split("=", 1)) if not partition.endswith("=__HIVE_DEFAULT_PARTITION__") else f"{column}=null"
    written = {folder.rsplit("/", 1)[-1]: folder for folder in list_dir(spark, path) if folder.rsplit("/", 1)[-1].startswith(f"{column}=")}
    for partition, folder in written.items():
        if partition in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({spec(partition)}) SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec(partition)}) LOCATION '{folder}'")
    for value in emptied:
        partition = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if partition in known and partition not in written:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec(partition)})")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def write_files(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", options: Mapping[str, str] | None = None
) -> None:
    """Write a dataset as Parquet, CSV (with header) or JSON lines."""
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    ts_col: str,
    day_col: str,
    order_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` partitioned by the calendar day of ``ts_col`` (as ``day_col``).

    Rows are rebalanced by day before the write: adaptive execution splits a
    very large day across several writers and packs small days together,
    without the extra sampling pass over the input that range partitioning
    needs.  Each writer sorts its rows by (day, ``order_by``), so every file
    holds sorted row groups whose Parquet statistics let filters on
    ``order_by`` skip data.  ``num_partitions`` fixes the writer count instead.
    """
    with_day = df.withColumn(day_col, day_of(ts_col))
    keys = [day_col, *order_by]
    if num_partitions:
        laid = with_day.repartition(num_partitions, day_col)
    else:
        laid = with_day.hint("rebalance", day_col)
    laid.sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy(day_col).parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    ts_col: str,
    day_col: str,
    cluster_by: Sequence[str],
    num_partitions: int | None = None,
) -> None:
    """Partition by the day of ``ts_col`` and order rows by ``cluster_by`` inside each day."""
    write_partitioned(df, path, ts_col, day_col, order_by=list(cluster_by), num_partitions=num_partitions)


# Rows of one stored block in an interleaved layout: at least 64 blocks, within these limits.
SMALLEST_BLOCK, LARGEST_BLOCK = 5_000, 1_000_000


def write_interleaved(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``df`` so that rows alike in any of ``columns`` share blocks, and filters on each of them skip most others.

    A hash of the whole row ends the range key, so that one very common combination of values
    is spread over several writers.
    """
    key, row = "_interleaved", "_row_hash"
    keyed = df.withColumns({key: interleaved_key(df, columns), row: F.xxhash64(*df.columns)})
    order = [key, *columns, row]
    block = min(max(df.count() // 64, SMALLEST_BLOCK), LARGEST_BLOCK)
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop(key, row).write.option(
        "parquet.block.row.count.limit", str(block)).parquet(path)


def write_verified(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> dict:
    """Write ``df`` and confirm the data landed by reading it back.

    Rows are counted while they are written (``observe``) and again from the
    written files; a mismatch raises.  Returns both counts.
    """
    spark = df.sparkSession
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    written = int(obs.get["rows"])
    read_back = spark.read.format(fmt).load(path).count()
    if written != read_back:
        raise RuntimeError(f"write to {path} wrote {written} rows but {read_back} were read back")
    return {"rows_written": written, "rows_read_back": read_back}
