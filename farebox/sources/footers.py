"""What Parquet files record about themselves, read without touching their rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A sortable text for bounds of any type: times with all their digits, all else as written.
BLOCK_SCHEMA = "path string, block int, row_count bigint, bounds map<string, struct<low: string, high: string, nulls: bigint>>"


def _sortable(value: object) -> str:
    return value.isoformat(timespec="microseconds") if isinstance(value, dt.datetime) else str(value)


def _blocks_of(path: str, columns: Sequence[str]) -> Iterator[dict]:
    storage, inner = fs.FileSystem.from_uri(path.replace("file:///", "/").replace("file:/", "/"))
    with storage.open_input_file(inner) as file:
        metadata = pq.read_metadata(file)
    for block in range(metadata.num_row_groups):
        group, bounds = metadata.row_group(block), []
        for at in range(group.num_columns):
            column = group.column(at)
            if column.path_in_schema in columns and column.is_stats_set:
                known = column.statistics
                low, high = (_sortable(known.min), _sortable(known.max)) if known.has_min_max else (None, None)
                bounds.append((column.path_in_schema, {"low": low, "high": high, "nulls": known.null_count}))
        yield {"path": path, "block": block, "row_count": group.num_rows, "bounds": bounds}


def stored_blocks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every block (row group) of the Parquet files under ``path``: its rows, and the text or time bounds of ``columns``.

    Executors open the files' footers; Spark lists the files.
    """
    columns = list(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = pa.struct([("low", pa.string()), ("high", pa.string()), ("nulls", pa.int64())])
        schema = pa.schema([("path", pa.string()), ("block", pa.int32()), ("row_count", pa.int64()), ("bounds", pa.map_(pa.string(), bound))])
        for batch in batches:
            for file in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(list(_blocks_of(file, columns)), schema=schema)

    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(path)
    return files.select("path").mapInArrow(run, BLOCK_SCHEMA)


def may_hold(column: str, low: str, high: str) -> Column:
    """Whether a block of :func:`stored_blocks` may hold values from ``low`` to ``high`` (sortable text, both included)."""
    bound = F.element_at("bounds", F.lit(column))
    only_nulls = F.coalesce(bound["nulls"] == F.col("row_count"), F.lit(False))
    outside = F.coalesce((bound["high"] < low) | (bound["low"] > high), F.lit(False))
    return ~only_nulls & ~outside
