"""Merges into plain Parquet tables: insert-only, upsert and key-checked inserts.

These assume one writer per table at a time, like any load without a lock.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import latest_by_key
from farebox.sinks.tables import settled, swap_in, swap_in_partitions


def _rows_appended(df: DataFrame, table: str) -> int:
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(obs.get["rows"])


def in_partitions(df: DataFrame, prune_col: str, values: list) -> DataFrame:
    """Rows whose partition column holds one of ``values``, which may include null."""
    known = [v for v in values if v is not None]
    cond = F.col(prune_col).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(prune_col).isNull()
    return df.where(cond)


def known_keys(batch: DataFrame, table: str, key: str, prune_col: str | None, prune_values: list | None) -> DataFrame:
    """Distinct keys of ``batch`` that ``table`` already holds, looked up in the partitions in ``prune_values`` when given."""
    return keys_sent_again(batch, batch.sparkSession.table(table), key, prune_col, prune_values)


def keys_sent_again(batch: DataFrame, stored: DataFrame, key: str, prune_col: str | None, prune_values: list | None) -> DataFrame:
    """Distinct keys of ``batch`` that the rows ``stored`` already hold.

    Stored keys are only compared, not copied: what is kept grows with the rows sent again, not with the table.
    """
    if prune_col is not None and prune_values is not None:
        stored = in_partitions(stored, prune_col, prune_values)
    # Distinct keys: a key repeated many times in the target cannot skew the lookup side.
    return stored.select(key).join(batch.select(key), key, "left_semi").distinct()


def batch_prune_values(batch: DataFrame, prune_col: str) -> list:
    """Distinct values of a batch's partition column (a handful of months or days)."""
    return [r[0] for r in batch.select(prune_col).distinct().collect()]


def merge_insert_only(
    batch: DataFrame,
    table: str,
    key: str,
    prune_col: str | None = None,
) -> int:
    """Append the batch rows whose ``key`` is not yet in ``table``; never update.

    Rows of the batch that share a new key are all inserted (the batch is not
    deduplicated), so loading a file twice inserts nothing the second time.
    When ``table`` is partitioned by ``prune_col`` and a key implies its
    partition (a fingerprint that contains the pickup time implies the pickup
    month), only the batch's partitions of the target are read for the lookup.
    Returns the number of rows inserted.
    """
    values = batch_prune_values(batch, prune_col) if prune_col else None
    keys = settled(known_keys(batch, table, key, prune_col, values), "known-keys")
    fresh = batch.join(keys, key, "left_anti")
    return _rows_appended(fresh, table)


def first_file_rows(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows whose ``key`` does not occur in an earlier file (smaller ``order_col``) of the batch.

    Keeps, per key, all rows of the earliest file that holds it: the same rows
    as loading the files one by one with :func:`merge_insert_only`.  Only keys
    that several files hold are looked up, so the rows themselves need no
    shuffle while these are few; with one file there is nothing to compare.
    """
    ordered = batch.where(F.col(key).isNotNull() & F.col(order_col).isNotNull())
    if len(batch.select(order_col).distinct().take(2)) < 2:
        return ordered
    files = batch.groupBy(key).agg(F.min(order_col).alias("__first_file"), F.max(order_col).alias("__last_file"))
    shared = settled(files.where(F.col("__first_file") < F.col("__last_file")).drop("__last_file"), "shared-keys")
    first = F.coalesce(F.col("__first_file"), F.col(order_col))
    return ordered.join(shared, key, "left").where(F.col(order_col) == first).drop("__first_file")


def merge_files_insert_only(
    batch: DataFrame,
    table: str,
    key: str,
    order_col: str,
    prune_col: str | None = None,
) -> int:
    """Load several files in one job with the insert-only rule, earliest file winning a shared key."""
    values = batch_prune_values(batch, prune_col) if prune_col else None
    keys = settled(known_keys(batch, table, key, prune_col, values), "known-keys")
    fresh = first_file_rows(batch, key, order_col).join(keys, key, "left_anti")
    return _rows_appended(fresh, table)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A number from 0 to ``buckets`` - 1 that depends only on the key, to partition an upserted table by."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_upsert(
    batch: DataFrame, table: str, keys: Sequence[str], version_col: str, prune_col: str | None = None
) -> DataFrame:
    """Replace rows whose key is in the batch and insert rows with new keys.

    The batch is reduced to its latest version per key (``version_col``), and a version older
    than the stored one is left out.  The
    new table contents are written to a fresh folder and swapped in, so readers
    never see a half-merged table.  Merging the same batch again changes nothing.
    When ``table`` is partitioned by ``prune_col``, a :func:`key_bucket` of its keys, only
    the partitions of the batch's keys are read and rewritten, one after another.
    """
    spark = batch.sparkSession
    keys = list(keys)
    current = spark.table(table)
    if prune_col is not None:
        current = in_partitions(current, prune_col, batch_prune_values(batch, prune_col))
    arrived = latest_by_key(batch.select(*current.columns), keys, version_col)
    stored = current.select(*keys, F.col(version_col).alias("__stored"))
    not_older = F.col("__stored").isNull() | (F.col(version_col) >= F.col("__stored"))
    latest = arrived.join(stored, keys, "left").where(not_older).select(*current.columns)
    kept = current.join(latest.select(*keys), keys, "left_anti")
    merged = kept.unionByName(latest)
    return swap_in(merged, table) if prune_col is None else swap_in_partitions(merged, table)


class KeyViolation(ValueError):
    """A batch would break a table's primary key; nothing was written."""

    def __init__(self, null_keys: int, duplicate_keys: int, existing_keys: int, offending_keys: int):
        self.null_keys = null_keys
        self.duplicate_keys = duplicate_keys
        self.existing_keys = existing_keys
        self.offending_keys = offending_keys
        super().__init__(
            f"batch rejected for {offending_keys} keys: {null_keys} null key rows, {duplicate_keys} keys repeated in the batch, "
            f"{existing_keys} keys already stored"
        )


def key_violations(batch: DataFrame, table: str, key: str) -> dict:
    """Count null keys, keys repeated within the batch, batch keys already in ``table``, and each offending key once.

    One aggregate over the batch's keys plus a semi-join against the stored keys.
    """
    spark = batch.sparkSession
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    stored = spark.table(table).select(F.col(key).alias("__k")).distinct()
    flagged = per_key.join(stored, per_key[key] == stored["__k"], "left").select(
        F.col(key), "n", F.col("__k").isNotNull().alias("stored")
    )
    row = flagged.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.count_if(F.col(key).isNotNull() & F.col("stored")).alias("existing_keys"),
        F.count_if(F.col(key).isNull() | (F.col("n") > 1) | F.col("stored")).alias("offending_keys"),
    ).first()
    return {k: int(row[k]) for k in ("null_keys", "duplicate_keys", "existing_keys", "offending_keys")}


def insert_with_primary_key(batch: DataFrame, table: str, key: str) -> int:
    """Append ``batch`` to a table whose ``key`` must stay unique and non-null.

    The whole batch is checked first (nulls, repeats, keys already stored);
    on any violation :class:`KeyViolation` is raised and nothing is written.
    """
    v = key_violations(batch, table, key)
    if v["offending_keys"]:
        raise KeyViolation(**v)
    return _rows_appended(batch, table)


def write_disposition(df: DataFrame, table: str, mode: str) -> int:
    """Load ``df`` into ``table`` under ``append`` (keep history) or ``replace`` (swap contents)."""
    if mode == "append":
        return _rows_appended(df, table)
    if mode == "replace":
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        cols = df.sparkSession.table(table).columns
        swap_in(df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")), table)
        return int(obs.get["rows"])
    raise ValueError(f"unknown write disposition {mode!r}")


def rows_equal_key(columns: Sequence[str]) -> Column:
    """A content key for whole-record identity: MD5 of the record as JSON."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns])))
