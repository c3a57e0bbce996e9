"""Schema-generic relational operators: projections, filters, joins, dedupe, unions.

Each operator returns a lazy ``DataFrame`` so that a model built from several of
them is one Catalyst plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import day_of, ntz_literal


def project(df: DataFrame, columns: Sequence[Column | str] | Mapping[str, Column | str]) -> DataFrame:
    """Select and alias columns; a mapping gives ``{alias: expression}``."""
    if isinstance(columns, Mapping):
        cols = [(F.col(e) if isinstance(e, str) else e).alias(a) for a, e in columns.items()]
        return df.select(*cols)
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (``{old: new}``) to conform a foreign schema; unknown names are rejected."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns such as a service tag or a default fee."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


def keep_columns(df: DataFrame, columns: Mapping[str, str], default: str = "N/A") -> DataFrame:
    """Keep chosen columns (``{name: type}``); one missing from ``df`` is ``default`` if it is text, else null."""
    present = set(df.columns)
    absent = {name: F.lit(default if kind == "string" else None).cast(kind) for name, kind in columns.items()}
    return df.select(*[F.col(name) if name in present else absent[name].alias(name) for name in columns])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null."""
    return df.where(F.col(column).isNotNull())


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) and not isinstance(value, dt.datetime) else dt.date.fromisoformat(str(value)[:10])


def filter_date_between(df: DataFrame, ts_col: str, lo, hi, day_col: str | None = None) -> DataFrame:
    """Keep rows whose timestamp falls on a day from ``lo`` to ``hi``, both days whole.

    When the table is partitioned by that day (``day_col``), the same bounds are
    applied to the partition column so the scan opens only matching partitions.
    """
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    out = df
    if day_col is not None:
        out = out.where(F.col(day_col).between(F.lit(lo_d), F.lit(hi_d)))
    return out.where(day_of(ts_col).between(F.lit(lo_d), F.lit(hi_d)))


def filter_timestamp_range(df: DataFrame, ts_col: str, lo, hi, day_col: str | None = None) -> DataFrame:
    """Keep rows with ``lo <= ts <= hi``; a date bound means midnight of that day.

    With ``day_col`` the implied day range is also applied to the partition column.
    """
    lo_ts = dt.datetime.fromisoformat(str(lo)) if not isinstance(lo, dt.datetime) else lo
    hi_ts = dt.datetime.fromisoformat(str(hi)) if not isinstance(hi, dt.datetime) else hi
    out = df
    if day_col is not None:
        out = out.where(F.col(day_col).between(F.lit(lo_ts.date()), F.lit(hi_ts.date())))
    ts = F.col(ts_col)
    lo_c = ntz_literal(lo_ts)
    hi_c = ntz_literal(hi_ts)
    return out.where((ts >= lo_c) & (ts <= hi_c))


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    attributes: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a dimension once per role (e.g. pickup and dropoff zone).

    ``roles`` maps a role name to the fact column holding the key; the joined
    attributes are named ``{role}_{attribute}``.  With ``how='inner'`` unmatched
    and null keys drop out.  Spark broadcasts a dimension whose
    size in bytes allows it, so a hot key in the fact table meets no skewed shuffle.
    """
    dim_side = dim.select(key, *attributes)
    out = fact
    for role, fact_key in roles.items():
        renamed = dim_side.select(
            F.col(key).alias(f"__{role}_key"), *[F.col(a).alias(f"{role}_{a}") for a in attributes]
        )
        out = out.join(renamed, F.col(fact_key) == F.col(f"__{role}_key"), how).drop(f"__{role}_key")
    return out


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (only key columns of ``right`` are read)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return left.join(right.select(*keys), keys, "left_anti")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first in ascending order of ``order_by``.

    ``order_by`` defaults to all other columns in their order, nulls first and
    text by code point; any remaining columns break ties, so the winner is
    deterministic under any partitioning.  ``row_number() = 1`` lets Spark
    apply the group limit inside each task before the shuffle, so a hot key
    arrives at its reducer as one row per map task, never whole.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order + rest])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the largest ``version_col`` per key; ties go to the largest other values.

    Like :func:`dedupe_by_key`, the group limit runs inside each task before
    the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version_col]
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def sort_desc(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order by columns descending, nulls last."""
    return df.orderBy(*[F.desc_nulls_last(c) for c in columns])


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` order when one is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def test_run_limit(df: DataFrame, is_test_run: bool, key: str, n: int = 100) -> DataFrame:
    """Cap a model to its ``n`` smallest keys during development; no-op otherwise.

    The cap is a top-``n`` (``TakeOrderedAndProject``), so each partition keeps
    at most ``n`` rows before anything moves.
    """
    if not is_test_run:
        return df
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def union_all_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames by column name, keeping duplicates and tagging each row's origin."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out
