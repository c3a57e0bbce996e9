"""Data-quality checks.

Each check returns its violating rows; no rows means it passes.  Nulls are the
job of :func:`check_not_null` only: the other checks ignore them.
:func:`quality_report` runs many checks and counts failures per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import epoch_micros, ntz_literal



def check_unique(df: DataFrame, column: str, count_alias: str = "occurrences") -> DataFrame:
    """Values of ``column`` occurring more than once, with their number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_alias))
        .where(F.col(count_alias) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``field`` value of ``parent``.

    Only the parent's key column is read; it is broadcast when its size is
    checked to be small, otherwise the anti-join shuffles on the key.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-null ``column`` is outside ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_positive_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero (zero and null pass)."""
    return df.where(F.col(column) < 0)


def check_freshness(df: DataFrame, column: str, max_age_hours: float, now: dt.datetime) -> DataFrame:
    """One row: newest value, its age in hours at ``now`` and ``pass``/``error``."""
    now_c = ntz_literal(now)
    newest = df.agg(F.max(column).alias("max_value"))
    age = (epoch_micros(now_c) - epoch_micros("max_value")).cast("double") / F.lit(3_600_000_000.0)
    return newest.select(
        F.col("max_value"),
        age.alias("age_hours"),
        F.when(age <= F.lit(float(max_age_hours)), F.lit("pass")).otherwise(F.lit("error")).alias("status"),
    )


@dataclass
class DataTest:
    """A declared data test: the model and column it checks, and how to find failures.

    ``failures`` returns a ``DataFrame`` of violations; each violating row (or
    value, for uniqueness) counts once.
    """

    model: str
    test: str
    column_name: str
    severity: str
    failures: Callable[[], DataFrame]


class DataTestFailed(RuntimeError):
    """Raised when a test of severity ``error`` fails; carries the report rows."""

    def __init__(self, failed: list, report: list):
        super().__init__(f"{len(failed)} error-severity data test(s) failed: {failed}")
        self.failed = failed
        self.report = report


def quality_report(spark: SparkSession, tests: Sequence[DataTest]) -> DataFrame:
    """Run ``tests`` and return one row per test with its failure count and status.

    Each test's failures are counted by Spark; only the per-test counts (one
    number per test) are brought together into the small report.
    """
    parts = []
    for t in tests:
        counted = t.failures().agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            counted.select(
                F.lit(t.model).alias("model"), F.lit(t.test).alias("test"), F.lit(t.column_name).alias("column_name"),
                F.lit(t.severity).alias("severity"), F.col("failures").cast("bigint").alias("failures"),
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(t.severity)).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report_rows: list) -> None:
    """Raise :class:`DataTestFailed` when any test of severity ``error`` failed."""
    failed = [r for r in report_rows if r["severity"] == "error" and r["failures"] > 0]
    if failed:
        raise DataTestFailed([(r["model"], r["test"], r["column_name"], r["failures"]) for r in failed], report_rows)


@dataclass
class RowTest:
    """A data test decided row by row: ``violates`` is true on a failing row."""

    test: str
    column_name: str
    severity: str
    violates: Column


def fused_report(model: str, df: DataFrame, row_tests: Sequence[RowTest]) -> DataFrame:
    """Report rows for many row-level tests of one model computed in a single aggregate pass."""
    counts = df.agg(*[F.count_if(F.coalesce(t.violates, F.lit(False))).alias(f"t{i}") for i, t in enumerate(row_tests)])
    stack = ", ".join(
        f"'{t.test}', '{t.column_name}', '{t.severity}', t{i}" for i, t in enumerate(row_tests)
    )
    rows = counts.selectExpr(f"stack({len(row_tests)}, {stack}) AS (test, column_name, severity, failures)")
    return rows.select(
        F.lit(model).alias("model"), "test", "column_name", "severity", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def with_key_matches(df: DataFrame, columns: Sequence[str], parent: DataFrame, field: str) -> tuple[DataFrame, dict]:
    """Join each of ``columns`` to the parent's keys (broadcast when small enough).

    Returns the joined frame and, per column, the name of a flag column that is
    true when the non-null value has no parent.
    """
    keys = parent.select(F.col(field).alias("__k")).distinct()
    out, flags = df, {}
    for i, c in enumerate(columns):
        k = f"__k{i}"
        out = out.join(keys.withColumnRenamed("__k", k), F.col(c) == F.col(k), "left")
        flags[c] = f"__missing{i}"
        out = out.withColumn(flags[c], F.col(c).isNotNull() & F.col(k).isNull()).drop(k)
    return out, flags
