"""Aggregation operators.

All of them are ``groupBy().agg()`` plans with map-side partial aggregation, so
a hot group is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import minute_diff


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_where(df: DataFrame, predicate: Column, alias: str = "rows") -> DataFrame:
    """One row counting the rows where ``predicate`` is true."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(alias))


def count_distinct(df: DataFrame, column: Column | str, alias: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(column).alias(alias))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (null is one value)."""
    return df.select(*columns).distinct()


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values as a double, computed from an exact sum and count."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.sum(col) / F.count(col)).cast("double")


def group_aggregate(df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]) -> DataFrame:
    """Multi-key aggregate; ``measures`` maps output names to aggregate expressions."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def group_rounded_avg(df: DataFrame, key: str, column: str, digits: int = 2, alias: str = "avg") -> DataFrame:
    """Mean of ``column`` per ``key`` rounded half away from zero; nulls ignored."""
    return df.groupBy(key).agg(F.round(F.avg(F.col(column).cast("double")), digits).alias(alias))


def min_max(df: DataFrame, column: str, lo_alias: str = "min", hi_alias: str = "max") -> DataFrame:
    """Smallest and largest non-null value in one row."""
    return df.agg(F.min(column).alias(lo_alias), F.max(column).alias(hi_alias))


def avg_duration_minutes(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with both times and their mean duration in crossed minute boundaries."""
    d = minute_diff(start, end)
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    return df.agg(
        F.count_if(both).alias("rides"),
        F.avg(F.when(both, d).cast("double")).alias("avg_minutes"),
    )
