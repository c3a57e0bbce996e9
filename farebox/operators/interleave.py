"""One sort order that keeps like values of several columns together (a Z-order curve)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column's values fall into 2**BITS ranges that hold about equally many rows.
BITS = 6


def order_number(df: DataFrame, column: str) -> Column:
    """A number that sorts like the column: text by its first six bytes, dates and times by when they are."""
    kind, value = df.schema[column].dataType.typeName(), F.col(column)
    if kind == "string":
        start = F.substring(F.rpad(F.hex(F.encode(value, "utf-8")), 12, "0"), 1, 12)
        return F.conv(start, 16, 10).cast("double")
    if kind == "date":
        return F.unix_date(value).cast("double")
    if kind.startswith("timestamp"):
        return F.unix_seconds(value.cast("timestamp")).cast("double")
    return value.cast("double")


def interleaved_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """A sort key made of the columns' range numbers, bit by bit in turn; nulls come first.

    The ranges come from one pass of approximate quantiles over all rows.  They only decide
    how rows are arranged, so their error costs no result.
    """
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    numbers = [order_number(df, column) for column in columns]
    bounds = df.agg(*[F.percentile_approx(number, steps).alias(f"b{i}") for i, number in enumerate(numbers)]).first()
    ranges = [
        F.coalesce(F.size(F.filter(F.lit(below), lambda bound, number=number: bound < number)), F.lit(0)) if below else F.lit(0)
        for number, below in zip(numbers, bounds)]
    bits = [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(ranges) + len(ranges) - 1 - at)
        for at, number in enumerate(ranges) for bit in range(BITS)]
    return reduce(Column.bitwiseOR, bits)
