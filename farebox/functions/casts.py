"""Casting expressions: strict, safe and text-code parsing.

All return ``Column`` objects and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Money and distance type of every model: two decimals, wide enough for sums of
# single trips.  Sums widen to decimal(28,2) by Spark's own rules.
MONEY = DecimalType(18, 2)

# Text that is an optional minus sign and digits, with surrounding white space.
_INT_TEXT = r"^\s*(-?[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: Column | str, data_type: DataType | str) -> Column:
    """Cast that fails the job on bad input (ANSI cast)."""
    return _col(c).cast(data_type)


def safe_cast(c: Column | str, data_type: DataType | str) -> Column:
    """Cast that yields null on bad input instead of failing."""
    return _col(c).try_cast(data_type)


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def int_code(c: Column | str) -> Column:
    """Parse a text code as bigint.

    The value is the number when the text, after trimming white space, is an
    optional minus sign followed by digits and fits a bigint; otherwise null.
    So ``' 161'`` gives 161 while ``'161.0'``, ``'2.0'`` and ``'N/A'`` give null.
    """
    digits = F.regexp_extract(_col(c), _INT_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_int_code_or_null(c: Column | str) -> Column:
    """True when a code is null or parses with :func:`int_code`."""
    col = _col(c)
    return col.isNull() | int_code(col).isNotNull()


# ``yyyy-MM-dd HH:mm:ss`` with optional fraction of a second, parts captured.
_TS_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"


def parse_timestamp(c: Column | str) -> Column:
    """Parse text such as ``2024-01-01 10:11:12`` into a ``timestamp_ntz``; bad text is null.

    The value is assembled from its parts, so no time zone is involved: a wall
    clock that does not exist in the session's zone (a daylight-saving gap)
    is kept as written, and an impossible date such as 30 February is null.
    """
    col = _col(c)
    part = [F.regexp_extract(col, _TS_TEXT, i) for i in range(1, 7)]
    made = F.try_make_timestamp_ntz(
        *[p.cast("int") for p in part[:5]], part[5].cast("decimal(8,6)")
    )
    return F.when(col.rlike(_TS_TEXT), made)


def coalesce_default(c: Column | str, value) -> Column:
    """Replace null with a default such as ``0`` or ``''``."""
    return F.coalesce(_col(c), F.lit(value))


def to_money(c: Column | str) -> Column:
    """Cast an amount to the model's decimal type, keeping nulls."""
    return _col(c).cast(MONEY)
