"""Row identity expressions: fingerprints and surrogate keys.

Values are formatted explicitly before hashing (timestamps as
``yyyy-MM-dd HH:mm:ss``, amounts with two decimals) so that a fingerprint does
not depend on how an engine happens to print a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(c), TIMESTAMP_TEXT)


def two_decimals_text(c: Column | str) -> Column:
    """Number printed with exactly two decimals, e.g. ``-3.00``; null stays null."""
    return F.when(_col(c).isNotNull(), F.format_string("%.2f", _col(c)))


def concat_null_safe(parts: Sequence[Column | str], sep: str = "") -> Column:
    """Concatenate values as text, reading null as empty text (plain ``concat`` returns null)."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    if sep:
        return F.concat_ws(sep, *texts)
    return F.concat(*texts)


def row_fingerprint_hex(parts: Sequence[Column | str], sep: str = "") -> Column:
    """Lowercase hex MD5 of the null-safe concatenation of ``parts``.

    With no separator, ``('1', '23')`` and ``('12', '3')`` collide; pass ``sep``
    when that matters.
    """
    return F.md5(concat_null_safe(parts, sep))


def row_fingerprint_bytes(parts: Sequence[Column | str], sep: str = "") -> Column:
    """The 16-byte MD5 digest of the null-safe concatenation of ``parts``."""
    return F.unhex(row_fingerprint_hex(parts, sep))


def surrogate_key(parts: Sequence[Column | str], sep: str = "-", null_marker: str | None = None) -> Column:
    """Hex MD5 key of ``parts`` joined by ``sep``.

    Timestamps are formatted as ``yyyy-MM-dd HH:mm:ss``.  A null part becomes
    ``null_marker`` when one is given; otherwise a null part makes the key null.
    """
    texts = []
    for p in parts:
        col = _col(p)
        texts.append(col if null_marker is None else F.coalesce(col, F.lit(null_marker)))
    return F.md5(F.concat(*[_joinable(t, sep, i) for i, t in enumerate(texts)]))


def _joinable(col: Column, sep: str, index: int) -> Column:
    text = col.cast("string")
    return text if index == 0 else F.concat(F.lit(sep), text)


