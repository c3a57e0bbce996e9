"""Calendar and duration expressions for zone-less trip timestamps.

Trip times carry no zone (``timestamp_ntz``).  Every expression here works on
wall-clock values and never shifts them by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``yyyy-MM-dd HH:mm:ss`` text.

    Built from text, so neither the Python process's nor the session's time
    zone can shift the wall-clock value.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First instant of the timestamp's month, as ``timestamp_ntz``.

    Truncation goes through the date so that no session time zone is applied.
    """
    return F.trunc(F.to_date(_col(c)), "MM").cast("timestamp_ntz")


def month_start_date(c: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, by calendar arithmetic.

    Built from the date and clock parts, so the session time zone (and its
    daylight-saving gaps) never enters; Spark's own timestamp differences
    convert through the session zone.
    """
    ts = _col(c).cast("timestamp_ntz")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def minute_diff(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when end precedes start).

    Both ends are reduced to their minute (00:00:59 to 00:01:01 counts 1) by
    whole-minute division of microseconds, so no time zone is involved.
    """
    minute = F.lit(60_000_000)
    return (F.floor(epoch_micros(end) / minute) - F.floor(epoch_micros(start) / minute)).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 1e6


def period_label(c: Column | str, sep: str = "-") -> Column:
    """``yyyy-MM`` (or ``yyyy_MM``) label of a date or timestamp."""
    return F.date_format(_col(c), f"yyyy{sep}MM")


def weekday_monday1(c: Column | str) -> Column:
    """Day of week numbered 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(_col(c)) + F.lit(1)).cast("int")


def assemble_timestamp(date: Column | str, time: Column | str) -> Column:
    """Timestamp from a date part and a ``HH:mm:ss`` time part."""
    from farebox.functions.casts import parse_timestamp

    text = F.concat_ws(" ", F.date_format(_col(date), "yyyy-MM-dd"), _col(time).cast("string"))
    return parse_timestamp(text)


def from_unix_seconds(c: Column | str) -> Column:
    """Timestamp from Unix seconds, as a zone-less UTC wall-clock value."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", (_col(c).cast("double") * 1e6).cast("bigint"), epoch)


def file_month(name: Column | str) -> Column:
    """First day of the ``yyyy-MM`` month named in a file name, as a date; null if none."""
    ym = F.regexp_extract(_col(name), r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def round_to(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)


def file_order(filename: Column | str) -> Column:
    """A text that sorts files by the month in their names, then by name; files without a month come last."""
    name = F.col(filename) if isinstance(filename, str) else filename
    month = F.coalesce(F.date_format(file_month(filename), "yyyyMM"), F.lit("~"))
    return F.concat(month, F.coalesce(name, F.lit("")))
