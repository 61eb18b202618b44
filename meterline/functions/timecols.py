"""Time expressions on TIMESTAMP_NTZ columns, with no time zone shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as shown on reports.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes with fractions kept (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def weekday_monday0(ts: str | Column) -> Column:
    """Weekday number, Monday 0 .. Sunday 6."""
    return F.weekday(_c(ts)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """English weekday name, capitalised and unpadded."""
    return F.date_format(_c(ts), "EEEE")


def hour_of(ts: str | Column) -> Column:
    return F.hour(_c(ts)).cast("int")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
