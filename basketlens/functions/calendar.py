"""Calendar expressions.

Timestamp helpers work from the microsecond epoch value, so days and hours are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def months_apart(start: str | Column, end: str | Column) -> Column:
    """12 x year difference + month difference, so 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("bigint")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_weekday(ts: str | Column) -> Column:
    """ISO weekday of the UTC day, 1 Monday to 7 Sunday."""
    return (F.weekday(utc_day(ts)) + F.lit(1)).cast("int")
