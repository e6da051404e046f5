"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_clock(ts: Column, time_zone: Column) -> Column:
    """Wall-clock time of instant ``ts`` in IANA zone ``time_zone`` (summer time by
    the zone's rules), as ``timestamp_ntz``; independent of the session time zone."""
    return F.convert_timezone(F.current_timezone(), time_zone, ts.cast("timestamp_ntz"))


def weekday(date: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(date)


def weekday_name(date: Column) -> Column:
    """English day name, e.g. ``Monday``."""
    return F.date_format(date, "EEEE")


def minute_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def decimal_hour(ts: Column) -> Column:
    """``round(hour + minute / 60, 2)``: 12:20 is 12.33."""
    return F.round(F.hour(ts) + F.minute(ts) / 60.0, 2)


def normalized_difference(a: Column, b: Column) -> Column:
    """``(a - b) / a``; NULL when ``a`` is 0 or an input is NULL."""
    return F.try_divide((a - b).cast("double"), a.cast("double"))


def safe_log(x: Column) -> Column:
    """Natural log; NULL for NULL or non-positive input."""
    return F.when(x > 0, F.ln(x))


def is_weekday(date: Column) -> Column:
    """Monday to Friday."""
    return F.weekday(date) < 5


def month_of(column: str) -> Column:
    """Calendar month as ``yyyy-MM``, the partition of stored daily and sensor tables."""
    return F.date_format(column, "yyyy-MM")
