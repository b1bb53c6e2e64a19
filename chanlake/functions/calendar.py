"""Calendar expressions for the date dimension and weekly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zoneless timestamp to another, whatever the session's time zone."""
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def date_key(d: Column) -> Column:
    """Day as a YYYYMMDD integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """English month name blank-padded to 9 characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def day_name(d: Column) -> Column:
    """English day name blank-padded to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def day_of_week(d: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before the day."""
    return F.trunc(d.cast("date"), "week")
