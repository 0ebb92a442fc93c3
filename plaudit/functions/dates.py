"""UTC date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC year."""
    return F.year(utc_date(timestamp))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def is_over_hours_after(end: Column | str, start: Column | str, hours: int) -> Column:
    """Return whether ``end`` is more than ``hours`` hours after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > hours * MICROS_PER_HOUR
