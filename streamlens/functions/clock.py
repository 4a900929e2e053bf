"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``duration``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")
