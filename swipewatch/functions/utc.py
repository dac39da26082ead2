"""Epoch-aligned tumbling windows, dates and hours in UTC.

Everything is computed from epoch microseconds, so no result depends on the session time zone.
Window starts are inclusive and ends are exclusive.
"""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


class TimeWindow(NamedTuple):
    start: datetime
    end: datetime


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def last_completed_window(as_of: datetime, duration: timedelta) -> TimeWindow:
    """Return the latest tumbling window that ends at or before ``as_of``."""
    end = EPOCH + (to_utc(as_of) - EPOCH) // duration * duration
    return TimeWindow(end - duration, end)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks, windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by elapsed time; adding an interval would follow local daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the window containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def slot_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the window with the given index."""
    return F.timestamp_micros(as_column(index).cast("bigint") * to_micros(duration))


def window_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    return slot_start(slot(timestamp, duration), duration)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(slot(timestamp, HOUR), F.lit(24)).cast("int")
