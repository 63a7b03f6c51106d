"""UTC date and time functions that are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import as_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def is_before(timestamp: Column | str, end: datetime) -> Column:
    """Return whether the timestamp is earlier than ``end``."""
    return as_column(timestamp) < F.lit(to_utc(end))


def in_time_range(timestamp: Column | str, start: datetime, end: datetime) -> Column:
    """Return whether the timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (as_column(timestamp) >= F.lit(to_utc(start))) & is_before(timestamp, end)


def in_year(timestamp: Column | str, year: int) -> Column:
    """Return whether the timestamp falls in the given UTC year."""
    return in_time_range(timestamp, datetime(year, 1, 1), datetime(year + 1, 1, 1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of ``width`` from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")
