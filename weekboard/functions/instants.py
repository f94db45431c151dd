"""Numeric timestamp and local-time arithmetic that is independent of the session time zone.

A wall-clock time is represented as *local seconds*: seconds since 1970-01-01 00:00 in local time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from weekboard.settings import SettingsError

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FIRST_MONDAY_EPOCH_SECONDS = 4 * SECONDS_PER_DAY
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a datetime, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise SettingsError(f"{timestamp.isoformat()} needs a time zone or an offset")
    return timestamp_micros(lit((timestamp - _EPOCH) // timedelta(microseconds=1)))


def micros_to_datetime(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a Z or UTC offset. Returns null if invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds. Interval arithmetic would follow the session time zone's DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division that stays exact for any 64-bit value."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's UTC bucket (hour, day, etc.), counted from the Unix epoch."""
    return floor_div(unix_seconds(timestamp), bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def to_local_seconds(timestamp: Column, zone: Column) -> Column:
    """Convert a timestamp to local seconds in the given time zone."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def from_local_seconds(local_seconds: Column, zone: Column) -> Column:
    """Convert local seconds in the given time zone to a timestamp.

    A time in a DST gap shifts forward by the gap's length; an ambiguous time resolves to the earlier instant.
    """
    return to_utc_timestamp(timestamp_seconds(local_seconds), zone)


def second_of_week(local_seconds: Column) -> Column:
    """Return the seconds since the most recent Monday 00:00 in local time."""
    return pmod(local_seconds - _FIRST_MONDAY_EPOCH_SECONDS, lit(SECONDS_PER_WEEK))


def local_week_start(timestamp: Column, zone: Column) -> Column:
    """Return Monday 00:00 of the timestamp's local week, in local seconds."""
    local_seconds = to_local_seconds(timestamp, zone)
    return local_seconds - second_of_week(local_seconds)
