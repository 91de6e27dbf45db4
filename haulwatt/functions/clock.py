"""Date and time arithmetic, in UTC unless a time zone is specified.

Spark's built-in date functions use the session time zone, which the caller controls. These
helpers use epoch offsets instead, so day and hour boundaries are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with both truncated to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of length ``period_seconds``."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def to_local_timestamp(timestamp: Column | str, time_zone: Column | str) -> Column:
    """Shift a timestamp so that, read as UTC, it gives the local time in ``time_zone``."""
    return F.from_utc_timestamp(timestamp, time_zone)


def local_hour_start(timestamp: Column | str, time_zone: Column | str) -> Column:
    """Truncate a timestamp to the start of its local hour. Both occurrences of a repeated DST hour stay distinct."""
    seconds_into_hour = F.pmod(
        F.unix_seconds(to_local_timestamp(timestamp, time_zone)), F.lit(HOUR)
    )
    return F.timestamp_seconds(F.unix_seconds(timestamp) - seconds_into_hour)


def hours_in_local_day(day: Column | str, time_zone: Column | str) -> Column:
    """Return the length of a local day in hours: 24, unless the UTC offset changes, as it does for DST."""
    start, end = (
        F.to_utc_timestamp(utc_midnight(F.date_add(day, days)), time_zone)
        for days in (0, 1)
    )
    return seconds_between(start, end) / HOUR


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """An instant as ``2025-02-03T09:45:00Z``, with a fraction only if it has one."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))
