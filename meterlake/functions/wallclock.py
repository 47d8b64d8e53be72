"""Time-zone-independent arithmetic on wall-clock (TIMESTAMP_NTZ) timestamps.

Spark's `date_trunc`, `timestamp_diff` and `unix_micros` convert a naive timestamp through the
session time zone, which shifts it around DST transitions. These helpers work on wall-clock
microseconds since 1970-01-01 00:00 instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr(_MICROSECOND)
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to microseconds since the epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the epoch to a wall-clock timestamp. Inverse of `to_micros`."""
    return F.expr(_EPOCH) + _to_column(micros) * F.expr(_MICROSECOND)


def time_bucket(micros: Column | str, width: int) -> Column:
    """Return the index of the `width`-long bucket containing `micros`; negative before the epoch."""
    micros = _to_column(micros)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def minute_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:01 crosses one."""
    return time_bucket(to_micros(end), MINUTE) - time_bucket(to_micros(start), MINUTE)


def to_event_time(timestamp: Column | str) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks do not accept TIMESTAMP_NTZ."""
    return F.timestamp_micros(to_micros(timestamp))


def from_event_time(event_time: Column | str) -> Column:
    """Convert a UTC event time to a wall-clock timestamp. Inverse of `to_event_time`."""
    return from_micros(F.unix_micros(event_time))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def hour_of(timestamp: Column | str) -> Column:
    """Return the hour of day, 0 to 23."""
    return F.hour(timestamp).cast("long")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of week, 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(date_of(timestamp)) - 1).cast("long")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(date_of(timestamp)) >= 5
