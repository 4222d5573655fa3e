"""Durations and UTC time buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stipple.functions.numbers import floor_div

_MICROS_PER_HOUR = 3_600_000_000


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, to the microsecond; negative if a clock was set back."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), _MICROS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an ``hour_number``."""
    return F.timestamp_micros(epoch_hour * _MICROS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(hour_number(timestamp), 24).cast("int"))
