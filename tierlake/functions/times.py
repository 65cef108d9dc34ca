"""Date and time expressions that are independent of the session time zone.

Tables store times as ``timestamp_ntz`` or Unix epoch seconds. ``date_trunc``, ``timestampdiff``
and ``timestamp_seconds`` are avoided because they convert through the session time zone, which
shifts timestamps around daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    make_dt_interval,
    month,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
START_OF_2100 = 4_102_444_800

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1970 to 2099."""
    days = floor(seconds / SECONDS_PER_DAY).cast("int")
    return when(seconds.between(0, START_OF_2100 - 1), date_from_unix_date(days))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or ``timestamp_ntz``."""
    return trunc(timestamp.cast("date"), "month")


def month_number(date: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds for two ``timestamp_ntz`` values."""
    return (end - start).try_cast("decimal(18,6)").cast("double")


def epoch_seconds(utc_timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch seconds."""
    return seconds_between(expr(_EPOCH), utc_timestamp)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
