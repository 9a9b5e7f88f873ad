"""Date and timestamp helpers that are independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Default end date of the reporting period.
AS_OF = datetime.date(2025, 6, 30)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null if it is malformed or invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional six-digit fraction as UTC, returning null if invalid."""
    matches_format = text.rlike(
        rf"\A{_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{6}})?\z"
    )
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC.

    Uses ``to_csv`` because ``date_format`` does not accept a time zone.
    """
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def floor_micros(micros: Column, interval: int) -> Column:
    return micros - pmod(micros, lit(interval))


def utc_floor(timestamp: Column, interval: int) -> Column:
    """Truncate a timestamp to the start of its UTC ``MINUTE``, ``HOUR`` or ``DAY``."""
    return timestamp_micros(floor_micros(unix_micros(timestamp), interval))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        (unix_seconds(utc_floor(timestamp, DAY)) / (DAY // SECOND)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def month_start(date: Column) -> Column:
    return trunc(date, "month")


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)
