"""Timestamp parsing, formatting and bucketing. All functions use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    expr,
    floor,
    format_string,
    lit,
    rlike,
    substring,
    timestamp_add,
    timestamp_micros,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MONTH = timedelta(days=30)

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit in which Spark stores timestamps."""
    return duration // timedelta(microseconds=1)


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp string, returning null for any other input.

    Strings without a time zone are treated as UTC, and fractional seconds are truncated to microseconds. The
    patterns reject the looser formats that Spark's cast would accept, such as a date without a time.
    """
    trimmed = trim(text)
    explicit_tz = when(
        rlike(trimmed, lit(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z")), trimmed
    )
    assumed_utc = when(
        rlike(trimmed, lit(rf"{_DATETIME_PATTERN}\z")), concat(trimmed, lit("Z"))
    )
    return coalesce(explicit_tz, assumed_utc).try_cast("timestamp")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ`` for use with calendar functions."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_timestamp_millis(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to milliseconds, the precision at which CSVs and records match."""
    return date_format(to_utc_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSS")


def normalise_timestamp_text(text: Column | str) -> Column:
    """Normalise a timestamp string to UTC with millisecond precision.

    Blank strings become null. Other unparseable values are preserved so that changes to them are still detected.
    """
    text = col(text) if isinstance(text, str) else text
    return coalesce(
        format_timestamp_millis(parse_time(text)), when(trim(text) != "", text)
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits and a trailing ``Z``."""
    return date_format(to_utc_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp. Unlike adding an interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_width.total_seconds())


def year_of_day(day: Column | str) -> Column:
    """Extract ``YYYY`` from a ``YYYYMMDD`` date."""
    return substring(day, 1, 4)


def month_of_day(day: Column | str) -> Column:
    """Extract ``YYYY-MM`` from a ``YYYYMMDD`` date."""
    return concat(substring(day, 1, 4), lit("-"), substring(day, 5, 2))


def month_number(month: Column | str) -> Column:
    """Convert ``YYYY-MM`` to a sequential month index, so that months can be subtracted."""
    return (
        substring(month, 1, 4).try_cast("int") * 12
        + substring(month, 6, 2).try_cast("int")
        - 1
    )


def format_month(month_index: Column) -> Column:
    """Format a month index as ``YYYY-MM``; the inverse of :func:`month_number`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
