"""Date and timestamp helpers. Days and hours use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from jobloom.functions.columns import ColumnOrName, as_column, floor_to

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def valid_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or an offset, returning null for any other input."""
    matched = regexp_substr(text, lit(_TIMESTAMP_PATTERN))
    with_seconds = regexp_replace(matched, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp_ltz")


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, Spark's internal timestamp unit."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    return timestamp_micros(floor_to(unix_micros(timestamp), microseconds(length)))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
