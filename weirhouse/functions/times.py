"""Date and timestamp parsing, truncation and conversion. The session time zone must be UTC."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_trunc,
    lit,
    month,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from weirhouse.functions.text import is_full_match

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_PATTERN = rf"{DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?"

# Timestamps are 64-bit microsecond counts. Leave a year of headroom at each end for truncation and shifts.
_MAX_SECONDS = 2**63 // 1_000_000 - 366 * 86_400


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. `lit` would shift the value by the Python process's time zone."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def utc_timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal, interpreting a naive datetime as UTC."""
    return lit(value.isoformat(" ")).cast("timestamp")


def date_literal(value: date | None) -> Column:
    """Create a date literal. `lit` fails for years before 1000, which occur as placeholder dates."""
    return lit(value and value.isoformat()).cast("date")


def truncate_to_seconds(timestamp: Column) -> Column:
    return date_trunc("second", timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp truncated to seconds.

    The separator may be `T` or a space. Fractional seconds and the offset are optional.
    """
    return when(
        is_full_match(text, _ISO_PATTERN),
        truncate_to_seconds(text.try_cast("timestamp")),
    )


def parse_wall_time(text: Column) -> Column:
    """Parse a string in strict `yyyy-MM-dd HH:mm:ss` format as `timestamp_ntz`."""
    return when(
        is_full_match(text, f"{DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a string in strict `yyyy-MM-dd` format as a date."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_years_as_months(text: Column) -> Column:
    """Parse a period such as `7 years` as a number of months."""
    return when(
        is_full_match(text, r"\d{1,3} years?"),
        substring_index(text, " ", 1).try_cast("int") * 12,
    )


def _null_if_out_of_range(ticks: Column, ticks_per_second: int) -> Column:
    return when(
        ticks.between(
            -_MAX_SECONDS * ticks_per_second, _MAX_SECONDS * ticks_per_second
        ),
        ticks,
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, nulling only values outside the type's +/-292,000-year range."""
    return timestamp_millis(_null_if_out_of_range(millis, 1_000))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, nulling only values outside the type's +/-292,000-year range."""
    return timestamp_micros(_null_if_out_of_range(micros, 1_000_000))


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch milliseconds, interpreting `timestamp_ntz` values as UTC."""
    return unix_millis(timestamp.cast("timestamp"))


def month_key(timestamp: Column) -> Column:
    """Return the month as a `yyyyMM` integer, such as 202408."""
    return year(timestamp) * 100 + month(timestamp)
