"""String cleaning and validation for identifiers, IP addresses and delimited fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, split, trim, when

NIL_UUID = "00000000-0000-0000-0000-000000000000"

_UUID_PATTERN = (
    r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def null_as_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def comma_segment(text: Column, index: int) -> Column:
    """Return the trimmed comma-separated field at a zero-based index, or null if the index is out of range."""
    return trim(get(split(text, ",", index + 2), index))


def is_uuid(text: Column) -> Column:
    return is_full_match(text, _UUID_PATTERN)


def uuid_or_null(text: Column) -> Column:
    """Return the UUID in canonical lowercase form, or null if it is invalid."""
    return when(is_uuid(text), lower(text))


def uuid_or_nil(text: Column) -> Column:
    """Return the canonical UUID, or the nil (all-zero) UUID if it is null or invalid."""
    return coalesce(uuid_or_null(text), lit(NIL_UUID))


def is_ipv4(text: Column) -> Column:
    """Check whether the string is a dotted-decimal IPv4 address without leading zeros."""
    return is_full_match(text, _IPV4_PATTERN)
