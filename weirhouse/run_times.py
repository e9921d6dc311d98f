"""Default job timestamps, all in UTC.

Jobs take the current time as an argument instead of reading the system clock, so reruns are reproducible. The
CLI passes the actual current time unless it is overridden.
"""

from datetime import UTC, date, datetime

# Default as-of time for reports.
DEFAULT_NOW = datetime(2024, 8, 15)

# Time of the initial load for jobs that build their target in two loads.
DEFAULT_FIRST_LOAD = datetime(2024, 8, 1)

# Exclusive end date for model training, which leaves a one-week holdout for evaluation.
DEFAULT_TRAINING_END = date(2024, 8, 8)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
