"""Daily time series helpers. Series length is bounded by the date range, regardless of data volume."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)


def days_between(first: date, last: date) -> list[date]:
    """Return every date from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def explode_date_range(first: Column, last: Column) -> Column:
    """Explode an inclusive date range into one row per day, or no rows if it is reversed or has a null bound."""
    return explode(when(first <= last, sequence(first, last)))


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    zeroed: Sequence[str],
    last: Column | None = None,
) -> DataFrame:
    """Fill the gaps in each key's daily series, extending it through `last` if provided.

    Added rows are forward-filled from the previous row, except that the `zeroed` columns are set to 0.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    intervals = df.withColumn(
        "_until", coalesce(date_sub(next_date, 1), greatest(lit(last), date_col))
    )
    exploded = intervals.withColumn(
        "_day", explode_date_range(col(date_col), col("_until"))
    )
    zero_fills = {
        name: when(col("_day") == col(date_col), col(name)).otherwise(0)
        for name in zeroed
    }
    return exploded.withColumns({**zero_fills, date_col: col("_day")}).select(
        *df.columns
    )
