"""Deduplicate or aggregate to one row per key. Map-side partial aggregation means hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    struct_cols = [
        *order_cols,
        *[name for name in rows.columns if name not in (*keys, *order_cols)],
    ]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*struct_cols)).alias("_row"), *extra_aggs
    )
    row_cols = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return aggregated.select(*row_cols, *aggregated.columns[len(keys) + 1 :])


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_cols`, appending any `extra_aggs` computed over all the key's rows.

    Ties are broken by the greatest values in the remaining columns, left to right, with nulls sorting lowest.
    """
    return _select_row_per_key(rows, keys, order_cols, F.max, extra_aggs)


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the earliest row per key, breaking ties by the smallest values. See `get_latest_rows`."""
    return _select_row_per_key(rows, keys, order_cols, F.min, extra_aggs)


def summed_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )
