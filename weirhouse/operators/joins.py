"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftright, xxhash64

MAX_BROADCAST_KEYS = 4_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets skewed keys in `left` be split across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A side that was just aggregated by the join key does not, which is typical for a dimension table.
    Adding a hash of the keys to the join condition forces a separate shuffle for that side. Spark still
    decides whether either side is small enough to broadcast. Join key types must match on both sides.
    """
    left, right = (side.withColumn("_route", F.hash(*keys)) for side in (left, right))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], at_most: int
) -> DataFrame:
    """Prefilter a large DataFrame to the keys in `batch`, which has up to `at_most` rows, before an exact join.

    Keys are compared by 64-bit hash, so false positives are possible. Up to `MAX_BROADCAST_KEYS` hashes are
    broadcast to avoid shuffling `df`. A larger batch is treated as a backlog and uses a regular join.
    """
    key_hashes = batch.select(xxhash64(*keys).alias("_wanted")).distinct()
    key_hashes = broadcast(key_hashes) if at_most <= MAX_BROADCAST_KEYS else key_hashes
    return df.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def prefilter_by_key_ranges(
    df: DataFrame, batch: DataFrame, key: str, num_ranges: int = 32
) -> DataFrame:
    """Apply `prefilter_by_keys` to one integer key, adding range filters for data skipping on files sorted by it."""
    min_key, max_key, key_count = batch.agg(F.min(key), F.max(key), count(key)).first()
    if not key_count:
        return df.limit(0)
    bucket = shiftright(key, ((max_key - min_key) // num_ranges).bit_length())
    key_ranges = (
        batch.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    in_any_range = reduce(
        or_, [col(key).between(lower, upper) for _, lower, upper in key_ranges]
    )
    return prefilter_by_keys(df.where(in_any_range), batch, [key], key_count)
