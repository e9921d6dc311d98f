"""Aggregation over high-cardinality keys with bounded task sizes."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from weirhouse.operators.joins import union_all

ROWS_PER_TASK = 500_000
_MAX_FREQUENT_KEYS = 1_000


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(*keys).agg(*aggregates)` with at most roughly `ROWS_PER_TASK` groups per task.

    A standard aggregation holds all keys of a file split in memory, then all keys of a coalesced shuffle partition.
    Both are sized in compressed bytes, and keys take over ten times as much space in a hash table. This function
    counts the rows and repartitions accordingly before grouping. Only the few hot keys, which would skew their
    partitions, still use partial aggregation before the shuffle.
    """
    num_partitions = ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.groupBy(*keys).agg(*aggregates)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*keys)
    min_support = 1 / min(4 * num_partitions, _MAX_FREQUENT_KEYS)
    is_frequent = key_hash.isin(
        rows.select(key_hash.alias("hash")).freqItems(["hash"], min_support).first()[0]
    )
    subsets = rows.where(~is_frequent).repartition(num_partitions, *keys), rows.where(
        is_frequent
    )
    return union_all(subset.groupBy(*keys).agg(*aggregates) for subset in subsets)
