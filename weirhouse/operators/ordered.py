"""Operators that depend on row order: row numbering, previous-value lookups and as-of joins.

A plain window would put a whole key, or the whole table, into one task. These operators range-partition the
rows into similar-sized blocks, so that a hot key spans many blocks. Each block is processed independently,
then adjusted using a summary with one row per block. There are no more blocks than shuffle partitions,
so that summary is safe to sort in one task and to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from weirhouse.plans.lineage import checkpoint_to_parquet


def sort_globally(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the whole table, nulls first. Long runs of equal sort keys are split by input partition to limit skew."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return (
        with_partition_id.repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def _assign_sorted_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `_block` and a consecutive `_place` within it. Checkpointed, because range boundaries are sampled."""
    position_columns = {
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint_to_parquet(
        sort_globally(df, order_by).withColumns(position_columns)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in `output_col`, starting at `first`. Tied rows get distinct numbers."""
    sorted_df = _assign_sorted_blocks(df, order_by)
    block_stats = sorted_df.groupBy("_block").agg(
        count("*").alias("size"), F.min("_place").alias("start")
    )
    rows_before = coalesce(
        F.sum("size").over(_preceding_frame(Window.orderBy("_block"))), lit(0)
    )
    offsets = block_stats.select(
        "_block", (rows_before + first - col("start")).alias("_shift")
    )
    with_offsets = sorted_df.join(broadcast(offsets), "_block")
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the preceding rows with the same keys."""
    sorted_df = _assign_sorted_blocks(df, [*keys, *order_by])
    key = struct(*keys)
    key_value = struct(key.alias("key"), col(value_col).alias("value"))
    last_in_block = max_by(key_value, when(col(value_col).isNotNull(), col("_place")))
    carryover = last("offer", ignorenulls=True).over(
        _preceding_frame(Window.orderBy("_block"))
    )
    carryover_df = (
        sorted_df.groupBy("_block")
        .agg(last_in_block.alias("offer"))
        .select("_block", carryover.alias("_inherited"))
    )

    key_window = _preceding_frame(Window.partitionBy("_block", *keys).orderBy("_place"))
    carryover_value = when(col("_inherited.key") == key, col("_inherited.value"))
    return (
        sorted_df.withColumn(
            output_col, last(value_col, ignorenulls=True).over(key_window)
        )
        .join(broadcast(carryover_df), "_block")
        .select(*df.columns, coalesce(output_col, carryover_value).alias(output_col))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Ties are broken by the greatest remaining right columns, with nulls lowest. Null keys and times never match.
    Every left row is returned exactly once, and no intermediate row pairs are generated.
    """
    value_columns = [name for name in right.columns if name not in (*keys, right_time)]
    tagged_right = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        lit(False).alias("_is_left"),
        struct(right_time, *value_columns).alias("_state"),
    )
    tagged_left = left.withColumns({"_time": col(left_time), "_is_left": lit(True)})
    timeline = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    forward_filled = with_previous_value(
        timeline, keys, ["_time", "_is_left", "_state"], "_state", "_found"
    )
    return forward_filled.where("_is_left").select(*left.columns, "_found.*")
