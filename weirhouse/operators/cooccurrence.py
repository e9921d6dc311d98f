"""Exact co-occurrence counts for item pairs that share more than one basket, for baskets of any size.

Enumerating all pairs is prohibitively expensive for the largest baskets, most of whose pairs occur nowhere
else. Instead, each item is first removed from its own largest basket (prefix filtering; Bayardo et al.,
"Scaling Up All Pairs Similarity Search", 2007). A pair loses at most its largest shared basket, so every
repeated pair remains a candidate, and one lookup restores its exact count. The largest basket overall is
never expanded into pairs, and the others are expanded only where they overlap larger baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet


def _exclude_largest_baskets(basket_items: DataFrame) -> DataFrame:
    """Remove each item from its largest basket, adding its `baskets` count and `largest` basket to its other rows."""
    with_sizes = skew_join(
        basket_items,
        basket_items.groupBy("basket").agg(count("*").alias("size")),
        ["basket"],
    )
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    return skew_join(basket_items, item_stats, ["item"]).where(
        col("basket") != col("largest.basket")
    )


def _count_candidate_pairs(filtered_items: DataFrame, block_size: int) -> DataFrame:
    """Count each pair's remaining baskets. Large baskets are split into blocks to parallelize the self-join."""
    block_counts = filtered_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("strips")
    )
    replicated = skew_join(filtered_items, block_counts, ["basket"]).select(
        "basket",
        pmod(xxhash64("item"), col("strips")).alias("own_strip"),
        explode(sequence(lit(0), col("strips") - 1)).alias("other_strip"),
        "item",
        "baskets",
        "largest",
    )
    left = replicated.toDF(
        "basket", "strip_a", "strip_b", "item_a", "baskets_a", "largest_a"
    )
    right = replicated.toDF(
        "basket", "strip_b", "strip_a", "item_b", "baskets_b", "largest_b"
    )
    # Force a sort-merge join: a broadcast join would leave all of a basket's blocks in the few tasks that read it.
    pairs = (
        left.hint("merge")
        .join(right, ["basket", "strip_a", "strip_b"])
        .where(col("item_a") < col("item_b"))
    )
    # Of the two items' largest baskets, only the smaller can contain both items.
    lookup_basket = least("largest_a", "largest_b")["basket"].alias("basket")
    lookup_item = (
        when(col("largest_a") < col("largest_b"), col("item_b"))
        .otherwise(col("item_a"))
        .alias("item")
    )
    return pairs.groupBy(
        "item_a", "item_b", "baskets_a", "baskets_b", lookup_basket, lookup_item
    ).agg(count("*").alias("found"))


def find_cooccurring_pairs(basket_items: DataFrame, block_size: int = 512) -> DataFrame:
    """Return one row per item pair (`item_a` < `item_b`) that shares at least two baskets.

    `basket_items` must contain distinct, non-null (`basket`, `item`) rows and is scanned several times.
    `baskets_both` is the number of shared baskets; `baskets_a` and `baskets_b` are each item's basket count.
    """
    candidates = _count_candidate_pairs(
        checkpoint_to_parquet(_exclude_largest_baskets(basket_items)), block_size
    )
    with_correction = skew_join(
        candidates,
        basket_items.withColumn("restored", lit(1)),
        ["basket", "item"],
        "left",
    )
    shared_count = col("found") + coalesce("restored", lit(0))
    pairs = with_correction.select(
        "item_a", "item_b", shared_count.alias("baskets_both"), "baskets_a", "baskets_b"
    )
    return pairs.where(col("baskets_both") >= 2)
