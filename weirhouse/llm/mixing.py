"""Mix sources to target weights by upsampling or downsampling their documents.

Uses only built-in Spark functions. Sampling rates are computed from a table with one row per source that is
never collected to the driver, so this scales to millions of sources, such as one per host.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from weirhouse.llm.columns import with_lookup
from weirhouse.operators.ordered import number_rows
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.session import configure

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame of `source` and `source_size`."""


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name. A None key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_exprs, lit(default_weight))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered_df = number_rows(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "place",
            first=0,
        )
        return numbered_df.withColumn(
            "weight", array(*map(lit, weights))[col("place") % len(weights)]
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates `scale` times the corpus size across sources by weight, capping sampling rates at `max_rate`.

    A single random sample of the extra copies can miss the target of a source with few documents or skewed sizes.
    Each source therefore uses the closest of `draws` seeded samples. With `draws=1`, this is plain random sampling.
    """

    weights: WeightFunction
    scale: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    draws: int = 32


def _solve_size_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Solve for the size per unit of weight by water-filling. Each pass redistributes the excess of capped sources."""
    max_size = mixture.max_rate * col("source_size")
    size_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (max_size <= size_per_weight * col("weight"))
        budget = F.sum("source_size") * mixture.scale - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        remaining_size, uncapped_weight = sources.agg(
            budget, F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight:
            return math.inf
        if remaining_size / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_size / uncapped_weight


def _compute_sampling_rates(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    totals = checkpoint_to_parquet(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = checkpoint_to_parquet(mixture.weights(totals))
    allocation = least(
        _solve_size_per_weight(sources, mixture) * col("weight"),
        mixture.max_rate * col("source_size"),
    )
    target = when(col("weight") > 0, allocation).otherwise(0.0)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(mixture.max_rate)
    )
    return sources.select(
        col("source").alias("key"),
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )


def _sample_copy_count(key: Column, rate: Column, seed: int, draw: Column) -> Column:
    """Stochastically round `rate`: take its floor, plus one with probability equal to its fractional part."""
    uniform = shiftrightunsigned(xxhash64(key, lit(seed), draw), 11) / float(1 << 53)
    return floor(rate) + (uniform < rate - floor(rate)).cast("long")


def plan_mixture(
    documents: DataFrame,
    mixture: Mixture,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add `copies`, the number of times each row is sampled, and its source's `source_size`, `target` and `rate`.

    `size` is a token or word count; null or negative values count as 0. Null is treated as a regular source, and a
    source with zero size or weight gets no copies. Draws depend only on `key` and the seed, so results are reproducible
    on any cluster, and rows of a source with the same key, including null, get the same number of copies.
    """
    configure(documents.sparkSession)
    clamped_size = greatest(col(size).cast("long"), lit(0))
    sizes = checkpoint_to_parquet(
        documents.select(
            col(key).alias("id"),
            col(source).alias("source"),
            clamped_size.alias("size"),
        )
    )
    sizes_with_rates = with_lookup(
        sizes,
        col("source"),
        _compute_sampling_rates(sizes, mixture),
        lambda entry: {"plan": entry},
    )
    sampled_sizes = [
        F.sum(
            col("size")
            * _sample_copy_count(col("id"), col("rate"), mixture.seed, lit(draw))
        )
        for draw in range(mixture.draws)
    ]
    abs_errors = array(
        *[F.abs(sampled_size - col("target")) for sampled_size in sampled_sizes]
    )
    best_draw = (array_position(abs_errors, array_min(abs_errors)) - 1).cast("int")
    by_source = sizes_with_rates.select("id", "size", "plan.*").groupBy(
        "key", "source_size", "target", "rate"
    )
    plans = by_source.agg(best_draw.alias("draw"))

    def build_plan_columns(plan: Column) -> dict[str, Column]:
        copies = _sample_copy_count(col(key), plan["rate"], mixture.seed, plan["draw"])
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "rate": plan["rate"],
            "copies": copies,
        }

    return with_lookup(documents, col(source), plans, build_plan_columns)


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Explode the output of `plan_mixture` into one row per sampled copy, with a zero-based index in `copy`."""
    sampled_df = plan_mixture(documents, mixture, size, source, key).where(
        col("copies") > 0
    )
    return sampled_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
