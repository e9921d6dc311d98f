"""Operators for (`node`, `parent`) hierarchies of any depth, with one row per node and possibly orphans or cycles.

Traversal uses pointer doubling: every node has a `jump` pointer to an ancestor, and each iteration replaces
it with that ancestor's own pointer. Depth d takes about log d iterations. Each iteration holds one row per
node, so the transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
)

from weirhouse.functions.numbers import zero_if_null
from weirhouse.operators.collapse import summed_rows
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_with_metrics
from weirhouse.storage.folders import rotate_checkpoint_paths


def find_leaves(tree: DataFrame) -> DataFrame:
    """Return the nodes that have no children."""
    return tree.join(
        tree.select(col("parent").alias("node")).distinct(), "node", "left_anti"
    )


def _with_ancestor(traversal: DataFrame, *columns: str) -> DataFrame:
    """Add an `ancestor` struct with `columns` from the row that `jump` points to, or null if there is none."""
    ancestors = traversal.select(
        col("node").alias("jump"), struct(*columns).alias("ancestor")
    )
    return skew_join(traversal, ancestors, ["jump"], "left")


def resolve_paths(tree: DataFrame, separator: str = "/") -> DataFrame:
    """Resolve each node's path from its root by concatenating the non-null `label` of every node along it.

    `state` is `rooted`, `orphan` if the ancestor chain ends at an unknown parent, or `cycle` if it never ends.
    Only rooted nodes have a `root`, a `depth` and a `path`.
    """
    active_count = count("jump")
    initial = tree.select(
        "node",
        col("parent").alias("jump"),
        when(isnull("parent"), col("node")).alias("root"),
        lit(1).cast("bigint").alias("length"),
        col("label").alias("path"),
    )
    checkpoint_paths = rotate_checkpoint_paths(tree.sparkSession, "walks")
    traversal, metrics = checkpoint_with_metrics(
        initial, next(checkpoint_paths), walking=active_count
    )
    prev_active_count = None
    # Each iteration resolves the shortest remaining acyclic chains, so if none is resolved, only cycles remain.
    while metrics["walking"] not in (0, prev_active_count):
        prev_active_count = metrics["walking"]
        doubled = _with_ancestor(traversal, "jump", "root", "length", "path").select(
            "node",
            "ancestor.jump",
            coalesce("root", "ancestor.root").alias("root"),
            (col("length") + zero_if_null("ancestor.length")).alias("length"),
            concat_ws(separator, "ancestor.path", "path").alias("path"),
        )
        traversal, metrics = checkpoint_with_metrics(
            doubled, next(checkpoint_paths), walking=active_count
        )

    is_rooted = col("root").isNotNull()
    return traversal.select(
        "node",
        when(is_rooted, "rooted")
        .when(isnull("jump"), "orphan")
        .otherwise("cycle")
        .alias("state"),
        "root",
        when(is_rooted, col("length") - 1).cast("int").alias("depth"),
        when(is_rooted, col("path")).alias("path"),
    )


def _double_sum_depth(traversal: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Double the depth covered by each node's sums by adding the sums of the nodes whose `jump` points to it."""
    contributions = traversal.dropna(subset="jump").select(
        col("jump").alias("node"), *measures
    )
    descendant_sums = summed_rows(contributions, ["node"]).select(
        "node", struct(*measures).alias("received")
    )
    return (
        _with_ancestor(traversal, "jump", "least_passed")
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            "ancestor.jump",
            least("least_passed", "ancestor.least_passed").alias("least_passed"),
            col("ancestor.least_passed").alias("least_ahead"),
            col("received").isNotNull().alias("is_target"),
            (col("ancestor.least_passed") < col("least_passed")).alias("found_lesser"),
            *[
                (col(name) + zero_if_null(f"received.{name}")).alias(name)
                for name in measures
            ],
        )
    )


def sum_subtrees(tree: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null measures over each `node` and its descendants, counting each node once.

    For a node on a cycle, this covers the whole cycle and every subtree attached to it. `tree` is scanned
    several times, so checkpoint it first if it is expensive to compute.
    """
    initial = tree.select(
        "node",
        col("parent").alias("jump"),
        col("node").alias("least_passed"),
        *measures,
    )
    traversal = initial
    prev_target_count = None
    checkpoint_paths = rotate_checkpoint_paths(tree.sparkSession, "walks")
    while True:
        traversal, metrics = checkpoint_with_metrics(
            _double_sum_depth(traversal, measures),
            next(checkpoint_paths),
            walking=count("jump"),
            targets=count_if("is_target"),
            unsettled=count_if(col("is_target") & col("found_lesser")),
        )
        if metrics["walking"] == 0:
            return traversal.select("node", *measures)
        # Once the number of jump targets stops decreasing, the targets are exactly the nodes on cycles.
        if metrics["targets"] == prev_target_count and metrics["unsettled"] == 0:
            break
        prev_target_count = metrics["targets"]

    # Sums on a cycle have wrapped around and overcounted. Recompute them, identifying each cycle by its minimum node.
    members = traversal.dropna(subset="jump").select(
        "node", "is_target", col("least_ahead").alias("cycle")
    )
    cycle_sums = summed_rows(
        members.join(initial, "node").select("cycle", *measures), ["cycle"]
    )
    cycle_nodes = skew_join(members.where("is_target"), cycle_sums, ["cycle"])
    return (
        traversal.where(~col("is_target"))
        .select("node", *measures)
        .unionByName(cycle_nodes.select("node", *measures))
    )
