"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of n nodes takes about log n iterations. Adjacency lists are never collected:
each step is a `min` aggregation and a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.storage.folders import rotate_checkpoint_paths


def build_spanning_stars(src: pa.Array, dst: pa.Array) -> list[pa.Array]:
    """Reduce an edge list to stars that connect each node to the minimum node in its component."""
    nodes = pa.concat_arrays([src, dst]).unique().sort()
    src_idx, dst_idx = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in (src, dst)
    )
    root = np.arange(len(nodes))
    while (root[src_idx] != root[dst_idx]).any():
        np.minimum.at(
            root,
            np.maximum(root[src_idx], root[dst_idx]),
            np.minimum(root[src_idx], root[dst_idx]),
        )
        while (root != root[root]).any():
            root = root[root]
    non_root_idx = np.flatnonzero(root != np.arange(len(nodes)))
    return [nodes.take(non_root_idx), nodes.take(root[non_root_idx])]


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with stars that preserve its connectivity.

    Sorting puts edges between nodes with similar IDs in the same batch, so most paths are contracted before
    the first distributed iteration. A task holds one batch at a time, regardless of component size.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                build_spanning_stars(*batch.columns), schema=batch.schema
            )

    return (
        edges.repartitionByRange("low", "high")
        .sortWithinPartitions("low")
        .mapInArrow(contract_batches, edges.schema)
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = skew_join(edges, _find_min_neighbours(edges), ["high"])
    return with_min_neighbour.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.where((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` column holding the minimum `node_col` value in each node's connected component.

    `edges` has two columns, one per endpoint, in either order.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    checkpoint_paths = rotate_checkpoint_paths(edges.sparkSession, "links")
    edges = checkpoint_to_parquet(
        _contract_locally(oriented.where(col("high") != col("low")).distinct()),
        next(checkpoint_paths),
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(_large_star(edges)), next(checkpoint_paths)
        )
    labelled = skew_join(nodes, edges.toDF(node_col, "component"), [node_col], "left")
    return labelled.withColumn("component", coalesce("component", node_col))
