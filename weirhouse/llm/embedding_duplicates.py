"""Near-duplicate embedding detection using LSH on binary codes, with verification in double precision.

1. Deduplicate identical vectors into weighted *nodes* and compute their codes and correction factors.
2. Bucket the nodes by each band of code bits. This shuffles the codes but not the full vectors.
3. Collapse dense clusters into *cliques*: nodes within half the threshold angle of a leader. By the triangle
   inequality they are all linked, so their links are counted directly and they are compared only with non-members.
4. Within each tile of a bucket, prune nearly all pairs using the estimated cosine and its confidence bound.
5. Join the remaining candidates to their vectors and compute exact similarities. Each pair is processed only in
   its first matching band. Tiles emit link counts and a spanning forest instead of individual pairs.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import matrix_to_binary
from weirhouse.llm.batches import Columns
from weirhouse.llm.binary_codes import Coder, compute_num_bands, normalize_rows
from weirhouse.llm.columns import with_fields, with_lookup
from weirhouse.llm.tiles import (
    Pairs,
    Tile,
    assign_tiles,
    filter_pairs,
    map_tiles,
    select_undecided_members,
    with_component_ids,
)
from weirhouse.operators.components import connected_components, build_spanning_stars
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet, checkpoint_with_metrics
from weirhouse.session import configure

_FALSE_CANDIDATES_PER_BUCKET = 128
# Prevents floating-point rounding from incorrectly adding a node to a clique.
_CLIQUE_MARGIN = 1e-9


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class _SimilaritySearch:
    cosine: float
    miss_rate: float
    bands: int
    band_bits: int
    seed: int
    coders: dict[int, Coder] = field(default_factory=dict)

    def coder(self, dimension: int) -> Coder:
        if dimension not in self.coders:
            self.coders[dimension] = Coder.seeded(
                self.seed, dimension, self.bands, self.band_bits
            )
        return self.coders[dimension]

    def encode(self, vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        parts = []
        for dimension in np.unique(dimensions).tolist():
            coder = self.coder(dimension)
            codes, factors = coder.encode(
                _to_matrix(vectors.filter(dimensions == dimension))
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(codes) + 1) * self.bands, coder.band_values(codes).ravel()
            )
            serialized = [
                matrix_to_binary(matrix).cast(pa.binary())
                for matrix in (np.packbits(codes, axis=1), np.float32(factors))
            ]
            parts.append(
                pa.StructArray.from_arrays(
                    [*serialized, bands], ["code", "factors", "bands"]
                )
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(dimensions, kind="stable"))
        )

    def within_half_angle(self, vectors: pa.Array, centres: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        cosines = np.zeros(len(vectors))
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            cosines[mask] = np.einsum(
                "ij,ij->i",
                *(
                    normalize_rows(_to_matrix(v.filter(mask)))
                    for v in (vectors, centres)
                )
            )
        return pa.array(cosines >= math.sqrt((1 + self.cosine) / 2) + _CLIQUE_MARGIN)

    def undecided(self, tile: Tile) -> Pairs:
        """Return candidate pairs from different cliques whose upper confidence bound meets the threshold."""
        coder = self.coder(int(tile.values("dimension")[0]))
        codes = np.unpackbits(tile.matrix("code", np.uint8), axis=1)
        factors = tile.matrix("factors", np.float32)
        left, right = tile.sides()
        left_estimates = coder.estimates(codes[left], factors[left], 0)
        similarities = (
            left_estimates @ coder.estimates(codes[right], factors[right], 1).T
        )
        bounds = coder.error_bounds(
            factors[left], factors[right], self.cosine, self.miss_rate
        )
        is_cross_clique = (
            tile.values("clique")[left, None] != tile.values("clique")[right]
        )
        return tile.pairs(
            is_cross_clique & (similarities + bounds >= self.cosine),
            lambda: coder.band_values(codes),
        )

    def links(self, tile: Tile) -> Columns:
        """Verify candidate pairs and return each linked node, its weighted link count and its spanning forest root."""
        vectors = normalize_rows(_to_matrix(tile.rows["vector"]))
        nodes = tile.rows["node"]
        weights = tile.values("weight")

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.einsum("ij,ij->i", vectors[left], vectors[right]) >= self.cosine

        left, right = filter_pairs(self.undecided(tile), meets_threshold)
        counts = np.bincount(
            np.append(left, right), weights[np.append(right, left)]
        ).astype(np.int64)
        linked_rows = np.flatnonzero(counts)
        members, roots = build_spanning_stars(nodes.take(left), nodes.take(right))
        return [
            nodes.take(linked_rows),
            counts[linked_rows],
            roots.take(pc.index_in(nodes.take(linked_rows), members)),
        ]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _assign_buckets(codes: DataFrame) -> DataFrame:
    banded = codes.select("*", posexplode("bands").alias("band", "value"))
    return banded.withColumn("bucket", xxhash64("dimension", "band", "value")).drop(
        "bands", "value"
    )


def _pick_leader_by_hash(node_col: str) -> Column:
    """Pick the node with the lowest hash as the leader.

    Node IDs follow input order. Hashing removes that bias, so the leader likely comes from the dominant cluster.
    """
    return min_by(node_col, xxhash64(node_col))


def _find_oversized_buckets(codes: DataFrame, block_rows: int) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `leader` for buckets with more than `block_rows` nodes."""
    members = _assign_buckets(codes).select("bucket", "node")
    buckets = members.groupBy("bucket").agg(
        _pick_leader_by_hash("node").alias("leader"), count("*").alias("size")
    )
    return checkpoint_to_parquet(
        skew_join(
            members,
            checkpoint_to_parquet(buckets.where(col("size") > block_rows).drop("size")),
            ["bucket"],
        )
    )


def _find_clique_members(
    oversized_buckets: DataFrame, nodes: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Map each `node` to a `clique`: the lowest-hash leader of its buckets within half the threshold angle, if any."""

    @arrow_udf("boolean")
    def is_within_half_angle(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return search.within_half_angle(vectors, centres)

    vectors = nodes.select("node", size("vector").alias("dimension"), "vector")
    centres = vectors.toDF("leader", "dimension", "centre").join(
        oversized_buckets.select("leader").distinct(), "leader"
    )
    candidates = (
        oversized_buckets.where("node != leader")
        .select("node", "leader")
        .distinct()
        .join(vectors, "node")
    )
    matches = skew_join(
        candidates, checkpoint_to_parquet(centres), ["leader", "dimension"]
    ).where(is_within_half_angle("vector", "centre"))
    return checkpoint_to_parquet(
        matches.groupBy("node").agg(_pick_leader_by_hash("leader").alias("clique"))
    )


def _with_cliques(nodes: DataFrame, clique_members: DataFrame) -> DataFrame:
    return nodes.join(clique_members, "node", "left").withColumn(
        "clique", coalesce("clique", "node")
    )


def _assign_tiles(
    codes: DataFrame, oversized_buckets: DataFrame, block_rows: int
) -> DataFrame:
    """Tile each oversized bucket, skipping comparisons within its largest clique. Other buckets get one tile each."""
    cliques = oversized_buckets.groupBy(col("bucket").alias("key"), "clique").agg(
        count("*").alias("settled")
    )
    buckets = cliques.groupBy("key").agg(
        expr("max(struct(settled, clique)) AS top"), expr("sum(settled) AS size")
    )

    def build_tiling_columns(bucket_stats: Column) -> dict[str, Column]:
        return {
            "is_stray": ~col("clique").eqNullSafe(bucket_stats["top"]["clique"]),
            "strays": coalesce(
                bucket_stats["size"] - bucket_stats["top"]["settled"], lit(1)
            ),
            "settled": coalesce(bucket_stats["top"]["settled"], lit(0)),
        }

    members = with_lookup(
        _assign_buckets(codes), col("bucket"), buckets, build_tiling_columns
    ).where("strays > 0")
    tiled = assign_tiles(
        members, col("is_stray"), col("strays"), col("settled"), block_rows
    )
    return tiled.drop("is_stray", "strays", "settled")


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    cosine: float = 0.95,
    miss_rate: float = 1e-5,
    band_bits: int | None = None,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings, returning only the key, `n_links`, `component_id` and `kept` for each row.

    Rows are linked only if their similarity is at least `cosine`, and `component_id` is the minimum key in the
    connected component. LSH bucketing and confidence-bound pruning each miss a pair at the threshold with
    probability at most `miss_rate`, and more similar pairs far less often. By default, `band_bits` grows
    logarithmically with the number of distinct vectors. The number of bands is chosen to meet `miss_rate`.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Vectors of
    different dimensions are never linked to each other. Keys need not be unique: duplicate rows are linked to
    each other, and `component_id` is null only if all keys in the group are null.
    """
    configure(embeddings.sparkSession)
    df = embeddings.select(
        col(key).alias("id"),
        when(_is_valid_vector(col(vector)), col(vector)).alias("vector"),
    )
    by_vector = df.dropna(subset="vector").groupBy("vector")
    distinct_vectors = by_vector.agg(
        F.min("id").alias("first_id"), count("*").alias("weight")
    )
    indexed_vectors = distinct_vectors.withColumn("node", monotonically_increasing_id())
    nodes, metrics = checkpoint_with_metrics(indexed_vectors, size=count("*"))
    band_bits = (
        band_bits or (metrics["size"] // _FALSE_CANDIDATES_PER_BUCKET + 1).bit_length()
    )
    search = _SimilaritySearch(
        cosine,
        miss_rate,
        compute_num_bands(cosine, band_bits, miss_rate),
        band_bits,
        seed,
    )

    @arrow_udf("code binary, factors binary, bands array<long>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return search.encode(vectors)

    node_vectors = nodes.select("node", "vector", size("vector").alias("dimension"))
    codes = checkpoint_to_parquet(
        with_fields(node_vectors, encode_vectors("vector")).drop("vector")
    )
    oversized_buckets = _find_oversized_buckets(codes, block_rows)
    clique_members = _find_clique_members(oversized_buckets, nodes, search)
    tiled = _assign_tiles(
        _with_cliques(codes, clique_members),
        _with_cliques(oversized_buckets, clique_members),
        block_rows,
    )
    node_details = _with_cliques(
        nodes.drop("first_id").join(codes.drop("bands"), "node"), clique_members
    )
    candidates = select_undecided_members(tiled, search.undecided, node_details)
    links = checkpoint_to_parquet(
        map_tiles(candidates, "node long, links long, root long", search.links)
    )

    weights = _with_cliques(nodes.drop("vector"), clique_members)
    node_stats = skew_join(
        weights,
        weights.groupBy("clique").agg(F.sum("weight").alias("peers")),
        ["clique"],
    )
    node_stats = node_stats.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    forest = links.select("node", "root").dropna().union(clique_members)
    groups = with_component_ids(connected_components(node_stats, "node", forest))
    groups = groups.join(nodes.select("node", "vector"), "node")
    component_id = coalesce("component_id", "id")
    return skew_join(df, groups, ["vector"], "left").select(
        col("id").alias(key),
        (coalesce("links", lit(0)) + coalesce(col("peers") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
