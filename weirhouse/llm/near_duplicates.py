"""Near-duplicate text detection using SetSketch LSH banding, a likelihood-ratio filter and exact verification.

1. Texts with identical shingle sets collapse into one *node*, so exact duplicates add no further work.
2. Nodes that match on all registers of a band share an LSH bucket.
3. Each node is compared with its bucket's leader. This takes linear time and connects most of each component.
4. In buckets that still span several components, nodes outside the largest are compared with all other nodes, in
   tiles that emit only cross-component edges. Any two nodes in a bucket therefore end up either connected or
   compared, with no cap on bucket size.

Each comparison checks the sketches first and fetches the texts only if a match is plausible.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    unhex,
    xxhash64,
)

from weirhouse.llm.arrays import (
    matrix_to_binary,
    to_byte_buffer,
    hash_texts,
    dictionary_encode,
    lengths_to_offsets,
    split_words,
)
from weirhouse.llm.batches import Columns, annotate, sanitize_text
from weirhouse.llm.set_sketch import (
    REGISTER,
    estimate_similarity,
    splitmix64,
    sketch_sets,
)
from weirhouse.llm.tiles import (
    Pairs,
    Tile,
    assign_tiles,
    filter_pairs,
    map_tiles,
    select_undecided_members,
    with_component_ids,
)
from weirhouse.operators.components import connected_components
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet

# To bound tile size, a long text counts as one extra row of its block per this many shingles.
_SHINGLES_PER_ROW = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.

    A pair with similarity s shares no bucket with probability `(1 - s**band_registers) ** bands`: by default three
    in a million at 0.8, and under one in a trillion at 0.9. Add bands for a lower threshold. A candidate is pruned
    before verification if its sketches make a lower similarity over `dismissal_odds` times as likely as the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5
    dismissal_odds: float = 1e5
    block_rows: int = 256

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        vocabulary, word_ids = dictionary_encode(words)
        padded_hashes = np.append(
            hash_texts(vocabulary)[word_ids], np.zeros(self.shingle_words, np.uint64)
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        remaining_words = offsets[text_indices + 1] - np.arange(len(words))
        shingles = np.zeros(len(words), np.uint64)
        for shift in range(self.shingle_words):
            shingles = splitmix64(
                shingles
                + padded_hashes[shift : shift + len(words)] * (remaining_words > shift)
            )
        ends = np.minimum(
            np.maximum(offsets[1:] - self.shingle_words, offsets[:-1]) + 1, offsets[1:]
        )
        sorted_hashes = (
            np.sort(shingles[start:end]) for start, end in zip(offsets, ends)
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in sorted_hashes
        ]

    def sketch(self, texts: pa.Array) -> Columns:
        shingle_sets = self.shingle_hashes(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        registers = sketch_sets(
            np.concatenate(shingle_sets),
            lengths_to_offsets(sizes),
            self.bands * self.band_registers,
        )
        return [
            sizes,
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            matrix_to_binary(registers),
        ]

    def buckets(self, registers: Column) -> Column:
        width = self.band_registers * np.dtype(REGISTER).itemsize
        keys = [
            xxhash64(lit(band), substring(registers, band * width + 1, width))
            for band in range(self.bands)
        ]
        return array(*keys)

    def sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * np.minimum(left_sizes, right_sizes) >= self.percent * np.maximum(
            left_sizes, right_sizes
        )

    def plausible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        estimate, log_odds = estimate_similarity(
            left, right, left_sizes, right_sizes, self.percent / 100
        )
        is_pruned = (estimate < self.percent / 100) & (
            log_odds > math.log(self.dismissal_odds)
        )
        return self.sizes_allow(left_sizes, right_sizes) & ~is_pruned

    def reached(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def holds(self, left: bytes, right: bytes) -> bool:
        """Check whether the exact Jaccard similarity, computed on words rather than hashes, meets the threshold."""

        def build_shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
            return set(
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                )
            )

        left_set, right_set = (
            build_shingles(text.lower().split()) for text in (left, right)
        )
        return self.reached(len(left_set & right_set), len(left_set), len(right_set))

    def undecided(self, tile: Tile) -> Pairs:
        """Return the candidate pairs that pass the sketch filter and are not yet in the same `component`."""
        (left_rows, right_rows), registers = tile.sides(), tile.matrix(
            "registers", REGISTER
        )
        sizes = tile.values("size")
        components = tile.values("component")

        def encode_bands() -> np.ndarray:
            return dictionary_encode(
                matrix_to_binary(registers.reshape(-1, self.band_registers))
            )[1].reshape(-1, self.bands)

        is_cross_component = components[left_rows, None] != components[right_rows]
        pairs = tile.pairs(
            is_cross_component
            & self.sizes_allow(sizes[left_rows, None], sizes[right_rows]),
            encode_bands,
        )
        return filter_pairs(
            pairs,
            lambda a, b: self.plausible(registers[a], registers[b], sizes[a], sizes[b]),
        )

    def bridges(self, tile: Tile) -> Columns:
        """Return a spanning forest of verified edges between the tile's components."""
        texts = tile.rows["text"]
        components = tile.values("component").copy()
        shingle_sets = self.shingle_hashes(texts.cast(pa.string()))
        edges: list[tuple[int, int]] = []
        for i, j in zip(*self.undecided(tile)):
            if components[i] == components[j]:
                continue
            left, right = shingle_sets[i], shingle_sets[j]
            intersection_size = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
            if self.reached(intersection_size, len(left), len(right)) and self.holds(
                texts[i].as_py(), texts[j].as_py()
            ):
                edges.append((components[i], components[j]))
                components[components == components[j]] = components[i]
        return list(np.array(edges, np.int64).reshape(-1, 2).T)


def _row_key(key: str, text: str) -> Column:
    """Hash the id and text into a surrogate key that distinguishes rows with null or duplicate ids."""
    return unhex(
        md5(concat_ws(":", coalesce(col(key).cast("string"), lit("")), col(text)))
    )


def _join_node_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns of both nodes onto each pair, as `left_<name>` and `right_<name>`."""
    for side in ("right", "left"):
        pairs = pairs.join(
            nodes.select("node", *columns).toDF(
                side, *[f"{side}_{name}" for name in columns]
            ),
            side,
        )
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def passes_sketch_filter(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sketches = [
            to_byte_buffer(side)[0].view(REGISTER).reshape(len(side), -1)
            for side in (left, right)
        ]
        return pa.array(
            resemblance.plausible(
                *sketches, left_sizes.to_numpy(), right_sizes.to_numpy()
            )
        )

    pairs_with_sketches = _join_node_columns(pairs, nodes, "registers", "size")
    is_candidate = passes_sketch_filter(
        "left_registers", "right_registers", "left_size", "right_size"
    )
    return pairs_with_sketches.where(is_candidate).select("left", "right")


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(resemblance.holds, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    return (
        _join_node_columns(pairs, nodes, "text")
        .where(is_match("left_text", "right_text"))
        .select("left", "right")
    )


def _find_shared_buckets(nodes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return `bucket`, `band`, `node` and `leader` (the minimum node id) for buckets with two or more nodes."""
    band_buckets = posexplode(resemblance.buckets(col("registers"))).alias(
        "band", "bucket"
    )
    members = nodes.where("size > 0").select("node", band_buckets)
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return skew_join(members, buckets.where("leader < last").drop("last"), ["bucket"])


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Tile the buckets that span more than one `component`. Members of the largest are not compared with each other."""
    row_weight = least(ceil(col("size") / _SHINGLES_PER_ROW), lit(block_rows))
    buckets = (
        members.join(components, "node")
        .groupBy("bucket", "component")
        .agg(F.sum(row_weight).alias("rows"))
        .groupBy("bucket")
        .agg(
            F.max(struct("rows", "component")).alias("largest"),
            F.sum("rows").alias("total"),
        )
        .where("largest.rows < total")
    )
    unresolved_df = skew_join(members, buckets, ["bucket"]).join(components, "node")
    is_active = col("component") != col("largest.component")
    passive_rows = col("largest.rows")
    return assign_tiles(
        unresolved_df, is_active, col("total") - passive_rows, passive_rows, block_rows
    ).drop("largest", "total")


def _assign_components(
    documents: DataFrame, key: str, text: str, resemblance: SimilarityConfig
) -> DataFrame:
    """Return `row`, `id`, `size` and `component_id` for each document."""
    texts = documents.select(
        _row_key(key, text).alias("row"), col(key).alias("id"), col(text).alias("text")
    )
    sketched_df = annotate(
        texts, "text", "size long, digest binary, registers binary", resemblance.sketch
    )
    document_sketches = checkpoint_to_parquet(sketched_df.drop("text"))
    nodes = checkpoint_to_parquet(
        document_sketches.groupBy("digest", "size", "registers")
        .agg(F.min("id").alias("first_id"), F.min("row").alias("row"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = checkpoint_to_parquet(_find_shared_buckets(nodes, resemblance))
    candidates = checkpoint_to_parquet(
        nodes.join(members.select("node").distinct(), "node", "left_semi")
        .join(
            texts.select("row", sanitize_text("text").cast("binary").alias("text")),
            "row",
        )
        .dropDuplicates(["row"])
    )

    leader_pairs = (
        members.where("node != leader")
        .selectExpr("leader AS left", "node AS right")
        .distinct()
    )
    edges = _verify_pairs(
        _filter_candidate_pairs(leader_pairs, candidates, resemblance),
        candidates,
        resemblance,
    )
    components = checkpoint_to_parquet(
        connected_components(candidates.drop("row", "text"), "node", edges)
    )

    sketches = components.select("node", "component", "size", "registers")
    tiled_df = _build_unresolved_tiles(
        members.drop("leader"), sketches, resemblance.block_rows
    )
    undecided_df = select_undecided_members(
        tiled_df,
        resemblance.undecided,
        sketches.join(candidates.select("node", "text"), "node"),
    )
    component_edges = map_tiles(
        undecided_df, "left long, right long", resemblance.bridges
    )
    merged_df = connected_components(
        components.selectExpr("digest", "first_id", "component AS part"),
        "part",
        component_edges,
    )
    node_labels = nodes.where("size > 0").join(
        with_component_ids(merged_df).select("digest", "component_id"), "digest", "left"
    )
    labelled_df = skew_join(
        document_sketches,
        node_labels.select("digest", "first_id", "component_id"),
        ["digest"],
        "left",
    )
    return labelled_df.select(
        "row",
        "id",
        "size",
        coalesce("component_id", "first_id", "id").alias("component_id"),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    resemblance: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's key, `n_shingles`, `component_id` (the minimum key in its connected component) and `kept`.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` forms
    one shingle. A null or blank text has no shingles and matches nothing. The similarity threshold is inclusive.
    Keys are only labels: a row with a duplicate or null key is compared on its own text, and `component_id` is
    null only if every key in the component is null.
    """
    components = _assign_components(documents, key, text, resemblance)
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        "component_id",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    resemblance: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the original rows that `find_near_duplicate_groups` marks as `kept`, deduplicated on key and text."""
    components = _assign_components(documents, key, text, resemblance)
    canonical_keys = checkpoint_to_parquet(
        components.where(col("id").eqNullSafe(col("component_id"))).select("row")
    )
    keyed_df = documents.select(
        _row_key(key, text).alias("row"), struct("*").alias("document")
    )
    return (
        keyed_df.join(canonical_keys, "row", "left_semi")
        .dropDuplicates(["row"])
        .select("document.*")
    )
