"""Shared helpers for near-duplicate detection: tiled pairwise comparison within buckets, and component IDs.

A bucket of any size is split into blocks of roughly equal row count. A *tile* is a pair of blocks, and a bucket's
tiles are distributed across tasks. Candidate pairs are only materialized inside a task, as arrays.

Tiles are processed in two passes. The first uses compact signatures to find members of pairs that still need
verification, and the second uses the full data of only those members.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.llm.arrays import to_byte_buffer
from weirhouse.llm.batches import Columns, to_record_batch
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sources.tables import as_struct

_TILE_KEY = ["bucket", "first_block", "second_block"]
_TILE_MEMBER_COLUMNS = [*_TILE_KEY, "block", "band", "node"]
_PAIR_BATCH_SIZE = 1 << 12

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tile:
    """The members of one or two blocks, ordered by block."""

    rows: pa.RecordBatch

    def values(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def matrix(self, name: str, dtype: type) -> np.ndarray:
        """Return a binary column as a 2D array. All its values in the tile must have the same width."""
        return (
            to_byte_buffer(self.rows[name])[0].view(dtype).reshape(len(self.rows), -1)
        )

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the first and second blocks, which may be the same block."""
        first, second = (
            np.flatnonzero(self.values("block") == self.values(name))
            for name in _TILE_KEY[1:]
        )
        return first, second

    def pairs(
        self, mask: np.ndarray, get_band_values: Callable[[], np.ndarray]
    ) -> Pairs:
        """Return the row index pairs selected by a mask over the two blocks, unless they match in an earlier `band`.

        This emits each pair only once, regardless of how many buckets it shares.
        """
        first, second = self.sides()
        left, right = np.nonzero(mask & (first[:, None] < second))
        left, right = first[left], second[right]
        if len(left):
            for values in get_band_values().T[: self.values("band")[0]]:
                is_new = values[left] != values[right]
                left, right = left[is_new], right[is_new]
        return left, right


def filter_pairs(
    pairs: Pairs, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Pairs:
    """Return the pairs that satisfy `predicate`, evaluating it in batches of bounded size."""
    left, right = pairs
    mask = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        mask[batch] = predicate(left[batch], right[batch])
    return left[mask], right[mask]


def assign_tiles(
    members: DataFrame,
    is_active: Column,
    n_active: Column,
    n_passive: Column,
    block_rows: int,
) -> DataFrame:
    """Assign each member (a `node` in the `bucket` of a `band`) to a `block` and replicate it to that block's tiles.

    Passive members need no comparison with each other, so every tile includes at least one active block.
    """
    active_blocks, passive_blocks = (
        ceil(n_rows / block_rows) for n_rows in (n_active, n_passive)
    )
    node_hash = xxhash64("node")
    block = when(is_active, pmod(node_hash, active_blocks)).otherwise(
        active_blocks + pmod(node_hash, passive_blocks)
    )
    partner_blocks = sequence(
        lit(0), active_blocks + when(is_active, passive_blocks).otherwise(0) - 1
    )
    replicated = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_columns = {
        "first_block": least("block", "partner"),
        "second_block": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Group consecutive rows by tile key. A batch's last group is buffered, as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield from (
            Tile(rows[start:end]) for start, end in pairwise(starts) if end - start > 1
        )
        pending = [rows[starts[-1] :]]
    yield from (Tile(rows) for rows in pending if len(rows) > 1)


def map_tiles(
    tiled: DataFrame, output_schema: str, compare: Callable[[Tile], Columns]
) -> DataFrame:
    """Apply `compare` to each tile with at least two members and return the resulting rows."""
    arrow_schema = to_arrow_schema(as_struct(output_schema))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(compare, _iter_tiles(batches))
        return (
            to_record_batch(columns, arrow_schema)
            for columns in results
            if len(columns[0])
        )

    return (
        tiled.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(compare_partition, output_schema)
    )


def select_undecided_members(
    tiled: DataFrame, find_undecided: Callable[[Tile], Pairs], node_data: DataFrame
) -> DataFrame:
    """Filter each tile to the members of pairs that still need verification, and join them with `node_data`."""

    def select_members(tile: Tile) -> Columns:
        return (
            tile.rows.select(_TILE_MEMBER_COLUMNS)
            .take(np.union1d(*find_undecided(tile)))
            .columns
        )

    return skew_join(
        map_tiles(
            tiled,
            ", ".join(f"{name} long" for name in _TILE_MEMBER_COLUMNS),
            select_members,
        ),
        node_data,
        ["node"],
    )


def with_component_ids(nodes: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` among the nodes with the same `component`."""
    nodes = checkpoint_to_parquet(nodes)
    return skew_join(
        nodes,
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
