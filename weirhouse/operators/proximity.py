"""Exact spatiotemporal proximity searches over events.

Events need an `id`, `longitude`, `latitude` and `time_ms`. They are converted to 3D Cartesian points, which
avoids special cases at the antimeridian and the poles, and indexed on a space-time grid. Each probe (query
point) is joined to the few cells within its range. Points in sparse cells are compared individually. Dense
cells are subdivided into bounding boxes that are accepted or pruned as a whole; only boxes that partially
overlap the range are subdivided further. This avoids an all-pairs comparison within a dense cluster.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count, product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    cos,
    explode,
    floor,
    greatest,
    isnan,
    isnull,
    lit,
    radians,
    sin,
    struct,
    when,
    xxhash64,
)

from weirhouse.functions.numbers import zero_if_null
from weirhouse.operators.components import connected_components
from weirhouse.operators.joins import skew_join, union_all
from weirhouse.plans.lineage import checkpoint_to_parquet, checkpoint_with_metrics

EARTH_RADIUS_KM = 6371.0

_SPACE = ("x", "y", "z")
_AXES = (*_SPACE, "time", "strength")
_CUTS_PER_LEVEL = 4
_STRENGTH_SPAN = 8.0
# At this level cell widths are below floating-point precision, so further subdivision has no benefit.
_MAX_LEVEL = 24


@dataclass(frozen=True)
class SearchRange:
    """Search bounds for a probe: points within `km` that occur `min_ms` to `max_ms` after it.

    A cell with more than `crowd` points is considered dense and is subdivided into bounding boxes.
    """

    km: float
    min_ms: int
    max_ms: int
    crowd: int = 256

    @property
    def chord(self) -> float:
        """The chord length corresponding to a great-circle distance of `km`."""
        return 2 * EARTH_RADIUS_KM * math.sin(self.km / (2 * EARTH_RADIUS_KM))

    def slot(self, axis: str, value: Column, level: int) -> Column:
        """Return the grid index on an axis. Any two points in the same level-1 cell are within `km` and `max_ms`."""
        # The diagonal of a cube is just over 1.732 times its side.
        widths = {
            "time": float(self.max_ms),
            "strength": _STRENGTH_SPAN / _CUTS_PER_LEVEL,
        }
        width_at_level_one = widths.get(axis, self.chord / 1.733)
        return floor(
            value / (width_at_level_one * float(_CUTS_PER_LEVEL) ** (1 - level))
        )


def _to_cartesian_points(events: DataFrame, strength: Column) -> DataFrame:
    longitude = radians("longitude")
    latitude = radians("latitude")
    return events.select(
        "id",
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
        col("time_ms").cast("double").alias("time"),
        strength.alias("strength"),
    )


def _base_cell_key(search_range: SearchRange) -> Column:
    return xxhash64(
        *[search_range.slot(axis, col(axis), 0) for axis in (*_SPACE, "time")]
    )


def _cells_in_range(search_range: SearchRange) -> Column:
    """Return the level-0 cell keys in range. Cells are wider than the range, so its endpoints cover each axis."""
    bounds = {axis: (-search_range.chord, search_range.chord) for axis in _SPACE} | {
        "time": (search_range.min_ms, search_range.max_ms)
    }
    indices = [
        [search_range.slot(axis, col(axis) + offset, 0) for offset in offsets]
        for axis, offsets in bounds.items()
    ]
    return array_distinct(array(*[xxhash64(*corner) for corner in product(*indices)]))


def _split_cells(
    points: DataFrame, search_range: SearchRange, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return each cell's bounding boxes (one per point in sparse cells) and the points in dense cells."""
    cell_counts = points.groupBy("cell").agg(F.count("*").alias("crowd"))
    dense_cells = cell_counts.where(
        (col("crowd") > search_range.crowd) & lit(level < _MAX_LEVEL)
    )
    flagged_points = skew_join(points, dense_cells, ["cell"], "left")
    box_key = xxhash64(
        "cell", *[search_range.slot(axis, col(axis), level) for axis in _AXES]
    )
    dense_points = (
        flagged_points.where(col("crowd").isNotNull())
        .drop("crowd")
        .withColumn("box", box_key)
    )
    boxes = dense_points.groupBy("cell", "box", "label").agg(
        struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        F.count("*").alias("points"),
    )
    corner = struct(*_AXES)
    single_point_boxes = flagged_points.where(isnull("crowd")).select(
        "cell",
        "label",
        corner.alias("low"),
        corner.alias("high"),
        lit(1).alias("points"),
    )
    return boxes.unionByName(single_point_boxes, allowMissingColumns=True), dense_points


def _is_box_in_range(search_range: SearchRange, wholly: bool) -> Column:
    """Check whether all of a box (if `wholly`) or any part of it is in range of a probe and weaker than it."""
    low, high = col("low"), col("high")
    upper_test_corner, lower_test_corner = (high, low) if wholly else (low, high)
    offsets = [
        greatest(
            upper_test_corner[axis] - col(axis),
            col(axis) - lower_test_corner[axis],
            lit(0.0),
        )
        for axis in _SPACE
    ]
    return (
        (lower_test_corner["time"] - col("time") >= search_range.min_ms)
        & (upper_test_corner["time"] - col("time") <= search_range.max_ms)
        & (upper_test_corner["strength"] < col("strength"))
        & (
            reduce(add, [offset * offset for offset in offsets])
            <= search_range.chord**2
        )
    )


def _range_search(
    probes: DataFrame,
    points: DataFrame,
    search_range: SearchRange,
    prune: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Match each probe to disjoint boxes that together contain exactly the weaker points in its range.

    Probes have a `seeker` column and points a `label`; points whose label equals the probe's seeker are skipped.
    After each level, `prune(candidates, matches)` may drop unresolved candidates that are no longer needed.
    """
    candidates = probes.where(~isnan("x")).select(
        "seeker", *_AXES, explode(_cells_in_range(search_range)).alias("cell")
    )
    points = points.where(~isnan("x")).select(
        "label", *_AXES, _base_cell_key(search_range).alias("cell")
    )
    matches_by_level = []
    for level in count(1):
        boxes, dense_points = _split_cells(points, search_range, level)
        overlaps = skew_join(candidates, boxes, ["cell"]).where(
            ~col("seeker").eqNullSafe(col("label"))
            & _is_box_in_range(search_range, wholly=False)
        )
        partial_overlap = when(
            ~_is_box_in_range(search_range, wholly=True),
            struct(col("box").alias("cell"), *_AXES),
        )
        results = overlaps.groupBy(
            "seeker", "label", partial_overlap.alias("undecided")
        ).agg(
            F.sum("points").alias("points"), F.max("high.strength").alias("strongest")
        )
        results, metrics = checkpoint_with_metrics(
            results, undecided=F.count("undecided")
        )
        matches_by_level.append(results.where(isnull("undecided")).drop("undecided"))
        if metrics["undecided"] == 0:
            return union_all(matches_by_level)
        candidates = results.dropna(subset="undecided").select(
            "seeker", "label", "undecided.*"
        )
        candidates = prune(candidates, union_all(matches_by_level)).drop("label")
        next_level_points = dense_points.drop("cell").withColumnRenamed("box", "cell")
        points = checkpoint_to_parquet(
            skew_join(
                next_level_points,
                candidates.select("cell").distinct(),
                ["cell"],
                "left_semi",
            )
        )


def count_weaker_subsequent_events(
    events: DataFrame, strength_col: str, threshold: float, search_range: SearchRange
) -> DataFrame:
    """For each event stronger than `threshold`, count the weaker events in its search range.

    The result has `id`, `strength`, the match count (`followers`) and their maximum strength (`strongest`), if any.
    """
    points = checkpoint_to_parquet(_to_cartesian_points(events, col(strength_col)))
    probes = points.where(col("strength") > threshold)
    unlabelled = points.withColumn(
        "label", lit(None).cast(points.schema["id"].dataType)
    )
    matches = _range_search(
        probes.withColumnRenamed("id", "seeker"),
        unlabelled,
        search_range,
        lambda candidates, _: candidates,
    )
    totals = matches.groupBy(col("seeker").alias("id")).agg(
        F.sum("points").alias("followers"), F.max("strongest").alias("strongest")
    )
    with_totals = probes.join(totals, "id", "left")
    return with_totals.select(
        "id", "strength", zero_if_null("followers").alias("followers"), "strongest"
    )


def cluster_nearby_events(
    events: DataFrame,
    km: float,
    within_ms: int,
    max_cell_points: int = SearchRange.crowd,
) -> DataFrame:
    """Assign each `id` its connected `component` in the graph of neighbouring events.

    All events in a level-1 cell are neighbours, so only edges between cells are searched for,
    and one edge is enough to connect a pair of cells.
    """
    search_range = SearchRange(km, 0, within_ms, max_cell_points)
    cell = concat_ws(
        " ", *[search_range.slot(axis, col(axis), 1) for axis in (*_SPACE, "time")]
    )
    label = when(isnan("x"), concat(lit("unplaced "), "id")).otherwise(cell)
    points = checkpoint_to_parquet(
        _to_cartesian_points(events, lit(0.0)).withColumn("label", label)
    )
    probes = points.withColumnRenamed("label", "seeker").withColumn(
        "strength", lit(1.0)
    )

    def drop_connected_pairs(candidates: DataFrame, matches: DataFrame) -> DataFrame:
        return skew_join(candidates, matches, ["seeker", "label"], "left_anti")

    edges = _range_search(probes, points, search_range, drop_connected_pairs).select(
        "seeker", "label"
    )
    return connected_components(points.select("id", "label"), "label", edges).select(
        "id", "component"
    )
