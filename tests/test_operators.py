"""Test operators against brute-force Python implementations, using random rows spread over several partitions."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, to_sorted_rows
from weirhouse.operators import hierarchy, mutations, ordered
from weirhouse.operators.collapse import get_earliest_rows, get_latest_rows
from weirhouse.operators.components import connected_components
from weirhouse.operators.cooccurrence import find_cooccurring_pairs
from weirhouse.operators.proximity import (
    SearchRange,
    cluster_nearby_events,
    count_weaker_subsequent_events,
)
from weirhouse.operators.sessions import merge_spans
from weirhouse.sources.tables import create_literal_df

pytestmark = pytest.mark.usefixtures("many_partitions")

HOUR = 3_600_000
EVENT = "id string, longitude double, latitude double, time_ms bigint, mag double"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def table(spark):
    return lambda rows, schema: create_literal_df(spark, rows, schema).repartition(3)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return set(component_by_node.values())


def test_deduplication_does_not_mix_values_across_rows(table):
    df = table(
        [(1, "z", 1), (1, None, 2), (2, None, 1), (2, "a", 1), (None, "n", 1)],
        "key int, value string, version int",
    )
    assert_rows(
        get_latest_rows(df, ["key"], ["version"]),
        [(1, None, 2), (2, "a", 1), (None, "n", 1)],
    )
    assert_rows(
        get_earliest_rows(df, ["key"], ["version"]),
        [(1, "z", 1), (2, None, 1), (None, "n", 1)],
    )


def test_upsert_takes_all_columns_from_source(table):
    target_df = table(
        [(1, "a", 0), (2, "b", 0), (3, None, 0)], "key int, x string, y int"
    )
    source_df = table(
        [(2, None, 1), (3, None, 0), (4, "d", None)], "key int, x string, y int"
    )
    assert_rows(
        mutations.upsert(target_df, source_df, ["key"]),
        [
            (1, "a", 0, "kept", ""),
            (2, None, 1, "updated", "x,y"),
            (3, None, 0, "unchanged", ""),
            (4, "d", None, "inserted", ""),
        ],
    )


def test_update_assignments_use_pre_update_values(table):
    df = table([(1, 2), (5, 3), (None, 4)], "a int, b int")
    swapped_df = mutations.update_where(
        df, col("a") < col("b"), {"a": col("b"), "b": col("a")}, "swapped"
    )
    assert_rows(swapped_df, [(2, 1, True), (5, 3, False), (None, 4, False)])


def test_row_numbers_are_contiguous_across_blocks(table, rng):
    rows = [
        (
            rng.choice([None, 5, 5, 5, rng.randrange(10)]),
            rng.choice([None, "", "ｚ", "😀"]),
        )
        for _ in range(400)
    ]
    numbered_df = ordered.number_rows(
        table(rows, "a int, b string"), ["a", "b"], "n", first=11
    )
    assert_rows(
        numbered_df,
        [
            (*row, row_number)
            for row_number, row in enumerate(sorted(rows, key=nulls_first), start=11)
        ],
    )


def test_previous_value_carries_across_all_null_blocks(table, rng):
    rows = [
        (
            rng.choice([1, 2, 2, 2, 2, 3, None]),
            time,
            time if rng.random() < 0.02 else None,
        )
        for time in range(400)
    ]
    expected, last_value_by_key = [], {}
    for key, time, value in rows:
        expected.append((key, time, value, last_value_by_key.get(key)))
        last_value_by_key[key] = last_value_by_key.get(key) if value is None else value
    assert_rows(
        ordered.with_previous_value(
            table(rows, "key int, time int, value int"),
            ["key"],
            ["time"],
            "value",
            "before",
        ),
        expected,
    )


def test_as_of_join_matches_brute_force(table, rng):
    keys = [1, 1, 1, 1, 2, 3, None]
    timestamps = [*range(30), None]
    left = [(rng.choice(keys), rng.choice(timestamps)) for _ in range(200)] + [
        (1, 15)
    ] * 100
    right = [
        (rng.choice(keys), rng.choice(timestamps[::5]), rng.choice(["a", "b", None]))
        for _ in range(30)
    ]

    def get_state_as_of(key, timestamp):
        candidates = [
            (valid_from, state)
            for k, valid_from, state in right
            if None not in (key, timestamp, valid_from)
            and k == key
            and valid_from <= timestamp
        ]
        return max(candidates, key=nulls_first, default=(None, None))

    joined_df = ordered.as_of_join(
        table(left, "key int, at int"),
        table(right, "key int, since int, state string"),
        ["key"],
        "at",
        "since",
    )
    assert_rows(joined_df, [(*row, *get_state_as_of(*row)) for row in left])


def test_sessionization_is_independent_of_batching(table, rng):
    events = sorted((rng.randrange(3), rng.randrange(-300, 300)) for _ in range(200))
    expected = []
    for key, time in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 10:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    spans = [(key, time, time, 1) for key, time in events]
    schema = "key int, start_ms bigint, end_ms bigint, events bigint"
    first_df, second_df = (
        merge_spans(table(spans[offset::2], schema), ["key"], 10) for offset in (0, 1)
    )
    assert_rows(merge_spans(first_df.union(second_df), ["key"], 10), expected)


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    table, rng, settings, links_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *[(250, node) for node in range(200, 250)],
        (299, 299),
    ]
    edges += [(rng.randrange(150, 200), rng.randrange(150, 200)) for _ in range(25)]
    result_df = connected_components(
        table([(node,) for node in range(300)], "node int"),
        "node",
        table(edges, "a int, b int"),
    )
    assert_rows(
        result_df,
        [
            (node, min(component))
            for component in reference_components(range(300), edges)
            for node in component
        ],
    )


def generate_edge_case_hierarchy(rng: random.Random) -> dict[int, int | None]:
    """Return a parent map with a deep chain, an orphaned branch, cycles of 1, 4 and 37 nodes, and random descendants."""
    parents = {0: None, **{node: node - 1 for node in range(1, 40)}, 40: 999, 41: 41}
    for cycle in (list(range(42, 46)), rng.sample(range(46, 83), 37)):
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    for node in range(-1, -60, -1):
        parents[node] = rng.choice(
            [node + 1, 40, 41, 43, 60, rng.randrange(node + 1, 83)]
        )
    return parents


def get_ancestor_chain(node: int, parents: dict) -> tuple[list[int], int | None]:
    """Return the node followed by its distinct ancestors, and the parent at which the chain ends or repeats."""
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain, node


def test_resolve_paths_handles_arbitrary_depth(table, rng):
    parents = generate_edge_case_hierarchy(rng)
    expected = []
    for node in parents:
        chain, last_parent = get_ancestor_chain(node, parents)
        if last_parent is None:
            expected.append(
                (
                    node,
                    "rooted",
                    chain[-1],
                    len(chain) - 1,
                    "/".join(map(str, reversed(chain))),
                )
            )
        else:
            expected.append(
                (
                    node,
                    "cycle" if last_parent in parents else "orphan",
                    None,
                    None,
                    None,
                )
            )
    tree_df = table(
        [(node, parent, str(node)) for node, parent in parents.items()],
        "node int, parent int, label string",
    )
    assert_rows(hierarchy.resolve_paths(tree_df), expected)


@pytest.mark.parametrize("with_cycles", [True, False])
def test_subtree_sums_count_each_node_once(table, rng, with_cycles):
    parents = (
        generate_edge_case_hierarchy(rng)
        if with_cycles
        else {1: None, 2: 1, 3: 2, 4: 2, 5: 99}
    )
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents)[0], node))
    tree_df = table(
        [(node, parent, node) for node, parent in parents.items()],
        "node int, parent int, weight bigint",
    )
    assert_rows(hierarchy.sum_subtrees(tree_df, ["weight"]), list(expected.items()))


@pytest.mark.parametrize("tile_side", [4, 512])
def test_cooccurring_pairs_match_brute_force(table, rng, tile_side):
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [55, 30, 30, 30, 1, 1] + [3] * 60
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = table(
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket int, item int",
    )
    assert_rows(
        find_cooccurring_pairs(items_df, tile_side),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def haversine_km(a: tuple, b: tuple) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, event[1:3]) for event in (a, b))
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def generate_spatial_events(rng: random.Random) -> list[tuple]:
    """Generate event clusters at the equator, the antimeridian and a pole, plus duplicates differing only by ID."""
    locations = [(rng.gauss(0, 0.5), rng.gauss(0, 0.5)) for _ in range(200)]
    locations += [
        ((rng.gauss(180, 0.5) + 180) % 360 - 180, rng.gauss(-20, 0.3))
        for _ in range(120)
    ]
    locations += [
        (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, 0.4))) for _ in range(80)
    ]
    events = [
        (
            *location,
            rng.randrange(-8, 8) * 12 * HOUR + rng.choice([0, 0, 1]),
            rng.randrange(8, 14) / 2,
        )
        for location in locations
    ]
    return [
        (f"e{index}", *event) for index, event in enumerate(events + events[:1] * 30)
    ]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_weaker_subsequent_event_counts_match_brute_force(table, rng, crowd):
    events = generate_spatial_events(rng)
    expected = []
    for mainshock in (event for event in events if event[4] > 5):
        aftershock_mags = [
            e[4]
            for e in events
            if e[4] < mainshock[4]
            and 0 < e[3] - mainshock[3] <= 72 * HOUR
            and haversine_km(mainshock, e) <= 50
        ]
        expected.append(
            (
                mainshock[0],
                mainshock[4],
                len(aftershock_mags),
                max(aftershock_mags, default=None),
            )
        )
    assert_rows(
        count_weaker_subsequent_events(
            table(events, EVENT), "mag", 5, SearchRange(50, 1, 72 * HOUR, crowd)
        ),
        expected,
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_nearby_event_clusters_match_brute_force(table, rng, crowd):
    events = generate_spatial_events(rng)
    edges = [
        (a[0], b[0])
        for a, b in combinations(events, 2)
        if abs(a[3] - b[3]) <= 24 * HOUR and haversine_km(a, b) <= 25
    ]
    events += [
        ("nowhere", math.inf, 0.0, 0, 1.0),
        ("nowhere either", math.inf, 0.0, 0, 1.0),
    ]
    clusters = defaultdict(set)
    for event_id, component in to_sorted_rows(
        cluster_nearby_events(table(events, EVENT), 25, 24 * HOUR, crowd)
    ):
        clusters[component].add(event_id)
    assert set(map(frozenset, clusters.values())) == reference_components(
        [event[0] for event in events], edges
    )
