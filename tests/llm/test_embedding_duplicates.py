import math

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import reference_component_ids
from tests.metrics import bytes_moved
from weirhouse.llm.binary_codes import Coder, normalize_rows
from weirhouse.llm.embedding_duplicates import find_embedding_duplicate_groups
from weirhouse.sources.tables import create_literal_df

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_estimates_are_unbiased_and_within_error_bounds(dimension):
    rng = np.random.default_rng(1)
    coder = Coder.seeded(0, dimension, bands=1, band_bits=1)
    left = normalize_rows(rng.normal(size=(1_000, dimension)))
    (left_codes, left_factors), (right_codes, right_factors) = map(
        coder.encode, (left, rotate_vectors(left, 0.95, rng))
    )
    products = coder.estimates(left_codes, left_factors, 0) * coder.estimates(
        right_codes, right_factors, 1
    )
    estimates = products.sum(axis=1)
    bounds = coder.error_bounds(left_factors, right_factors, 0.95, 1e-5).diagonal()
    assert estimates.mean() == pytest.approx(0.95, abs=0.005)
    assert (estimates + bounds >= 0.95).all() and bounds.max() < 0.3


def test_groups_match_brute_force_reference(spark, many_partitions):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.951, rng))
    cluster = rotate_vectors(
        base_vectors[[1] * 250], rng.uniform(0.95, 1, (250, 1)), rng
    )
    near_threshold = rotate_vectors(
        base_vectors, rng.uniform(0.945, 0.955, (400, 1)), rng
    )
    vectors = np.vstack(
        [base_vectors, near_threshold, *chain, cluster, cluster[[0] * 40]]
    )
    adjacency = vectors @ vectors.T >= 0.95
    group_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    expected = [
        (n, adjacency[n].sum() - 1, group_id, group_id == n)
        for n, group_id in group_ids.items()
    ]
    assert_rows(
        find_embedding_duplicate_groups(df, band_bits=8, block_rows=64), expected
    )


def test_dense_cluster_is_counted_exactly_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(200, 32)))
    border_vectors = rotate_vectors(
        base_vectors[[0] * 30], rng.uniform(0.94, 0.99, (30, 1)), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            border_vectors,
            rotate_vectors(base_vectors[[0] * 3_000], 0.998, rng),
            border_vectors[:3],
        ]
    )
    adjacency = vectors @ vectors.T >= 0.95
    group_ids = np.arange(len(vectors))
    while (
        group_ids
        != (
            min_neighbor_ids := np.where(adjacency, group_ids, len(group_ids)).min(
                axis=1
            )
        )
    ).any():
        group_ids = min_neighbor_ids
    expected = [
        (n, adjacency[n].sum() - 1, group_id, group_id == n)
        for n, group_id in enumerate(group_ids)
    ]
    df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    with bytes_moved(spark) as io_metrics:
        assert_rows(find_embedding_duplicate_groups(df, block_rows=64), expected)
    assert io_metrics["shuffled"] < 40 * vectors.nbytes


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, -0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300, 0.0]),
    ]
    rows += [(None, [5.0, 0.0]), (13, [1.0, 0.0, 0.0]), (14, [-1.0, 0.0])]
    df = create_literal_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS id", "4 AS kept"
    )
    singletons = [(n, 0, n, True) for n in (*range(8), 13, 14)]
    assert_rows(
        find_embedding_duplicate_groups(df),
        [*singletons, *[(n, 4, 10, n == 10) for n in (10, 10, 11, 12, None)]],
    )
    assert_rows(find_embedding_duplicate_groups(df.limit(0)), [])
