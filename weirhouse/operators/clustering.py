"""Deterministic k-means clustering, independent of partitioning and row order.

Initial centroids are sampled from all rows, using key hashes as the source of randomness. Features are integers, so
their sums do not depend on the order in which tasks add them.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    try_divide,
    xxhash64,
)

_NUM_INITS = 3
_HASH_RANGE = 1 << 52


def _nearest(features_col: str, centres: np.ndarray) -> Column:
    """Return a struct of the squared distance to the nearest centroid (`gap`) and its index (`number`)."""
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})"
        for centre in centres.tolist()
    )
    sq_distance_sql = f"aggregate(zip_with(c, `{features_col}`, (x, y) -> (x - y) * (x - y)), 0D, (total, term) -> total + term)"
    return expr(
        f"array_min(transform(array({centres_sql}), (c, number) -> struct({sq_distance_sql} AS gap, number AS number)))"
    )


def _init_centroids(df: DataFrame, key: str, features_col: str, k: int) -> np.ndarray:
    """Seed each run with k-means++ over all rows, picking k centroids unless there are fewer distinct points."""

    def sample_centroid(run_index: int, centres: list[list[int]]) -> Column:
        # Weighted sampling: each exponential variate is the minimum with probability proportional to its rate.
        rate = (
            _nearest(features_col, np.array(centres, float))["gap"]
            if centres
            else lit(1.0)
        )
        key_hash = pmod(
            xxhash64(key, lit(run_index), lit(len(centres))), lit(_HASH_RANGE)
        )
        variate = coalesce(
            try_divide(-log((key_hash + 0.5) / _HASH_RANGE), rate), lit(np.inf)
        )
        return F.min(struct(variate.alias("wait"), col(features_col).alias("point")))

    centres_by_run: list[list[list[int]]] = [[] for _ in range(_NUM_INITS)]
    for _ in range(k):
        [samples] = df.agg(
            *[
                sample_centroid(run_index, centres)
                for run_index, centres in enumerate(centres_by_run)
            ]
        ).collect()
        if samples[0] is None or samples[0].wait == np.inf:
            break
        for centres, sample in zip(centres_by_run, samples):
            centres.append(sample.point)
    return np.array(centres_by_run, float)


def _update_centroids(
    df: DataFrame, features_col: str, centres_by_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one iteration of Lloyd's algorithm to each run and return the updated centroids and cluster sizes."""
    cluster_ids = array(
        *[_nearest(features_col, centres)["number"] for centres in centres_by_run]
    )
    means = array(
        *[
            F.sum(col("point")[axis]) / count("*")
            for axis in range(centres_by_run.shape[2])
        ]
    )
    assignments = df.select(
        col(features_col).alias("point"),
        posexplode(cluster_ids).alias("start", "number"),
    )
    new_centres = centres_by_run.copy()
    sizes = np.zeros(centres_by_run.shape[:2])
    for run_index, cluster_id, mean, size in (
        assignments.groupBy("start", "number").agg(means, count("*")).collect()
    ):
        new_centres[run_index, cluster_id], sizes[run_index, cluster_id] = mean, size
    return new_centres, sizes


def _explained_variance(centres: np.ndarray, sizes: np.ndarray) -> float:
    """Return the between-cluster variance. A higher value means lower within-cluster variance."""
    return np.average(
        ((centres - np.average(centres, axis=0, weights=sizes)) ** 2).sum(axis=1),
        weights=sizes,
    )


def assign_clusters(
    df: DataFrame,
    key: str,
    features_col: str,
    k: int,
    cluster_col: str,
    max_iter: int = 10,
) -> DataFrame:
    """Replace the integer array `features_col` with `cluster_col`, a cluster ID from 0 to k - 1.

    Three runs are initialized and fitted on all rows, and the best is used. Fitting stops after `max_iter`
    iterations, or once no centroid moves by more than 1% of the best run's between-cluster standard deviation.
    `key` must be unique. The input is scanned once for each of the k centroids, and once per iteration.
    """
    centres_by_run = _init_centroids(df, key, features_col, k)
    best_run = 0
    if not centres_by_run.size:
        return df.withColumn(cluster_col, lit(0)).drop(features_col)
    for _ in range(max_iter):
        prev_centres = centres_by_run
        centres_by_run, sizes = _update_centroids(df, features_col, prev_centres)
        explained_variances = list(map(_explained_variance, centres_by_run, sizes))
        best_run = np.argmax(explained_variances)
        if ((centres_by_run - prev_centres) ** 2).sum(
            axis=2
        ).max() <= 1e-4 * explained_variances[best_run]:
            break
    return df.withColumn(
        cluster_col, _nearest(features_col, centres_by_run[best_run])["number"]
    ).drop(features_col)
