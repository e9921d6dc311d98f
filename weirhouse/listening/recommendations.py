"""Track recommendations based on popularity within clusters of similar listeners.

User embeddings are initialized randomly and smoothed toward users who played the same tracks (random-projection
embedding; Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
K-means then assigns users to taste clusters. Every step is linear in the number of plays: no track or user
pairs are generated, and no user is scored against the whole catalog.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    to_date,
)

from weirhouse.listening.events import event_time, read_messages, parse_user_events
from weirhouse.listening.tracks import filter_plays
from weirhouse.operators.clustering import assign_clusters
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import number_rows
from weirhouse.operators.ranking import top_k_per_group
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.run_times import DEFAULT_TRAINING_END

_EMBEDDING_COLUMNS = [f"axis_{index}" for index in range(16)]
_SMOOTHING_STEPS = 3
# Embeddings are fixed-point integers in units of 1/_FIXED_POINT_SCALE, so sums do not depend on row order.
_FIXED_POINT_SCALE = 10_000
# Shrink each track embedding toward zero as if it had this many extra listeners with zero vectors.
_DAMPING = 2
# Distribute a very active user's candidate ranks across tasks in chunks of this size to limit skew.
_STRETCH = 1_000


def _smooth_embeddings(
    interactions_df: DataFrame, listener_embeddings_df: DataFrame
) -> DataFrame:
    """Embed each track as the damped mean of its listeners, then each user as the normalized sum of their tracks."""
    tracks_df = listener_embeddings_df.groupBy("track").agg(
        *[
            expr(f"sum({dim}) div (count(*) + {_DAMPING})").alias(dim)
            for dim in _EMBEDDING_COLUMNS
        ]
    )
    users_df = (
        skew_join(interactions_df, tracks_df, ["track"])
        .groupBy("user_id")
        .agg(
            count("*").alias("tracks_heard"),
            *[F.sum(dim).cast("double").alias(dim) for dim in _EMBEDDING_COLUMNS],
        )
    )
    l2_norm = sqrt(reduce(add, [col(dim) ** 2 for dim in _EMBEDDING_COLUMNS]))
    with_scale_df = users_df.withColumn(
        "scale", _FIXED_POINT_SCALE / greatest(l2_norm, lit(1.0))
    )
    return with_scale_df.selectExpr(
        "user_id",
        "tracks_heard",
        *[f"bigint({dim} * scale) AS {dim}" for dim in _EMBEDDING_COLUMNS],
    )


def cluster_users_by_taste(interactions_df: DataFrame, num_clusters: int) -> DataFrame:
    """Return each `user_id` with its `tracks_heard` count and a `taste` cluster ID from 0 to `num_clusters` - 1."""
    init_exprs = [
        f"IF(xxhash64(user_id, '{dim}') < 0, -{_FIXED_POINT_SCALE}, {_FIXED_POINT_SCALE}) AS {dim}"
        for dim in _EMBEDDING_COLUMNS
    ]
    users_df = _smooth_embeddings(
        interactions_df, interactions_df.selectExpr("track", *init_exprs)
    )
    for _ in range(_SMOOTHING_STEPS - 1):
        users_df = _smooth_embeddings(
            interactions_df, skew_join(interactions_df, users_df, ["user_id"])
        )
    embeddings_df = checkpoint_to_parquet(
        users_df.select(
            "user_id", "tracks_heard", array(*_EMBEDDING_COLUMNS).alias("position")
        )
    )
    return assign_clusters(embeddings_df, "user_id", "position", num_clusters, "taste")


def _rank_tracks_per_cluster(
    interactions_df: DataFrame, users_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each track's `score` and rank (`place`) per cluster, by in-cluster listeners, then total listeners."""
    listeners_per_cluster = array(
        *[count_if(col("taste") == cluster_id) for cluster_id in range(num_clusters)]
    )
    # The fraction stays below 1, so it only breaks ties between tracks with the same in-cluster listener count.
    score = col("fans") + col("listeners") / (col("listeners") + 1)
    scored_df = (
        skew_join(interactions_df, users_df, ["user_id"])
        .groupBy("track")
        .agg(listeners_per_cluster.alias("fans"), count("*").alias("listeners"))
        .select("track", "listeners", posexplode("fans").alias("taste", "fans"))
        .select("taste", "track", score.alias("score"), (-score).alias("best_first"))
    )
    # Every cluster ranks the same number of tracks, so per-cluster ranks follow from a single global row number.
    numbered_df = number_rows(
        scored_df, ["taste", "best_first", "track"], "number", first=0
    )
    num_tracks = max(numbered_df.count() // num_clusters, 1)
    return numbered_df.select(
        "taste", (col("number") % num_tracks).alias("place"), "track", "score"
    )


def _explode_candidate_ranks(users_df: DataFrame, k: int) -> DataFrame:
    """Generate a row for each of a user's top `tracks_heard` + k ranks, enough to include k unplayed tracks."""
    max_rank = col("tracks_heard") + k - 1
    chunk_starts = sequence(lit(0), max_rank, lit(_STRETCH))
    chunks_df = users_df.withColumn("first", explode(chunk_starts)).hint(
        "rebalance", "user_id", "first"
    )
    ranks = sequence("first", least(col("first") + _STRETCH - 1, max_rank))
    return chunks_df.select("user_id", "taste", explode(ranks).alias("place"))


def recommend(plays_df: DataFrame, k: int = 10, num_clusters: int = 16) -> DataFrame:
    """Return each user's top `k` unplayed tracks, or all if fewer remain, given (`user_id`, `track`) rows."""
    interactions_df = checkpoint_to_parquet(
        plays_df.select("user_id", "track").distinct()
    )
    users_df = checkpoint_to_parquet(
        cluster_users_by_taste(interactions_df, num_clusters)
    )
    candidates_df = skew_join(
        _explode_candidate_ranks(users_df, k),
        _rank_tracks_per_cluster(interactions_df, users_df, num_clusters),
        ["taste", "place"],
    )
    top_k_df = top_k_per_group(
        candidates_df.join(interactions_df, ["user_id", "track"], "left_anti"),
        ["user_id"],
        ["place"],
        k,
        "list_rank",
    )
    return top_k_df.select("user_id", "list_rank", "track", "score")


def track_recommendations(
    spark: SparkSession, data_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on plays before `training_end` and recommend up to ten unplayed tracks to each user in that data."""
    plays_df = filter_plays(
        parse_user_events(read_messages(spark, data_dir), "event_type_id", "uuid_track")
    )
    return recommend(plays_df.where(to_date(event_time()) < lit(training_end)))
