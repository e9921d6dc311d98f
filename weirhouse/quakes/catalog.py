"""A deduplicated earthquake catalog and spatiotemporal analysis of its events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.times import HOUR_MS, from_epoch_millis
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.joins import skew_join
from weirhouse.operators.proximity import (
    SearchRange,
    cluster_nearby_events,
    count_weaker_subsequent_events,
)
from weirhouse.quakes.feed import (
    COORDINATES,
    STRONG_MAGNITUDE,
    read_responses,
    extract_reported_features,
)
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import save_table


def get_latest_revisions(
    responses: DataFrame, fields: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest revision of each event, with any `extra_aggs` computed over all its reports."""
    reports = (
        extract_reported_features(responses, ["updated", *fields])
        .where("id IS NOT NULL")
        .drop("fetched_at")
    )
    return get_latest_rows(
        reports, ["id"], ["updated", "fetch_id", "position"], *extra_aggs
    )


def _get_located_events(responses: DataFrame, *extra_fields: str) -> DataFrame:
    fields = ["time", "longitude", "latitude", *extra_fields]
    return (
        get_latest_revisions(responses, fields)
        .select("id", *fields)
        .dropna()
        .withColumnRenamed("time", "time_ms")
    )


def quake_latest_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the catalog, including each event's report count and whether its magnitude was revised."""
    events = get_latest_revisions(
        read_responses(spark, data_dir),
        ["time", "place", "mag", *COORDINATES],
        count("*").alias("reports"),
        null_as_false(F.min("mag") < F.max("mag")).alias("revised"),
    )
    catalog = events.select(
        "id",
        from_epoch_millis(col("time")).alias("ts"),
        from_epoch_millis(col("updated")).alias("updated_at"),
        "place",
        col("mag").alias("magnitude"),
        *COORDINATES,
        "reports",
        "revised",
    )
    return save_table(catalog, target or new_checkpoint_path(spark, "quake_catalog"))


def quake_aftershock_counts(
    spark: SparkSession, data_dir: str, km: float = 50, hours: int = 72
) -> DataFrame:
    """Count the weaker events that follow each strong earthquake within the given distance and time."""
    events = _get_located_events(read_responses(spark, data_dir), "mag")
    counts = count_weaker_subsequent_events(
        events,
        "mag",
        STRONG_MAGNITUDE,
        SearchRange(km, min_ms=1, max_ms=hours * HOUR_MS),
    )
    return counts.toDF("id", "magnitude", "aftershocks", "max_aftershock")


def quake_sequences(
    spark: SparkSession, data_dir: str, km: float = 25, hours: int = 24
) -> DataFrame:
    """Cluster nearby earthquakes into sequences (connected components), each identified by its minimum id."""
    members = cluster_nearby_events(
        _get_located_events(read_responses(spark, data_dir)), km, hours * HOUR_MS
    )
    sequences = members.groupBy("component").agg(
        F.min("id").alias("sequence_id"), count("*").alias("sequence_size")
    )
    return skew_join(members, sequences, ["component"]).drop("component")
