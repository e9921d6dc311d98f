"""Resolve earthquake places to regions.

Most places have the format `9 km N of Town, Region`. Sea areas have no comma and need the `place_regions` lookup.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, md5

from weirhouse.functions.logic import replace_values
from weirhouse.functions.text import comma_segment, empty_as_null, normalize_text
from weirhouse.operators.joins import skew_join
from weirhouse.quakes.feed import (
    extract_daily_features,
    is_strong,
    place_hash,
    read_responses,
)
from weirhouse.sources.tables import read_table

# Maps region aliases used by the feed to their canonical names.
REGION_ALIASES = {"Velmorath Earthquake": "Velmorath"}


def read_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        data_dir,
        "place_regions",
        "place_pattern string, region string, place_hash string",
    )


def _parse_region(place_col: str) -> Column:
    return comma_segment(col(place_col), 1)


def _deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep one region per hash so that patterns sharing a hash cannot cause join fan-out."""
    return (
        lookup.where("region IS NOT NULL")
        .groupBy("place_hash")
        .agg(F.min("region").alias("region"))
    )


def with_region(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add `region` by looking up the full `place`, falling back to the region parsed from its text."""
    joined = skew_join(
        features.withColumn("place_hash", place_hash()),
        _deduplicate_lookup(lookup),
        ["place_hash"],
        "left",
    )
    return joined.select(
        *features.columns, coalesce("region", _parse_region("place")).alias("region")
    )


def quake_strong_by_region(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = REGION_ALIASES
) -> DataFrame:
    """Aggregate strong earthquakes by the region parsed from `place`, defaulting to `other`."""
    features = extract_daily_features(
        read_responses(spark, data_dir), ["mag", "place", "tsunami"]
    )
    region = replace_values(
        coalesce(empty_as_null(_parse_region("place")), lit("other")), aliases
    )
    return (
        features.where(is_strong() & col("id").isNotNull())
        .groupBy(region.alias("region"))
        .agg(
            count("*").alias("quakes"),
            count_if(col("tsunami") == 1).alias("tsunami_quakes"),
            F.max("mag").alias("max_magnitude"),
        )
    )


def quake_unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places with no lookup match and no parsable region, as candidates to add to the lookup table."""
    features = extract_daily_features(read_responses(spark, data_dir), ["place"])
    places = features.groupBy(normalize_text(col("place")).alias("place_key")).agg(
        md5("place_key").alias("place_hash"),
        count("*").alias("quakes"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )
    unparsed_places = places.where(
        (col("place_key") != "") & empty_as_null(_parse_region("place_key")).isNull()
    )
    lookup = _deduplicate_lookup(read_region_lookup(spark, data_dir))
    return unparsed_places.join(lookup, "place_hash", "left_anti").select(
        *places.columns
    )
