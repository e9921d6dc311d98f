"""Daily loads from the landing zone into the earthquake tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from weirhouse.functions.text import comma_segment
from weirhouse.functions.times import (
    from_epoch_millis,
    month_key,
    utc_timestamp_literal,
    truncate_to_seconds,
)
from weirhouse.operators.collapse import summed_rows
from weirhouse.operators.marks import HighWaterMark
from weirhouse.quakes.feed import (
    COORDINATES,
    extract_daily_features,
    is_strong,
    place_hash,
    read_responses,
)
from weirhouse.quakes.landing import LandingZone, get_response_date_range
from weirhouse.quakes.regions import read_region_lookup, with_region
from weirhouse.run_times import DEFAULT_FIRST_LOAD, DEFAULT_NOW
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.state import StateTable

_log = logging.getLogger(__name__)

_MEASURES_SCHEMA = "magnitude double, felt bigint, tsunami bigint, url string, longitude double, latitude double, depth double"


def _read_landed_events(zone: LandingZone, days: Sequence[date]) -> DataFrame:
    """Read features with their event time as `ts`. `load_date` is the event date, not the feed date."""
    features = zone.features(
        days, ["time", "place", "mag", "felt", "tsunami", "url", *COORDINATES]
    )
    ts = truncate_to_seconds(from_epoch_millis(col("time")))
    return features.withColumns(
        {"ts": ts, "load_date": to_date(ts), "magnitude": col("mag")}
    )


class QuakeDetails:
    """Detail table with one row per document feature, partitioned by feed date so that days can be reloaded."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"id string, ts timestamp, load_date date, {_MEASURES_SCHEMA}, place_hash string, updated_at timestamp"
        self.table = LakeTable(
            spark,
            path,
            f"{schema}, feed_date date",
            ["feed_date"],
            sort_by=["load_date", "id"],
        )

    def load(self, zone: LandingZone, days: Sequence[date], now: datetime) -> int:
        """Overwrite the partitions for the given days and return the number of rows written."""
        events = _read_landed_events(zone, days).withColumns(
            {"place_hash": place_hash(), "updated_at": utc_timestamp_literal(now)}
        )
        return self.table.replace_partitions(events, set(days) & set(zone.days())).rows

    def read(self) -> DataFrame:
        return self.table.read().drop("feed_date")


class StrongCounts:
    """Strong earthquake counts per place, partitioned by feed date so that reruns are idempotent."""

    FIELDS = ("mag", "place")

    def __init__(self, spark: SparkSession, path: str):
        self.table = LakeTable(
            spark,
            path,
            "place_hash string, count bigint, feed_date date",
            ["feed_date"],
        )

    def load(self, zone: LandingZone, days: Sequence[date]) -> None:
        """Compute and store counts for the given days from the landing zone."""
        self.store(zone.features(days, self.FIELDS), days)

    def store(self, features: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for the given days with counts computed from `features`."""
        strong_quakes = features.where(is_strong() & col("id").isNotNull())
        place_key = coalesce(place_hash(), lit("other")).alias("place_hash")
        self.table.replace_partitions(
            strong_quakes.groupBy("feed_date", place_key).count(), days
        )

    def read(self) -> DataFrame:
        return summed_rows(self.table.read().drop("feed_date"), ["place_hash"])


class RegionalQuakes:
    """Earthquakes with place and region, partitioned by month. Only dates after the latest stored one are appended."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"id string, ts timestamp, place string, region string, {_MEASURES_SCHEMA}, load_date date, month_key int"
        self.table = LakeTable(
            spark, path, schema, ["month_key"], sort_by=["load_date", "region"]
        )
        self._loaded = StateTable(
            spark, f"{path}/_loaded_days", "feed_date date, edition string"
        )

    def load(self, zone: LandingZone, lookup_dir: str) -> list[date]:
        """Append new earthquakes and return the days read. `lookup_dir` contains the region lookup table.

        A document's events past the high-water mark were already appended when it was last read, so only days
        that are new or changed since then are read, regardless of their age.
        """
        fingerprints = zone.editions()
        loaded_fingerprints = dict(self._loaded.read().collect())
        changed_days = sorted(
            day
            for day, fingerprint in fingerprints.items()
            if loaded_fingerprints.get(day) != fingerprint
        )
        if changed_days:
            self._append(zone, changed_days, lookup_dir)
            self._loaded.store(
                create_literal_df(
                    zone.spark, fingerprints.items(), self._loaded.schema
                ).coalesce(1)
            )
        return changed_days

    def _append(self, zone: LandingZone, days: Sequence[date], lookup_dir: str) -> None:
        new_events = HighWaterMark.of(self.table, "load_date").new_rows(
            _read_landed_events(zone, days)
        )
        enriched = with_region(new_events, read_region_lookup(zone.spark, lookup_dir))
        derived_cols = {
            "place": comma_segment(col("place"), 0),
            "month_key": month_key(col("load_date")),
        }
        self.table.append(enriched.withColumns(derived_cols))

    def read(self) -> DataFrame:
        return self.table.read().drop("month_key")


def quake_daily_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = DEFAULT_NOW.replace(hour=12, minute=15),
) -> DataFrame:
    """Land the recorded responses and flatten every day's documents into the detail table."""
    responses = read_responses(spark, data_dir)
    base_path = target or new_checkpoint_path(spark, "quake_details")
    zone = LandingZone(spark, f"{base_path}/documents")
    details = QuakeDetails(spark, f"{base_path}/details")
    zone.land(responses, *get_response_date_range(responses))
    rows_written = details.load(zone, zone.days(), now)
    _log.info("Saved %d earthquake rows in %s", rows_written, details.table.path)
    return details.read()


def quake_strong_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily counts of strong earthquakes per place and return the totals over all days."""
    responses = read_responses(spark, data_dir)
    counts = StrongCounts(spark, target or new_checkpoint_path(spark, "strong_counts"))
    counts.store(
        extract_daily_features(responses, StrongCounts.FIELDS),
        counts.table.days_stored(*get_response_date_range(responses)),
    )
    return counts.read()


def quake_region_enrichment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load: datetime = DEFAULT_FIRST_LOAD,
) -> DataFrame:
    """Load the regional table in two batches: documents dated before `first_load`, then the rest."""
    responses = read_responses(spark, data_dir)
    base_path = target or new_checkpoint_path(spark, "regional_quakes")
    zone = LandingZone(spark, f"{base_path}/documents")
    quakes = RegionalQuakes(spark, f"{base_path}/quakes")
    first, last = get_response_date_range(responses)
    for date_range in (
        (first, first_load.date() - timedelta(days=1)),
        (first_load.date(), last),
    ):
        zone.land(responses, *date_range)
        quakes.load(zone, data_dir)
    return quakes.read()
