"""Raise one alert per strong earthquake from the stream of feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.collapse import get_earliest_rows
from weirhouse.quakes.feed import RESPONSE_SCHEMA, is_strong, extract_reported_features
from weirhouse.quakes.regions import read_region_lookup, with_region
from weirhouse.sources.tables import table_path
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.state import MergeOnReadTable
from weirhouse.streaming.logs import stream_files
from weirhouse.streaming.runs import StreamRun, await_queries


def _get_first_reports(reports: DataFrame) -> DataFrame:
    return get_earliest_rows(reports, ["id"], ["reported"])


class QuakeAlerts:
    """Alerts based on the first report that classified each earthquake as strong. Later revisions are ignored."""

    def __init__(self, spark: SparkSession, path: str, region_lookup: DataFrame):
        schema = (
            "id string, reported struct<fetch_id bigint, position int>, alerted_at timestamp_ntz, "
            "magnitude double, region string"
        )
        self.table = MergeOnReadTable(spark, path, schema, combine=_get_first_reports)
        self._lookup = region_lookup

    def follow(self, responses: DataFrame, run: StreamRun) -> StreamingQuery:
        """Upsert alerts that are new or come from an earlier response than the stored alert.

        Spark's keyed state holds each earthquake's first report and its batch timestamp, which is stable across
        replays. Each micro-batch therefore looks up only its own earthquakes and never reads the stored alerts.
        """
        strong_quakes = extract_reported_features(responses, ["mag", "place"]).where(
            is_strong() & col("id").isNotNull()
        )
        reports = strong_quakes.select(
            "id",
            struct("fetch_id", "position").alias("reported"),
            current_timestamp().alias("batch_time"),
            col("fetched_at").alias("alerted_at"),
            col("mag").alias("magnitude"),
            "place",
        )
        first_reports = get_earliest_rows(
            reports,
            ["id"],
            ["reported", "batch_time"],
            F.max("batch_time").alias("last_seen"),
        )
        return run.each_batch(
            first_reports.where("batch_time = last_seen"), self._raise, self.table.path
        )

    def _raise(self, alerts: DataFrame, batch_id: int) -> None:
        self.table.merge(
            with_region(alerts, self._lookup).drop("place", "batch_time", "last_seen"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("reported")


def quake_alert_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the alert stream over all pending responses and return every alert raised so far."""
    base_dir = target or new_checkpoint_path(spark, "quake_alerts")
    alerts = QuakeAlerts(
        spark, f"{base_dir}/alerts", read_region_lookup(spark, data_dir)
    )
    responses = stream_files(spark, table_path(data_dir, "quake_feed"), RESPONSE_SCHEMA)
    await_queries(
        alerts.follow(responses, StreamRun.catch_up(f"{base_dir}/checkpoint"))
    )
    return alerts.read()
