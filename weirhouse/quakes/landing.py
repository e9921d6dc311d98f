"""Ingest the daily feed into a landing zone."""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    get_json_object,
    isnull,
    lit,
    pmod,
    regexp_extract,
    replace,
    rtrim,
    struct,
    to_json,
    unix_micros,
    url_encode,
    when,
)

from weirhouse.functions.json import parse_json
from weirhouse.functions.numbers import zero_if_null
from weirhouse.functions.times import (
    DATE_PATTERN,
    date_literal,
    parse_date,
    timestamp_ntz_literal,
)
from weirhouse.operators.calendar import explode_date_range
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.joins import skew_join
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.lineage import checkpoint_to_parquet, checkpoint_with_metrics
from weirhouse.quakes.feed import (
    DOCUMENT_KEY,
    document_type,
    flatten,
    parse_valid_responses,
    read_responses,
)
from weirhouse.run_times import DEFAULT_NOW
from weirhouse.sources.http import fetch_urls
from weirhouse.storage.cursors import LoadWatermarkTable
from weirhouse.storage.folders import glob_paths, new_checkpoint_path
from weirhouse.storage.lake import LakeTable

# Maps requests (`network`, `feed_date`) to responses, which add `fetch_id`, `http_status` and `body`.
ResponseSource = Callable[[DataFrame], DataFrame]

# The record separator of JSON text sequences. Unlike a line break, it cannot occur in valid JSON.
_RECORD_SEPARATOR = {"lineSep": "\x1e"}


def table_response_source(responses: DataFrame) -> ResponseSource:
    """Create a source that serves requests from a table of recorded responses."""
    return lambda requests: skew_join(responses, requests, DOCUMENT_KEY, "left_semi")


def file_response_source(
    spark: SparkSession, path: str, network: str
) -> ResponseSource:
    """Create a source for one network from single-document files with the feed date in the file name."""
    feed_date = parse_date(regexp_extract("_metadata.file_name", DATE_PATTERN, 0))
    modified_at = unix_micros("_metadata.file_modification_time")
    files = spark.read.text(path, wholetext=True).select(
        lit(network), feed_date, modified_at, lit(200), "value"
    )
    return table_response_source(
        files.toDF(*DOCUMENT_KEY, "fetch_id", "http_status", "body")
    )


def http_response_source(url_template: str, connections: int = 16) -> ResponseSource:
    """Create an HTTP source. In the template, `{network}` is the dataset and `{start}` to `{end}` spans one day."""

    def fetch_responses(requests: DataFrame) -> DataFrame:
        params = {
            "network": url_encode("network"),
            "start": col("feed_date"),
            "end": date_add("feed_date", 1),
        }
        url = lit(url_template)
        for name, value in params.items():
            url = replace(url, lit(f"{{{name}}}"), value.cast("string"))
        return fetch_urls(requests.withColumn("url", url), connections).withColumn(
            "fetch_id", lit(0)
        )

    return fetch_responses


class LandingZone:
    """Stores raw feed documents byte for byte, one per network and day.

    A file per document would create millions of small files once there are many networks. Instead, each day is
    hash-partitioned by network into up to `num_shards` directories of JSON files, with one
    `{"network": ..., "document": ...}` record per network. The shard count of an existing zone must not change.
    """

    def __init__(self, spark: SparkSession, path: str, num_shards: int = 4):
        self.spark = spark
        self.path = path
        self.shards = num_shards
        self._records = self._table("value string", "text")

    def _table(self, data_schema: str, file_format: str) -> LakeTable:
        schema = f"{data_schema}, feed_date date, shard int"
        partition_cols = ["feed_date", "shard"]
        return LakeTable(
            self.spark,
            self.path,
            schema,
            partition_cols,
            file_format=file_format,
            options=_RECORD_SEPARATOR,
        )

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        return self._records.days_stored(first, last)

    def editions(self) -> dict[date, str]:
        """Return a fingerprint per landed day that changes whenever a document lands for it. No files are opened."""
        files_by_day: dict[date, list[str]] = {}
        for path in glob_paths(self.spark, f"{self.path}/feed_date=*/shard=*/part-*"):
            day, _, relative_path = path.rpartition("feed_date=")[2].partition("/")
            files_by_day.setdefault(date.fromisoformat(day), []).append(relative_path)
        return {
            day: hashlib.sha256(" ".join(sorted(files)).encode()).hexdigest()
            for day, files in files_by_day.items()
        }

    def land(self, responses: DataFrame, first: date, last: date) -> None:
        """Upsert the latest valid response per network and day in the range, rewriting only the affected shards."""
        envelope = rtrim(to_json(struct("network")), lit("}"))
        record = concat(envelope, lit(',"document":'), "body", lit("}\n"))
        shard = pmod(F.hash("network"), lit(self.shards)).alias("shard")
        in_range = responses.where(
            col("feed_date").between(date_literal(first), date_literal(last))
        )
        records = parse_valid_responses(in_range).select(
            *DOCUMENT_KEY, "fetch_id", shard, record.alias("value")
        )
        if existing_days := self.days(first, last):
            # Partitions are overwritten in full, so include their existing records, ranked below any new response.
            partition_key = concat_ws("/", "feed_date", "shard")
            records, metrics = checkpoint_with_metrics(
                records, folders=collect_set(partition_key)
            )
            existing = self._records.read_partitions(existing_days).where(
                partition_key.isin(metrics["folders"])
            )
            records = records.unionByName(
                existing.withColumn("network", get_json_object("value", "$.network")),
                True,
            )
        self._records.replace_partitions(
            get_latest_rows(records, DOCUMENT_KEY, ["fetch_id"])
        )

    def documents(self, days: Iterable[date], fields: Sequence[str] = ()) -> DataFrame:
        """Read `network`, `feed_date` and `features` from the documents landed for the given days."""
        table = self._table(f"network string, document {document_type(fields)}", "json")
        return table.read_partitions(days).select(*DOCUMENT_KEY, "document.features")

    def features(self, days: Iterable[date], fields: Sequence[str]) -> DataFrame:
        return flatten(self.documents(days, fields), fields)


class FeedBackfill:
    """Backfills a landing zone, tracking a cursor per network and recording failed days."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.zone = LandingZone(spark, f"{base_path}/documents")
        self.cursors = LoadWatermarkTable(spark, f"{base_path}/cursors")
        self.failures = LakeTable(
            spark,
            f"{base_path}/failures",
            "network string, feed_date date, failed_at timestamp_ntz",
        )

    def run(
        self,
        source: ResponseSource,
        networks: DataFrame,
        first: date,
        last: date,
        now: datetime,
    ) -> DataFrame:
        """Fetch each `network` from its cursor, or from `first` if it has none, up to and including `last`.

        All days are requested in one batch. A failed day does not block later days, but the cursor stops just
        before it so that the next run retries it. Returns a run summary per network.
        """
        start_dates = self.cursors.start_dates(
            networks.select(col("network").alias("dataset")), first
        )
        requests = start_dates.select(
            col("dataset").alias("network"),
            explode_date_range(col("start_date"), date_literal(last)).alias(
                "feed_date"
            ),
        )
        earliest_date = min(first, self.cursors.earliest() or first)
        self.zone.land(source(requests), earliest_date, last)

        feature_count = zero_if_null(array_size("features")).alias("features")
        landed = self.zone.documents(self.zone.days(earliest_date, last)).select(
            *DOCUMENT_KEY, feature_count
        )
        daily_results = checkpoint_to_parquet(
            requests.join(landed, DOCUMENT_KEY, "left")
        )
        summary = self._summarize(daily_results)
        _, cursors = run_concurrently(
            self.spark,
            lambda: self.failures.append(
                daily_results.where("features IS NULL").withColumn(
                    "failed_at", timestamp_ntz_literal(now)
                )
            ),
            lambda: self.cursors.advance(
                summary.withColumnRenamed("network", "dataset"), now
            ),
        )
        return summary.drop("cursor_date").join(
            cursors.selectExpr("dataset AS network", "cursor_date"), "network"
        )

    @staticmethod
    def _summarize(daily_results: DataFrame) -> DataFrame:
        first_failure = F.min(when(isnull("features"), col("feed_date")))
        cursor_date = when(first_failure.isNull(), F.max("feed_date")).when(
            first_failure > F.min("feed_date"), date_sub(first_failure, 1)
        )
        return daily_results.groupBy("network").agg(
            count("features").alias("days_landed"),
            count_if(isnull("features")).alias("days_failed"),
            zero_if_null(F.sum("features")).alias("features"),
            cursor_date.alias("cursor_date"),
        )


def get_response_date_range(responses: DataFrame) -> tuple[date, date]:
    """Return the first and last requested dates, or a reversed (empty) range if there are no responses."""
    first, last = responses.agg(F.min("feed_date"), F.max("feed_date")).first()
    return (first, last) if first else (date.max, date.min)


def quake_feed_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill the landing zone from the recorded responses and report progress per network."""
    responses = read_responses(spark, data_dir)
    backfill = FeedBackfill(spark, target or new_checkpoint_path(spark, "quake_feed"))
    return backfill.run(
        table_response_source(responses),
        responses.select("network").distinct(),
        *get_response_date_range(responses),
        now,
    )


def quake_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request outcomes per network to distinguish flaky connections, rate limits and truncated bodies."""
    status = col("http_status")
    outcomes = {
        "good": (status == 200) & col("is_json"),
        "unreadable": (status == 200) & ~col("is_json"),
        "throttled": status == 429,
        "refused": ~status.isin(200, 429),
        "timed_out": status.isNull(),
    }
    responses = parse_json(read_responses(spark, data_dir), "body")
    return responses.groupBy("network").agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
