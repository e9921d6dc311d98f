"""Land raw JSON responses from polled APIs, regardless of schema, keyed by source and poll time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    isnull,
    lit,
    md5,
    octet_length,
)

from weirhouse.functions.json import parse_json
from weirhouse.functions.logic import first_matching_name
from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.quakes.feed import read_responses
from weirhouse.run_times import DEFAULT_FIRST_LOAD
from weirhouse.storage.folders import new_checkpoint_path, scratch_folder
from weirhouse.storage.state import MergeOnReadTable


def _get_latest_payloads(payloads: DataFrame) -> DataFrame:
    return get_latest_rows(payloads, ["landing_key"], ["landing", "fetch_id"])


class PayloadStore:
    """A store of raw payloads under keys such as `api/weather/events_2024-08-01_12:00:00.json`.

    A key identifies a record rather than a file, since frequent polling would create millions of small files.
    Each batch writes only its own payloads, which are upserted by key.
    """

    def __init__(self, spark: SparkSession, base_path: str, prefix: str = "api"):
        payload_schema = "landing_key string, network string, fetch_id bigint, body string, landing int"
        failure_schema = "network string, fetch_id bigint, fetched_at timestamp_ntz, http_status int, reason string"
        self.spark = spark
        self.prefix = prefix
        self._payloads = MergeOnReadTable(
            spark, f"{base_path}/payloads", payload_schema, combine=_get_latest_payloads
        )
        self.failures = MergeOnReadTable(
            spark, f"{base_path}/failures", failure_schema, combine=DataFrame.distinct
        )

    def land(self, responses_df: DataFrame) -> None:
        """Store valid responses and record the rest in `failures`. The input is read only once.

        Each row has the queried `network`, an increasing `fetch_id`, `fetched_at`, `http_status` and `body`.
        """
        reasons = {
            "no_answer": isnull("http_status"),
            "error_status": col("http_status") >= 400,
            "invalid_json": ~col("is_json"),
        }
        poll_time = date_format("fetched_at", "yyyy-MM-dd_HH:mm:ss")
        key = concat(
            lit(f"{self.prefix}/"), "network", lit("/events_"), poll_time, lit(".json")
        )
        batch_id = (self._payloads.last_part() or 0) + 1
        with scratch_folder(self.spark) as scratch_dir:
            checked_df = parse_json(responses_df, "body").select(
                *responses_df.columns, first_matching_name(reasons).alias("reason")
            )
            checked_df = checkpoint_to_parquet(checked_df, f"{scratch_dir}/answers")
            valid_df = checked_df.where("reason IS NULL").select(
                key.alias("landing_key"), "network", "fetch_id", "body"
            )
            failed_df = checked_df.dropna(subset="reason").select(
                "network", "fetch_id", "fetched_at", "http_status", "reason"
            )
            run_concurrently(
                self.spark,
                lambda: self._payloads.merge(
                    valid_df.withColumn("landing", lit(batch_id)), batch_id
                ),
                lambda: self.failures.merge(failed_df, batch_id),
            )

    def read(self) -> DataFrame:
        return self._payloads.read().drop("landing")


def api_payload_landing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load: datetime = DEFAULT_FIRST_LOAD,
) -> DataFrame:
    """Land the responses recorded before `first_load`, then all of them, and list each payload's size and checksum."""
    responses_df = read_responses(spark, data_dir)
    store = PayloadStore(spark, target or new_checkpoint_path(spark, "payloads"))
    store.land(
        responses_df.where(col("fetched_at") < timestamp_ntz_literal(first_load))
    )
    store.land(responses_df)
    payload_bytes = octet_length("body").cast("bigint")
    return (
        store.read()
        .withColumns({"payload_bytes": payload_bytes, "payload_md5": md5("body")})
        .drop("body")
    )
