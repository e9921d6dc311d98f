"""CDC envelope decoding. Functions support both batch and streaming DataFrames unless noted otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from weirhouse.functions.hashing import digest
from weirhouse.functions.json import parse_json
from weirhouse.functions.times import from_epoch_micros, from_epoch_millis
from weirhouse.operators.collapse import get_earliest_rows
from weirhouse.streaming.logs import ArchivedLog

TOPIC = "order_events"

# The topic is keyed by row id, so a row's changes are in one partition, ordered by offset.
LOG_ORDER = ["kafka_offset", "kafka_partition"]

# Row image schema. Its `ts` is in epoch microseconds, whereas the envelope's `ts_ms` is in milliseconds.
IMAGE_TYPE = "struct<id bigint, order_id bigint, status string, ts bigint>"
IMAGE_FIELDS = ("id", "order_id", "status", "ts")


def decode_envelopes(messages: DataFrame, image_type: str = IMAGE_TYPE) -> DataFrame:
    """Add a `readable` flag and the `before`, `after`, `op` and `ts_ms` fields (null for malformed messages)."""
    envelope_schema = (
        f"struct<before {image_type}, after {image_type}, op string, ts_ms bigint>"
    )
    parsed = parse_json(messages, "msg_value", envelope_schema)
    return parsed.select(*messages.columns, col("is_object").alias("readable"), "doc.*")


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_envelopes(
        ArchivedLog.in_folder(spark, data_dir).read_for_parsing(TOPIC)
    )


def filter_keyed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add the changed row's `id` and drop envelopes that have none."""
    return envelopes.withColumn("id", coalesce("after.id", "before.id")).where(
        "id IS NOT NULL"
    )


def deduplicate_envelopes(envelopes: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by payload, returning the log position and given columns of the first occurrence. Batch only."""
    projected = envelopes.select(
        digest(col("msg_value")).alias("digest"), *LOG_ORDER, *columns
    )
    return get_earliest_rows(projected, ["digest"], LOG_ORDER).drop("digest")


def order_cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every message, including deletes and malformed ones, into an audit row with both row images."""
    image = coalesce("after", "before")
    return read_envelopes(spark, data_dir).select(
        "kafka_partition",
        "kafka_offset",
        "readable",
        "op",
        from_epoch_millis(col("ts_ms")).alias("changed_at"),
        image["id"].alias("id"),
        image["order_id"].alias("order_id"),
        col("before.status").alias("status_before"),
        col("after.status").alias("status_after"),
        from_epoch_micros(col("before.ts")).alias("ts_before"),
        from_epoch_micros(col("after.ts")).alias("ts_after"),
    )
