"""Parsing of listening events from batch or streaming messages."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from weirhouse.functions.hashing import digest
from weirhouse.functions.json import parse_json
from weirhouse.functions.text import is_uuid
from weirhouse.functions.times import from_epoch_millis
from weirhouse.streaming.logs import ArchivedLog

TOPIC = "listening"


class EventType(IntEnum):
    """Valid values of `event_type_id`."""

    PLAY = 1
    PAUSE = 2
    RESUME = 3
    SKIP_FORWARD = 4
    SKIP_BACK = 5
    ADD_TO_PLAYLIST = 6
    LIKE = 7
    UNLIKE = 8


# Schema of a message's `event_params`, with fields in serialization order.
EVENT_PARAMS = {
    "event_type_id": "bigint",
    "event_type": "string",
    "user_id": "string",
    "platform_token": "string",
    "ipv4": "string",
    "country": "string",
    "uuid_track": "string",
    "uuid_track_prev": "string",
    "uuid_track_current": "string",
    "uuid_playlist": "string",
    "uuid_track_like_status": "bigint",
}


def parse_messages(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Add a `readable` flag, the event time `ts_ms` and the raw values of the given fields (null if unavailable)."""
    params_schema = ", ".join(f"{name} {EVENT_PARAMS[name]}" for name in fields)
    message_schema = f"struct<event_params struct<{params_schema}>, event_timestamp_ms struct<ts_ms bigint>>"
    return parse_json(messages_df, "msg_value", message_schema).select(
        *messages_df.columns,
        col("is_object").alias("readable"),
        "doc.event_timestamp_ms.ts_ms",
        *[f"doc.event_params.{name}" for name in fields],
    )


def parse_user_events(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Return events with a positive timestamp and a valid UUID `user_id` (lowercased). Duplicates are kept."""
    parsed_df = parse_messages(messages_df, "user_id", *fields)
    return parsed_df.where((col("ts_ms") > 0) & is_uuid(col("user_id"))).withColumn(
        "user_id", lower("user_id")
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ArchivedLog.in_folder(spark, data_dir).read_for_parsing(TOPIC)


def select_with_digest(events_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and a `digest` of the full payload, so identical rows indicate duplicate messages."""
    return events_df.select(digest(col("msg_value")).alias("digest"), *columns)


def deduplicate_events(events_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by message digest and return the given columns. The payload itself is not shuffled."""
    return select_with_digest(events_df, *columns).distinct().drop("digest")


def is_event_type(*event_types: EventType) -> Column:
    return col("event_type_id").isin(*map(int, event_types))


def event_time() -> Column:
    return from_epoch_millis(col("ts_ms"))
