"""Streaming jobs that load listening events into a typed table, deduplicate them and republish them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    input_file_name,
    md5,
    split,
    struct,
    to_date,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.numbers import clamp_non_negative
from weirhouse.functions.text import is_ipv4, is_uuid, null_as_empty, uuid_or_nil
from weirhouse.functions.times import date_literal, from_epoch_millis
from weirhouse.listening.events import (
    EVENT_PARAMS,
    TOPIC,
    EventType,
    is_event_type,
    parse_messages,
    read_messages,
    parse_user_events,
    select_with_digest,
)
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.storage.compacting import CompactingTable
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.streaming.dedup import deduplicate_stream
from weirhouse.streaming.logs import MESSAGE_SCHEMA, ArchivedLog, Topic
from weirhouse.streaming.runs import StreamRun, await_queries

# Conversions that conform each field to the typed table's schema. Event type IDs are unsigned 16-bit integers.
_CONVERSIONS = {
    "event_type_id": lambda type_id: (clamp_non_negative(type_id) % 65536).cast("int"),
    "event_type": null_as_empty,
    "user_id": uuid_or_nil,
    "platform_token": null_as_empty,
    "ipv4": lambda address: when(is_ipv4(address), address),
    "country": null_as_empty,
    "uuid_track_current": uuid_or_nil,
    "uuid_track_prev": uuid_or_nil,
}


def parse_typed_events(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a typed row with its Kafka topic, partition and offset.

    Malformed messages are kept, and invalid fields are replaced with defaults.
    """
    return parse_messages(messages_df, *_CONVERSIONS).select(
        *[convert(col(name)).alias(name) for name, convert in _CONVERSIONS.items()],
        clamp_non_negative(col("ts_ms")).alias("ts"),
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
    )


def _with_event_date(events_df: DataFrame, millis_column: str) -> DataFrame:
    return events_df.withColumn(
        "event_date", to_date(from_epoch_millis(col(millis_column)))
    )


class EventTable:
    """Typed event table partitioned by date, with each file sorted by country, event type and user."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int | None = 360):
        schema = (
            "event_type_id int, event_type string, user_id string, platform_token string, ipv4 string, "
            "country string, uuid_track_current string, uuid_track_prev string, ts bigint, "
            "kafka_topic string, kafka_partition int, kafka_offset bigint, event_date date"
        )
        sort_columns = ["country", "event_type_id", "user_id"]
        self.table = CompactingTable(
            spark, path, schema, "event_date", sort_columns, compact_every
        )

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            _with_event_date(parse_typed_events(messages_df), "ts"), batch_id
        )

    def follow(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        return run.each_batch(
            topic.subscribe(run.batch_messages), self.append, self.table.path
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date", "batch_id")


class Deduplicator:
    """Writes the first occurrence of each parseable message to `events`, and malformed ones to `dead_letters`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "message_md5 string, event_type_id bigint, user_id string, ts_ms bigint, event_date date"
        self.events = CompactingTable(
            spark, f"{output_dir}/events", schema, "event_date", ["user_id", "ts_ms"]
        )
        self.dead_letters = LakeTable(
            spark, f"{output_dir}/dead_letters", MESSAGE_SCHEMA
        )

    def follow(
        self, topic: Topic, run: StreamRun
    ) -> tuple[StreamingQuery, StreamingQuery]:
        messages_df = topic.subscribe(run.batch_messages)
        parsed_df = parse_messages(messages_df, "event_type_id", "user_id").where(
            "readable"
        )
        events_df = select_with_digest(
            parsed_df,
            md5("msg_value").alias("message_md5"),
            "event_type_id",
            "user_id",
            "ts_ms",
        )
        malformed_df = (
            parse_messages(messages_df)
            .where("NOT readable")
            .select(*messages_df.columns)
        )
        deduplicated_df = _with_event_date(deduplicate_stream(events_df), "ts_ms")
        return (
            run.branch("events").each_batch(
                deduplicated_df, self.events.append, self.events.path
            ),
            run.branch("dead_letters").into_files(malformed_df, self.dead_letters),
        )


def encode_events(events_df: DataFrame) -> DataFrame:
    """Serialize events as compact JSON, omitting null fields.

    The message key is the source partition and offset, so consumers can detect redeliveries.
    """
    param_columns = [name for name in EVENT_PARAMS if name in events_df.columns]
    timestamps = struct(expr("ts_ms div 1000").alias("ts"), "ts_ms")
    payload = struct(
        struct(*param_columns).alias("event_params"),
        timestamps.alias("event_timestamp_ms"),
    )
    message_key = concat_ws(":", "kafka_partition", "kafka_offset")
    return events_df.select(
        message_key.alias("msg_key"), to_json(payload).alias("msg_value")
    )


def republish(source: Topic, destination: Topic, run: StreamRun) -> StreamingQuery:
    """Republish valid events to another topic with at-least-once delivery, keeping only known fields."""
    fields = [name for name in EVENT_PARAMS if name != "user_id"]
    return run.start(
        destination.publisher(
            encode_events(
                parse_user_events(source.subscribe(run.batch_messages), *fields)
            )
        )
    )


def clickstream_to_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all available messages into the typed table and return its contents."""
    output_dir = target or new_checkpoint_path(spark, "clickstream")
    table = EventTable(spark, f"{output_dir}/events")
    await_queries(
        table.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{output_dir}/checkpoint"),
        )
    )
    return table.read()


def clickstream_file_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_file: int = 1_048_576,
) -> DataFrame:
    """Load the typed table in one batch per arrival date, compact it, and report row and file counts per partition."""
    messages_df = ArchivedLog.in_folder(spark, data_dir).read(TOPIC)
    event_table = EventTable(
        spark,
        target or new_checkpoint_path(spark, "compacted_clicks"),
        compact_every=None,
    )

    def append_batch(day: date) -> None:
        event_table.append(
            messages_df.where(to_date("kafka_ts") == date_literal(day)), day.toordinal()
        )

    def aggregate_by_date(*aggregations: Column) -> DataFrame:
        events_df = event_table.table.read().withColumn("file", input_file_name())
        return checkpoint_to_parquet(
            events_df.groupBy(struct("event_date").alias("date")).agg(*aggregations)
        )

    map_concurrently(
        spark,
        append_batch,
        [
            day
            for (day,) in messages_df.select(to_date("kafka_ts")).distinct().collect()
        ],
    )
    stats_before_df = aggregate_by_date(count_distinct("file").alias("files_before"))
    event_table.table.compact(rows_per_file)
    stats_after_df = aggregate_by_date(
        count("*").alias("row_count"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        count_distinct("batch_id").alias("batches"),
        count_distinct("file").alias("files_after"),
    )
    return stats_after_df.join(stats_before_df, "date").select(
        "date.event_date",
        "row_count",
        "min_ts",
        "max_ts",
        "batches",
        "files_before",
        "files_after",
    )


def clickstream_dedup_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all available messages through the deduplicator and return the distinct events."""
    output_dir = target or new_checkpoint_path(spark, "deduplicated")
    deduplicator = Deduplicator(spark, output_dir)
    await_queries(
        *deduplicator.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{output_dir}/checkpoint"),
        )
    )
    return deduplicator.events.read().drop("event_date", "batch_id")


def clickstream_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all available events to a directory and return the messages with their source partition and offset."""
    output_dir = target or new_checkpoint_path(spark, "published")
    output_log = ArchivedLog(spark, f"{output_dir}/messages")
    run = StreamRun.catch_up(f"{output_dir}/checkpoint")
    await_queries(
        republish(Topic.archived(spark, data_dir, TOPIC), Topic(output_log, TOPIC), run)
    )
    key_parts = split("msg_key", ":")
    return output_log.read(TOPIC).select(
        key_parts[0].cast("int").alias("kafka_partition"),
        key_parts[1].cast("bigint").alias("kafka_offset"),
        col("msg_value").alias("message"),
    )


def clickstream_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed messages and invalid fields per arrival date and platform.

    The typed table hides these problems by silently filling in defaults.
    """
    validity_checks = {
        "bad_user": is_uuid(col("user_id")),
        "bad_address": is_ipv4(col("ipv4")),
        "bad_type": is_event_type(*EventType),
        "bad_time": col("ts_ms") > 0,
    }
    return (
        parse_messages(
            read_messages(spark, data_dir),
            "platform_token",
            "user_id",
            "ipv4",
            "event_type_id",
        )
        .groupBy(
            to_date("kafka_ts").alias("arrival_date"),
            null_as_empty(col("platform_token")).alias("platform_token"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(~col("readable")).alias("unreadable"),
            *[
                count_if(col("readable") & ~null_as_false(is_valid)).alias(name)
                for name, is_valid in validity_checks.items()
            ],
        )
    )
