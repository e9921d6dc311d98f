"""Streaming hourly counts and sessionization. Neither uses a watermark, so late events are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.text import null_as_empty
from weirhouse.functions.times import MINUTE_MS, from_epoch_millis
from weirhouse.listening.events import (
    TOPIC,
    EventType,
    event_time,
    is_event_type,
    parse_messages,
    parse_user_events,
    select_with_digest,
)
from weirhouse.operators.collapse import summed_rows
from weirhouse.operators.sessions import merge_spans
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.state import MergeOnReadTable
from weirhouse.streaming.dedup import deduplicate_stream
from weirhouse.streaming.logs import Topic
from weirhouse.streaming.runs import StreamRun, await_queries


class HourlyCounts:
    """Total and late message counts by event-time hour, country and event type. Late means delayed over an hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour_start timestamp, country string, event_type string, event_count bigint, late_count bigint"
        self.table = MergeOnReadTable(
            spark,
            path,
            schema,
            partial(summed_rows, keys=["hour_start", "country", "event_type"]),
        )

    def follow(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        events_df = parse_messages(
            topic.subscribe(run.batch_messages), "country", "event_type"
        ).where("ts_ms > 0")
        is_late = col("kafka_ts").cast("timestamp") > event_time() + expr(
            "INTERVAL 1 HOUR"
        )
        increments_df = events_df.select(
            date_trunc("hour", event_time()).alias("hour_start"),
            *[
                null_as_empty(col(name)).alias(name)
                for name in ("country", "event_type")
            ],
            lit(1).alias("event_count"),
            null_as_false(is_late).cast("int").alias("late_count"),
        )
        return run.into_merging_table(increments_df, self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class ListeningSessions:
    """Per-user sessions of consecutive events at most `gap_ms` apart. A late event may merge two sessions."""

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = 30 * MINUTE_MS):
        schema = "user_id string, start_ms bigint, end_ms bigint, event_count bigint, plays bigint"
        self.table = MergeOnReadTable(
            spark, path, schema, partial(merge_spans, keys=["user_id"], gap_ms=gap_ms)
        )

    def follow(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        events_df = parse_user_events(
            topic.subscribe(run.batch_messages), "event_type_id"
        )
        play_count = (
            null_as_false(is_event_type(EventType.PLAY)).cast("int").alias("plays")
        )
        deduplicated_df = deduplicate_stream(
            select_with_digest(events_df, "user_id", "ts_ms", play_count)
        )
        spans_df = deduplicated_df.selectExpr(
            "user_id",
            "ts_ms AS start_ms",
            "ts_ms AS end_ms",
            "1 AS event_count",
            "plays",
        )
        return run.into_merging_table(spans_df, self.table)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id",
            from_epoch_millis(col("start_ms")).alias("session_start"),
            from_epoch_millis(col("end_ms")).alias("session_end"),
            "event_count",
            "plays",
        )


def clickstream_hourly_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all available messages into the hourly counts table and return its contents."""
    output_dir = target or new_checkpoint_path(spark, "hourly_counts")
    counts = HourlyCounts(spark, f"{output_dir}/counts")
    await_queries(
        counts.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{output_dir}/checkpoint"),
        )
    )
    return counts.read()


def listening_sessions_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all available events into the sessions table and return all sessions, including open ones."""
    output_dir = target or new_checkpoint_path(spark, "sessions")
    sessions = ListeningSessions(spark, f"{output_dir}/sessions")
    await_queries(
        sessions.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{output_dir}/checkpoint"),
        )
    )
    return sessions.read()
