"""Streaming results must match batch results regardless of how the input is batched, ordered or replayed."""

import json
import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import AUGUST_MS, UUIDS
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.tables import add_rows, write_tables
from weirhouse.functions.sql import strict_json
from weirhouse.jobs import JOBS
from weirhouse.listening.ingest import Deduplicator, EventTable
from weirhouse.listening.live import HourlyCounts, listening_sessions_stream
from weirhouse.listening.sql import CLICKSTREAM_TO_TABLE
from weirhouse.order_events.replicas import Mirror, order_cdc_mirror_stream
from weirhouse.streaming.logs import ArchivedLog, KafkaLog, Topic
from weirhouse.streaming.runs import StreamRun, await_queries

STREAMED_INPUTS = {
    "order_cdc_to_lake": ["topic_messages"],
    "order_cdc_mirror_stream": ["topic_messages"],
    "clickstream_to_table": ["topic_messages"],
    "clickstream_publish": ["topic_messages"],
    "clickstream_dedup_stream": ["topic_messages"],
    "clickstream_hourly_stream": ["topic_messages"],
    "listening_sessions_stream": ["topic_messages"],
    "product_sales_stream": ["raw_order_items"],
    "quake_alert_stream": ["quake_feed"],
    "card_activation_stream": ["card_statuses", "card_transactions"],
}
ARRIVAL_TIME = datetime(2024, 8, 1)


def delete_last_commit(target: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in target.glob("checkpoint/**/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_message(topic: str, offset: int, value: dict, partition: int = 0) -> tuple:
    return topic, partition, offset, ARRIVAL_TIME, None, json.dumps(value)


def test_small_batches_write_sorted_daily_partitions(spark, data_dirs, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"))
    run = StreamRun(str(tmp_path / "checkpoint"), batch_messages=1, until_drained=True)
    await_queries(
        table.follow(Topic.archived(spark, data_dirs["awkward"], "listening"), run)
    )
    assert_matches_sql(table.read(), CLICKSTREAM_TO_TABLE, data_dirs["awkward"])
    assert len(list(tmp_path.glob("events/kind=batch/*/event_date=2024-08-01"))) == 2
    for file in tmp_path.glob("events/*/*/*/part-*"):
        sort_keys = [
            tuple(row.values())
            for row in pq.read_table(
                file, columns=list(table.table.sort_by)
            ).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    add_rows(tmp_path, "topic_messages", [])
    replica = Mirror(spark, str(tmp_path / "mirror"))
    query = replica.follow(
        Topic.archived(spark, str(tmp_path), "t"),
        StreamRun(str(tmp_path / "checkpoint"), flush_seconds=0.1),
    )
    try:
        query.processAllAvailable()
        add_rows(
            tmp_path, "topic_messages", [make_message("t", 0, {"after": {"id": 1}})]
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(replica.read().select("id"), [(1,)])


def test_stream_respects_starting_offsets(spark, tmp_path):
    add_rows(
        tmp_path,
        "topic_messages",
        [
            make_message("t", n % 3, {"after": {"id": n}}, partition=n // 3)
            for n in range(6)
        ],
    )
    replica = Mirror(spark, str(tmp_path / "mirror"))
    log = ArchivedLog.in_folder(spark, str(tmp_path))
    await_queries(
        replica.follow(
            Topic(log, "t", start={0: 2}),
            StreamRun.catch_up(str(tmp_path / "checkpoint")),
        )
    )
    assert_rows(replica.read().select("id"), [(2,), (3,), (4,), (5,)])
    with pytest.raises(ValueError, match="no live end"):
        Topic(log, "t", start="latest").subscribe(None)


def test_late_insert_does_not_restore_deleted_row(spark, tmp_path):
    for offset, change in ((9, {"before": {"id": 1}}), (3, {"after": {"id": 1}})):
        add_rows(
            tmp_path, "topic_messages", [make_message("order_events", offset, change)]
        )
        replica = order_cdc_mirror_stream(
            spark, str(tmp_path), target=str(tmp_path / "target")
        )
    assert_rows(replica, [])


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_events(*minutes: int) -> list[tuple]:
        events = [
            {
                "event_params": {"user_id": UUIDS[0]},
                "event_timestamp_ms": {"ts_ms": AUGUST_MS + m * 60_000},
            }
            for m in minutes
        ]
        add_rows(
            tmp_path,
            "topic_messages",
            [make_message("listening", *record) for record in zip(minutes, events)],
        )
        return to_sorted_rows(
            listening_sessions_stream(
                spark, str(tmp_path), target=str(tmp_path / "target")
            )
        )

    assert len(ingest_events(0, 60)) == 2
    assert ingest_events(30) == [
        (UUIDS[0], datetime(2024, 8, 1), datetime(2024, 8, 1, 1), 3, 0)
    ]


@pytest.mark.parametrize("issue_comes_first", [True, False])
def test_activation_matches_across_midnight_in_either_arrival_order(
    spark, tmp_path, issue_comes_first
):
    # The card number is synthetic.
    issue = "card_statuses", ("выдана", "2024-07-31 23:50:00", "001", None, None, "f")
    transaction = "card_transactions", ("001", "5", "2024-08-01 00:20:00", None, "f")
    data_dir = write_tables(tmp_path / "data", {})
    for table, row in (
        (issue, transaction, issue) if issue_comes_first else (transaction, issue)
    ):
        add_rows(data_dir, table, [row])
        matches = JOBS["card_activation_stream"](
            spark, data_dir, target=f"{tmp_path}/target"
        )
    assert_rows(
        matches,
        [("001", datetime(2024, 7, 31, 23, 50), datetime(2024, 8, 1, 0, 20), 5)],
    )


def test_malformed_messages_go_to_dead_letter_table(spark, data_dirs, tmp_path):
    JOBS["clickstream_dedup_stream"](spark, data_dirs["awkward"], target=str(tmp_path))
    is_object = f"json_type({strict_json('msg_value')}) = 'OBJECT'"
    malformed_sql = f"FROM topic_messages WHERE kafka_topic = 'listening' AND ({is_object}) IS NOT TRUE"
    assert_matches_sql(
        Deduplicator(spark, str(tmp_path)).dead_letters.read(),
        malformed_sql,
        data_dirs["awkward"],
    )


def test_published_messages_can_feed_another_stream(spark, data_dirs, tmp_path):
    published_count = JOBS["clickstream_publish"](
        spark, data_dirs["awkward"], target=str(tmp_path)
    ).count()
    # Simulate an uncommitted file left behind by a lost publisher task.
    shutil.copy(
        max(tmp_path.glob("messages/part-*"), key=os.path.getsize),
        tmp_path / "messages" / "part-stray.parquet",
    )
    counts = HourlyCounts(spark, f"{tmp_path}/counts")
    published_log = ArchivedLog(spark, f"{tmp_path}/messages")
    await_queries(
        counts.follow(
            Topic(published_log, "listening"),
            StreamRun.catch_up(f"{tmp_path}/progress"),
        )
    )
    assert_rows(counts.read().groupBy().sum("event_count"), [(published_count,)])


def test_non_empty_target_rejects_new_checkpoint(spark, data_dirs, tmp_path):
    replica = Mirror(spark, f"{tmp_path}/mirror")
    topic = Topic.archived(spark, data_dirs["awkward"], "order_events")
    await_queries(replica.follow(topic, StreamRun.catch_up(f"{tmp_path}/checkpoint")))
    with pytest.raises(FileExistsError, match="no progress"):
        replica.follow(topic, StreamRun.catch_up(f"{tmp_path}/another"))


def test_query_failure_stops_other_queries(spark, data_dirs, tmp_path):
    def fail_batch(batch, batch_id):
        raise OSError("the disk is full")

    messages = Topic.archived(spark, data_dirs["awkward"], "other").subscribe(None)
    run = StreamRun(str(tmp_path))
    healthy_query = run.branch("healthy").each_batch(
        messages, lambda batch, batch_id: None, f"{tmp_path}/unused"
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_queries(
            healthy_query,
            run.branch("failing").each_batch(
                messages, fail_batch, f"{tmp_path}/unused"
            ),
        )
    assert not healthy_query.isActive


def test_kafka_source_options_include_topic_offsets_and_batch_size(spark):
    log = KafkaLog(spark, "broker.example:9092", {"kafka.security.protocol": "SSL"})
    assert log.source_options("t", {0: 5}, StreamRun("unused").batch_messages) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "t",
        "startingOffsets": '{"t": {"0": 5}}',
        "maxOffsetsPerTrigger": "1048576",
    }


def test_kafka_records_convert_to_archived_message_schema(spark, data_dirs):
    records = spark.sql(
        "SELECT binary('k') key, binary('ёж') value, 't' topic, 1 partition, 2L offset, timestamp'2024-08-01' timestamp"
    )
    messages = KafkaLog.as_messages(records)
    assert (
        messages.dtypes
        == ArchivedLog.in_folder(spark, data_dirs["empty"]).read().dtypes
    )
    assert_rows(messages, [("t", 1, 2, ARRIVAL_TIME, "k", "ёж")])
