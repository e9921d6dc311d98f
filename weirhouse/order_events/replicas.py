"""Tables built from the CDC stream: a history of all row versions and a mutable current-state replica."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_first, to_date
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.logic import replace_values
from weirhouse.functions.times import (
    from_epoch_micros,
    from_epoch_millis,
    utc_timestamp_literal,
    truncate_to_seconds,
)
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.mutations import delete_first, update_where
from weirhouse.order_events.changes import (
    IMAGE_TYPE,
    LOG_ORDER,
    TOPIC,
    decode_envelopes,
    filter_keyed_envelopes,
    read_envelopes,
    deduplicate_envelopes,
)
from weirhouse.run_times import DEFAULT_NOW
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.state import MergeOnReadTable, StateTable
from weirhouse.streaming.logs import Topic
from weirhouse.streaming.runs import StreamRun, await_queries

# Order lifecycle transitions. Delivered and cancelled are terminal statuses.
NEXT_STATUS = {"created": "processing", "processing": "shipped", "shipped": "delivered"}


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id. Deletes remain as tombstones (null `after`) to supersede late arrivals."""
    return get_latest_rows(changes.select("id", *LOG_ORDER, "after"), ["id"], LOG_ORDER)


def _get_live_rows(latest_changes: DataFrame) -> DataFrame:
    ts = from_epoch_micros(col("after.ts")).alias("ts")
    return latest_changes.where("after IS NOT NULL").select(
        "id", "after.order_id", "after.status", ts, "kafka_offset"
    )


class VersionLake:
    """Lake table with the after image of every insert and update, partitioned by the date of the row's `ts`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "id bigint, order_id bigint, status string, ts_utc timestamp, event_date date"
        self.table = LakeTable(spark, path, schema, partition_by=["event_date"])

    def follow(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        images = (
            decode_envelopes(topic.subscribe(run.batch_messages))
            .where("after IS NOT NULL")
            .select("after.*")
        )
        ts = truncate_to_seconds(from_epoch_micros(col("ts")))
        return run.into_files(
            images.withColumns({"ts_utc": ts, "event_date": to_date(ts)}).drop("ts"),
            self.table,
        )


class Mirror:
    """Current-state replica of the source table. Changes are resolved by log position, never by arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"id bigint, kafka_offset bigint, kafka_partition int, after {IMAGE_TYPE}"
        )
        self.table = MergeOnReadTable(spark, path, schema, combine=_get_latest_changes)

    def follow(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        changes = filter_keyed_envelopes(
            decode_envelopes(topic.subscribe(run.batch_messages))
        )
        return run.into_merging_table(
            changes.select("id", *LOG_ORDER, "after"), self.table
        )

    def read(self) -> DataFrame:
        return _get_live_rows(self.table.read())


def advance_statuses(table: StateTable, condition: Column, now: datetime) -> DataFrame:
    """Advance the matching rows that have a next status, set their `ts` to `now` and flag them as `advanced`."""
    assignments = {
        "status": replace_values(col("status"), NEXT_STATUS),
        "ts": utc_timestamp_literal(now),
    }
    return table.rewrite(
        lambda df: update_where(
            df, condition & col("status").isin(*NEXT_STATUS), assignments, "advanced"
        )
    )


def delete_newest(table: StateTable) -> DataFrame:
    """Delete the single row with the latest `ts`. A null `ts` counts as newest; ties go to the highest id."""
    return table.rewrite(
        lambda df: delete_first(df, "id", [desc_nulls_first("ts"), desc("id")])
    )


def _get_or_create_state_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> StateTable:
    """Return the state table at `target`, bootstrapping it from the change log if it is new."""
    envelopes = read_envelopes(spark, data_dir)
    table = StateTable(
        spark,
        target or new_checkpoint_path(spark, TOPIC),
        "id bigint, order_id bigint, status string, ts timestamp",
    )
    if table.latest() is None:
        table.store(
            _get_live_rows(_get_latest_changes(filter_keyed_envelopes(envelopes))).drop(
                "kafka_offset"
            )
        )
    return table


def order_cdc_to_lake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all pending changes into the lake table of row versions and return its rows."""
    base_dir = target or new_checkpoint_path(spark, "order_versions")
    lake = VersionLake(spark, f"{base_dir}/versions")
    await_queries(
        lake.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{base_dir}/checkpoint"),
        )
    )
    return lake.table.read()


def order_cdc_mirror_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all pending inserts, updates and deletes into the replica and return its rows."""
    base_dir = target or new_checkpoint_path(spark, "order_mirror")
    replica = Mirror(spark, f"{base_dir}/rows")
    await_queries(
        replica.follow(
            Topic.archived(spark, data_dir, TOPIC),
            StreamRun.catch_up(f"{base_dir}/checkpoint"),
        )
    )
    return replica.read()


def order_events_as_of(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, days_ago: float = 7
) -> DataFrame:
    """Rebuild the table as of `days_ago` days before `now` from the change log. Replayed messages are ignored."""
    cutoff = utc_timestamp_literal(now - timedelta(days=days_ago))
    changes = filter_keyed_envelopes(read_envelopes(spark, data_dir)).where(
        from_epoch_millis(col("ts_ms")) <= cutoff
    )
    return _get_live_rows(
        _get_latest_changes(deduplicate_envelopes(changes, "id", "after"))
    )


def order_status_advance(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Advance the status of rows whose id is divisible by 5 and return the full updated table."""
    return advance_statuses(
        _get_or_create_state_table(spark, data_dir, target), col("id") % 5 == 0, now
    )


def order_event_delete_newest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the newest order event and return the full updated table."""
    return delete_newest(_get_or_create_state_table(spark, data_dir, target))
