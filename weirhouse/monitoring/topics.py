"""Monitoring reports for all topics in the message log."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    bit_count,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
)

from weirhouse.functions.hashing import digest
from weirhouse.functions.json import parse_json
from weirhouse.functions.numbers import zero_if_null
from weirhouse.functions.times import epoch_millis, timestamp_ntz_literal
from weirhouse.listening.events import TOPIC as LISTENING
from weirhouse.operators.collapse import get_earliest_rows
from weirhouse.operators.quantiles import estimate_quantiles
from weirhouse.run_times import DEFAULT_NOW
from weirhouse.streaming.logs import ArchivedLog

_PARTITION_KEY = ["kafka_topic", "kafka_partition"]
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Captures keys and brackets. String values are matched without capturing so their contents are skipped.
_JSON_STRUCTURE = rf"({_JSON_STRING}(?=\s*:)|[{{}}\[\]])|{_JSON_STRING}"


def compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Return the offset range, missing offset count and gap count for each Kafka partition.

    Partitions may be heavily skewed, so offsets are packed into 64-bit bitmap words instead of being sorted,
    which also reduces shuffle size. Runs of consecutive offsets are counted per word, and a carry bit
    prevents double-counting runs that cross a word boundary.
    """
    bitmaps = messages.groupBy(
        *_PARTITION_KEY, shiftright("kafka_offset", 6).alias("word")
    ).agg(
        expr("bit_or(shiftleft(1L, int(kafka_offset & 63)))").alias("bits"),
        count("*").alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
    # A word with its highest bit set (a negative value) also emits a carry row for the next word.
    with_carry_rows = bitmaps.withColumn(
        "ahead", explode(sequence(lit(0), (col("bits") < 0).cast("int")))
    )
    word_stats = when(
        col("ahead") == 0, struct("bits", "messages", "first_offset", "last_offset")
    )
    merged_words = with_carry_rows.groupBy(
        *_PARTITION_KEY, col("word") + col("ahead")
    ).agg(F.max(word_stats).alias("own"), F.max("ahead").alias("carry"))
    partition_stats = merged_words.groupBy(*_PARTITION_KEY).agg(
        F.sum("own.messages").alias("messages"),
        F.min("own.first_offset").alias("first_offset"),
        F.max("own.last_offset").alias("last_offset"),
        F.sum(bit_count("own.bits")).alias("present"),
        expr("sum(bit_count(own.bits & ~(shiftleft(own.bits, 1) | carry)))").alias(
            "runs"
        ),
    )
    missing_count = col("last_offset") - col("first_offset") - col("present") + 1
    return partition_stats.withColumns(
        {"missing_offsets": missing_count, "gaps": col("runs") - 1}
    ).drop("present", "runs")


def count_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Count, per partition, messages whose payload duplicates an earlier message anywhere in the same topic."""
    order_cols = ["kafka_ts", "kafka_partition", "kafka_offset"]
    non_empty = messages.where(col("msg_value") != "").select(
        "kafka_topic", *order_cols, digest(col("msg_value")).alias("digest")
    )
    deduplicated = get_earliest_rows(non_empty, ["kafka_topic", "digest"], order_cols)
    deltas = non_empty.select(*_PARTITION_KEY, lit(1).alias("sign")).union(
        deduplicated.select(*_PARTITION_KEY, lit(-1))
    )
    return deltas.groupBy(*_PARTITION_KEY).agg(F.sum("sign").alias("resent"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every partition for missing offsets and duplicate messages."""
    messages = ArchivedLog.in_folder(spark, data_dir).read()
    audit = compute_offset_coverage(messages).join(
        count_duplicate_messages(messages), _PARTITION_KEY, "left"
    )
    return audit.withColumn("resent", zero_if_null("resent"))


def recent_message_failures(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    minutes: int = 60,
    k: int = 50,
) -> DataFrame:
    """Return the latest `k` messages from the last `minutes` minutes that are empty or not a JSON object."""
    messages = ArchivedLog.in_folder(spark, data_dir).read()
    recent = messages.where(
        col("kafka_ts") >= timestamp_ntz_literal(now - timedelta(minutes=minutes))
    )
    newest_first = [desc("kafka_ts"), *_PARTITION_KEY, "kafka_offset"]
    failures = (
        parse_json(recent, "msg_value")
        .where("NOT is_object")
        .orderBy(*newest_first)
        .limit(k)
    )
    return failures.select(
        row_number().over(Window.orderBy(*newest_first)).alias("failure_rank"),
        "kafka_ts",
        *_PARTITION_KEY,
        "kafka_offset",
        when(col("msg_value") != "", "invalid_json").otherwise("empty").alias("reason"),
        "msg_value",
    )


def message_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail latency from event time to broker arrival, per topic and day."""
    timestamp_schema = "struct<ts_ms bigint, event_timestamp_ms struct<ts_ms bigint>>"
    messages = parse_json(
        ArchivedLog.in_folder(spark, data_dir).read_for_parsing(),
        "msg_value",
        timestamp_schema,
    )
    is_listening = col("kafka_topic") == LISTENING
    event_time_ms = when(is_listening, col("doc.event_timestamp_ms.ts_ms")).otherwise(
        col("doc.ts_ms")
    )
    lags = messages.where(event_time_ms > 0).withColumns(
        {
            "arrival_date": to_date("kafka_ts"),
            "lag": epoch_millis(col("kafka_ts")) - event_time_ms,
        }
    )
    group_cols = ["kafka_topic", "arrival_date"]
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    exact_aggs = [count("*").alias("messages"), F.max("lag").alias("max_lag_ms")]
    return estimate_quantiles(lags, group_cols, "lag", quantiles, *exact_aggs).select(
        *group_cols, "messages", *quantiles, "max_lag_ms"
    )


def _extract_field_paths(structure: list[str]) -> list[str]:
    """Return the distinct field paths of a JSON value, given its key and bracket tokens."""
    paths, parent_stack, path = set(), [], ""
    for token in structure:
        if token in "{[":
            parent_stack.append(path)
            path += "[]" if token == "[" else ""
        elif token in "]}":
            path = parent_stack.pop()
        else:
            path = f"{parent_stack[-1]}.{json.loads(token).encode(errors='replace').decode()}"
            paths.add(path[1:])
    return sorted(paths)


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's JSON fields at any depth, with message counts and first and last seen dates.

    Loads use explicit schemas and ignore undeclared fields, so this report is where schema drift shows up. Fields
    are counted regardless of value, and paths inside arrays are written as `items[].price`. Messages are grouped
    by structure first, so paths are extracted once per group rather than once per message.
    """

    @arrow_udf("array<string>")
    def extract_paths(structures: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_field_paths, structures.to_pylist()), pa.list_(pa.string())
        )

    messages = parse_json(
        ArchivedLog.in_folder(spark, data_dir).read_for_parsing(), "msg_value"
    ).where("is_object")
    structure = array_remove(
        regexp_extract_all("msg_value", lit(_JSON_STRUCTURE), 1), ""
    )
    return (
        messages.groupBy(
            "kafka_topic",
            to_date("kafka_ts").alias("day"),
            structure.alias("structure"),
        )
        .count()
        .withColumn("field", explode(extract_paths("structure")))
        .groupBy("kafka_topic", "field")
        .agg(
            F.sum("count").alias("messages"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
