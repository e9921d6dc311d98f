"""Message logs backed by a Kafka cluster or a Parquet archive of Kafka messages.

Both expose `kafka_topic`, `kafka_partition`, `kafka_offset`, `kafka_ts`, `msg_key` and `msg_value`, so a job
runs unchanged on live and historical data.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from weirhouse.plans.concurrency import repartition_small_scan
from weirhouse.session import configure
from weirhouse.sources.tables import Schema, table_path
from weirhouse.storage import folders

MESSAGE_SCHEMA = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz, "
    "msg_key string, msg_value string"
)

# Starting offsets for a stream without a checkpoint: earliest, latest, or an explicit offset per partition.
StartPosition = Literal["earliest", "latest"] | Mapping[int, int]


class MessageLog(Protocol):
    def subscribe(
        self, topic: str, start: StartPosition, batch_size: int | None
    ) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def publisher(self, df: DataFrame, topic: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of `msg_key` and `msg_value` to the topic."""


def stream_files(
    spark: SparkSession, path: str, schema: Schema, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory. Each batch reads whole files (at least one) up to `max_batch_bytes`."""
    reader = configure(spark).readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log. Requires Spark's Kafka connector, which receives `options` unchanged."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(
        self, topic: str, start: StartPosition, batch_size: int | None
    ) -> dict[str, str]:
        offsets = start if isinstance(start, str) else json.dumps({topic: dict(start)})
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": offsets,
        }
        if batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**options, **self.options}

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Rename and decode the columns of Spark's Kafka source."""
        return records_df.select(
            col("topic").alias("kafka_topic"),
            col("partition").alias("kafka_partition"),
            col("offset").alias("kafka_offset"),
            col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
        )

    def subscribe(
        self, topic: str, start: StartPosition, batch_size: int | None
    ) -> DataFrame:
        reader = configure(self.spark).readStream.format("kafka")
        return self.as_messages(
            reader.options(**self.source_options(topic, start, batch_size)).load()
        )

    def publisher(self, df: DataFrame, topic: str) -> DataStreamWriter:
        records_df = df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": topic,
            **self.options,
        }
        return records_df.writeStream.format("kafka").options(**options)


@dataclass(frozen=True)
class ArchivedLog:
    """A Parquet-backed message log. Files are read whole, so `message_bytes` converts batch sizes to bytes."""

    spark: SparkSession
    path: str
    message_bytes: int = 64

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "ArchivedLog":
        """Return the log backed by the `topic_messages` table in `data_dir`."""
        return cls(spark, table_path(data_dir, "topic_messages"))

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the archived messages as a batch DataFrame, optionally filtered by topic."""
        df = configure(self.spark).read.schema(MESSAGE_SCHEMA).parquet(self.path)
        return df if topic is None else df.where(col("kafka_topic") == topic)

    def read_for_parsing(self, topic: str | None = None) -> DataFrame:
        """Read the archived messages, repartitioning a small archive so that parsing uses all cores."""
        return repartition_small_scan(self.read(topic), "kafka_offset")

    def subscribe(
        self, topic: str, start: StartPosition, batch_size: int | None
    ) -> DataFrame:
        if start == "latest":
            raise ValueError(
                "An archive has no live end to start from; give an offset per partition instead."
            )
        max_batch_bytes = batch_size and batch_size * self.message_bytes
        df = stream_files(self.spark, self.path, MESSAGE_SCHEMA, max_batch_bytes).where(
            col("kafka_topic") == topic
        )
        for partition, offset in ({} if start == "earliest" else start).items():
            df = df.where(
                (col("kafka_partition") != partition) | (col("kafka_offset") >= offset)
            )
        return repartition_small_scan(df, "kafka_offset", files=self.read())

    def publisher(self, df: DataFrame, topic: str) -> DataStreamWriter:
        """Return a writer for the archive. Partitions and offsets read as null, since only a broker assigns them."""
        sent_at = current_timestamp().cast("timestamp_ntz")
        records_df = df.select(
            lit(topic).alias("kafka_topic"),
            sent_at.alias("kafka_ts"),
            "msg_key",
            "msg_value",
        )
        return records_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class Topic:
    """A topic in a message log, with the starting offsets for new consumers."""

    log: MessageLog
    name: str
    start: StartPosition = "earliest"

    @classmethod
    def archived(cls, spark: SparkSession, data_dir: str, name: str) -> "Topic":
        """Return a topic from the message archive in `data_dir`, starting at the earliest offset."""
        return cls(ArchivedLog.in_folder(spark, data_dir), name)

    def subscribe(self, batch_size: int | None) -> DataFrame:
        return self.log.subscribe(self.name, self.start, batch_size)

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        return self.log.publisher(df, self.name)
