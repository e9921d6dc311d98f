"""Helpers for running streaming queries that resume from checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.storage import folders
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.state import MergeOnReadTable


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    A micro-batch is triggered every `flush_seconds` and reads up to `batch_messages` messages, or all available
    if that is None. With `until_drained`, batches run back to back and the query stops once the backlog is
    processed. `name` identifies the query in Spark's progress reports.
    """

    checkpoint: str
    flush_seconds: float = 10
    batch_messages: int | None = 1_048_576
    until_drained: bool = False
    name: str | None = None

    @classmethod
    def catch_up(cls, checkpoint: str) -> "StreamRun":
        """Return a run that processes the entire backlog with no batch size limit, then stops."""
        return cls(checkpoint, batch_messages=None, until_drained=True)

    def branch(self, name: str) -> "StreamRun":
        """Copy these settings for one of several queries, since each query needs its own checkpoint."""
        return replace(
            self,
            checkpoint=f"{self.checkpoint}/{name}",
            name=self.name and f"{self.name} {name}",
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.name:
            writer = writer.queryName(self.name)
        if self.until_drained:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.flush_seconds} seconds").start()

    def into_files(self, df: DataFrame, table: LakeTable) -> StreamingQuery:
        """Append to a Parquet table with exactly-once semantics, using the commit log of Spark's file sink."""
        self._check_continues(df.sparkSession, table.path)
        if table.partition_by:
            df = df.hint("rebalance", *table.partition_by)
        writer = df.writeStream.format("parquet").partitionBy(*table.partition_by)
        return self.start(writer.option("path", table.path))

    def into_merging_table(
        self, df: DataFrame, table: MergeOnReadTable
    ) -> StreamingQuery:
        """Merge each micro-batch using its batch ID as the delta version, so replays are idempotent."""
        return self.each_batch(df, table.merge, table.path)

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        target: str,
    ) -> StreamingQuery:
        """Write each batch under `target` via `write_batch(batch_df, batch_id)`. A restart may replay the last one."""
        self._check_continues(df.sparkSession, target)
        return self.start(df.writeStream.outputMode("update").foreachBatch(write_batch))

    def _check_continues(self, spark: SparkSession, target: str) -> None:
        """Reject a new checkpoint with a non-empty target: batch IDs restart at 0 and would be treated as replays."""
        if not folders.exists(
            spark, f"{self.checkpoint}/metadata"
        ) and folders.glob_paths(spark, f"{target}/*"):
            raise FileExistsError(
                f"{target} is not empty, but {self.checkpoint} has no progress to resume from."
            )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
