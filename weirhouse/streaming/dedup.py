"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle every copy of a row to one task, causing skew during a retry storm, which
    mostly repeats a single row. An aggregation combines duplicates map-side instead. In a stream,
    `current_timestamp` is the batch timestamp and is stable across replays, so a row is new if and only if
    it has been seen with a single batch timestamp.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    state_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return state_df.where("_is_new").drop("_is_new")
