"""Gap-based sessionization of activity spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge each key's spans (`start_ms`, `end_ms`) that are at most `gap_ms` apart, summing the other columns.

    An event is a zero-length span and a session is also a span, so sessions can be built incrementally
    in any order. Spans that start in the same `gap_ms`-wide bucket always belong to the same session. They
    are pre-aggregated before the shuffle, which reduces even a hot key to one row per bucket.
    """
    measures = [
        name for name in spans.columns if name not in (*keys, "start_ms", "end_ms")
    ]

    def merge_by(df: DataFrame, group_col: str) -> DataFrame:
        bounds = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
        return (
            df.groupBy(*keys, group_col)
            .agg(*bounds, *[F.sum(name).alias(name) for name in measures])
            .drop(group_col)
        )

    buckets = merge_by(
        spans.withColumn("_slot", floor(col("start_ms") / gap_ms)), "_slot"
    )
    key_window = Window.partitionBy(*keys).orderBy("start_ms")
    previous_end = F.max("end_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn("_opens", col("start_ms") - gap_ms > previous_end)
    return merge_by(
        flagged.withColumn("_session", count_if("_opens").over(key_window)), "_session"
    )
