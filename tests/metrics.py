"""Measure the input and shuffle I/O of a code block using Spark's executor metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_io_totals(spark: SparkSession) -> Counter[str]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executor = context.statusStore().executorSummary("driver")
    return Counter(
        read=executor.totalInputBytes(), shuffled=executor.totalShuffleWrite()
    )


@contextmanager
def bytes_moved(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield a counter that is populated on exit with the bytes `read` and `shuffled` inside the block."""
    baseline, delta = _get_io_totals(spark), Counter()
    yield delta
    delta.update(_get_io_totals(spark) - baseline)
