"""Helpers to increase parallelism when a single job or input would leave cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def job_starter(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits `job(*args)` to a thread pool, and wait for all jobs on exit.

    Jobs are assigned threads in submission order, so a job can safely wait for the results of earlier ones.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the job for each item concurrently. All jobs finish before the first failure is raised."""
    with job_starter(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def repartition_small_scan(
    df: DataFrame, partition_col: str, files: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan with too few partitions before expensive per-row work. Larger scans are unchanged.

    A streaming DataFrame's partitions cannot be counted, so for a stream, pass a batch read of the same `files`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if files is None else files).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, partition_col)
        if 2 * num_partitions < parallelism
        else df
    )
