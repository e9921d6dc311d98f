"""Directory utilities for the cluster's shared Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from weirhouse.session import is_local_mode


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Storage errors are raised rather than treated as a missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session that runs in one process has nobody to share with. If it names no folder, its own scratch space is
    used, which Spark clears when the session ends.
    """
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return SparkFiles.getRootDirectory()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`."""
    return f"{get_checkpoint_root(spark)}/weirhouse/{prefix}-{uuid.uuid4().hex}"


def rotate_checkpoint_paths(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield new checkpoint paths indefinitely, deleting all but the current and previous ones."""
    active_paths: list[str] = []
    while True:
        if len(active_paths) == 2:
            fs, hadoop_path = _get_filesystem_and_path(spark, active_paths.pop(0))
            fs.delete(hadoop_path, True)
        active_paths.append(new_checkpoint_path(spark, prefix))
        yield active_paths[-1]


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    path = new_checkpoint_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
