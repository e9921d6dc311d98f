"""Spark settings that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These affect correctness, so they override any existing session values.
REQUIRED_SETTINGS = {
    # All hour, day and month boundaries in the warehouse are in UTC.
    "spark.sql.session.timeZone": "UTC",
}

# These affect only performance and memory usage, so they apply only if the caller has not set them.
DEFAULT_TUNING = {
    # Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE split skewed join and output partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use all cores even for small shuffles, which matters when each task writes many partition directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Cap the Arrow batch size, or a Python worker would receive 10,000 rows of long strings in one batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run the same plans on every load. The default cache size of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and defaults to an existing session, preserving the caller's tuning."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_TUNING.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # On a cluster, AQE coalesces excess partitions at runtime, whereas too few would cause spills.
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            cores if is_local_mode(spark) else max(4 * cores, 200),
        )
    return spark


def build_session(
    app_name: str = "weirhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
