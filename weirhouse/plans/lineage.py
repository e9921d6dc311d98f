"""Checkpoint intermediate results to shared storage.

Unlike a cached result, a checkpoint survives executor loss and is unaffected by later changes to its
source tables.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from weirhouse.storage.folders import new_checkpoint_path


def checkpoint_to_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows as Parquet, by default below `spark.checkpoint.dir`, and continue from the files."""
    spark = rows.sparkSession
    path = path or new_checkpoint_path(spark, "frozen")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the next write, without a second scan."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        ),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, path: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and return them together with the named aggregate metrics."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return checkpoint_to_parquet(observed_df, path), observation.get
