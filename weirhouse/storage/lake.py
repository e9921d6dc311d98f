"""Data lake tables stored as Hive-style partitioned directories, readable by any engine."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, lit

from weirhouse.plans.lineage import observe_metrics
from weirhouse.sources.tables import Schema, as_struct, create_empty_df
from weirhouse.storage import folders

# Names of the null partition in reports and on disk, respectively.
NULL_PARTITION_NAME = "none"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_value(value: object) -> str | None:
    return None if value is None else str(value)


class WriteResult(NamedTuple):
    """The number of rows written and their partition values as strings."""

    rows: int
    partitions: set[str | None]


@dataclass(frozen=True)
class LakeTable:
    """A file-based table with a declared schema, layout and file format.

    Rows are rebalanced by `partition_by`, so a small partition becomes one file and a large one is split
    across tasks. Each file is sorted by `sort_by`. With `disjoint_files`, the files of a single write also
    cover non-overlapping key ranges, at the cost of a sampling pass; the sort key should then be unique.

    Partition values passed to methods refer to the first partition column.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    disjoint_files: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. A missing directory is treated as an empty table; any other error is raised."""
        return self._scan([self.path] if self.exists() else [])

    def partitions(self) -> dict[str | None, str]:
        """Map each stored partition value, as a string, to its directory."""
        prefix = f"{self.partition_by[0]}="
        paths = {
            path.rpartition(prefix)[2]: path
            for path in folders.glob_paths(self.spark, f"{self.path}/{prefix}*")
        }
        return {
            None if name == _HIVE_DEFAULT_PARTITION else unquote(name): path
            for name, path in paths.items()
        }

    def days_stored(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> list[date]:
        """Return the sorted partition dates within an inclusive range."""
        days = (
            date.fromisoformat(name)
            for name in self.partitions()
            if name and name[0].isdigit()
        )
        return sorted(day for day in days if start_date <= day <= end_date)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        requested = set(map(_format_partition_value, values))
        return self._scan(
            [path for name, path in self.partitions().items() if name in requested]
        )

    def partition_name(self) -> Column:
        """Return the partition value as a non-null string column."""
        value = col(self.partition_by[0]).cast("string")
        return coalesce(value, lit(NULL_PARTITION_NAME)).alias("partition_name")

    def inventory(self, time_column: str) -> DataFrame:
        """Return the row count, time range, file count and total size of each partition."""
        by_file = self.read().groupBy(
            self.partition_name(), "_metadata.file_path", "_metadata.file_size"
        )
        aggs = [
            count("*").alias("rows"),
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
        ]
        return (
            by_file.agg(*aggs)
            .groupBy("partition_name")
            .agg(
                F.sum("rows").alias("row_count"),
                F.min("first").alias("min_ts"),
                F.max("last").alias("max_ts"),
                count("*").alias("file_count"),
                F.sum("file_size").alias("total_bytes"),
            )
        )

    def append(self, df: DataFrame) -> None:
        self._writer(self._arranged(df)).save(
            self.path, mode="append", partitionBy=list(self.partition_by)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table. Raise `FileExistsError` if its directory contains unrelated files."""
        allowed_prefixes = (
            "part-",
            "_SUCCESS",
            "_temporary",
            ".spark-staging",
            *[f"{name}=" for name in self.partition_by],
        )
        for path in folders.glob_paths(self.spark, f"{self.path}/*"):
            if not path.rpartition("/")[2].startswith(allowed_prefixes):
                raise FileExistsError(
                    f"{self.path} cannot be replaced: {path} is not part of a table."
                )
        self._overwrite(self._arranged(df), "static")

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in `df`, and truncate any in `values` that receive no rows."""
        # Wrap the value in an array so that collect_set does not drop the null partition.
        partition_col = array(col(self.partition_by[0]).cast("string"))
        write_df, metrics = observe_metrics(
            self._gathered(df), saved=count("*"), labels=collect_set(partition_col)
        )
        self._overwrite(self._sorted(write_df), "dynamic")
        result = WriteResult(
            metrics.get["saved"], {name for (name,) in metrics.get["labels"]}
        )
        if (
            partitions_to_truncate := set(map(_format_partition_value, values))
            - result.partitions
        ):
            empty_df = create_empty_df(self.spark, self.schema).drop(
                self.partition_by[0]
            )
            for name, path in self.partitions().items():
                if name in partitions_to_truncate:
                    self._writer(empty_df).save(path, mode="overwrite")
        return result

    def replace_batch(self, df: DataFrame, batch_id: int) -> WriteResult:
        """Write a micro-batch, overwriting it on replay. The table's last partition column must be `batch_id`."""
        return self.replace_partitions(df.withColumn("batch_id", lit(batch_id)))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self.options
        )
        return df.select(*as_struct(self.schema).names)

    def _gathered(self, df: DataFrame) -> DataFrame:
        df = df.select(*as_struct(self.schema).names)
        if self.disjoint_files:
            return df.repartitionByRange(*self.partition_by, *self.sort_by)
        rebalance_columns = [name for name in self.partition_by if name != "batch_id"]
        return df.hint("rebalance", *rebalance_columns) if rebalance_columns else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self._sorted(self._gathered(df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.options)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.save(self.path, mode="overwrite", partitionBy=list(self.partition_by))


def save_table(df: DataFrame, path: str, **table_options) -> DataFrame:
    """Overwrite the lake table at `path` with `df` and read it back. See `LakeTable` for `table_options`."""
    table = LakeTable(df.sparkSession, path, df.schema, **table_options)
    table.replace(df)
    return table.read()
