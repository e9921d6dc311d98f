"""An append-only, date-partitioned table that compacts many small batches into a few sorted files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, lit, pmod, struct, xxhash64

from weirhouse.operators.joins import skew_join
from weirhouse.sources.tables import as_struct, create_empty_df
from weirhouse.storage import folders
from weirhouse.storage.state import StateTable


class CompactingTable:
    """A table of numbered batches whose affected date partitions are compacted every `compact_every` batches.

    Each batch and compaction writes its own directory, which becomes visible once it has a success marker. A
    compaction uses the ID of its last batch. Readers load each partition from the latest compaction containing it,
    plus all batches after the latest compaction overall. An interrupted compaction thus has no effect, and a batch
    replayed after compaction is ignored. Nothing is deleted: `superseded` lists what is safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        sort_by: Sequence[str],
        compact_every: int | None = 360,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(f"{schema}, batch_id bigint")
        self.date_column = date_column
        self.sort_by = sort_by
        self.compact_every = compact_every
        self._batches, self._compactions = (
            StateTable(spark, f"{path}/kind={kind}", prefix="number=")
            for kind in ("batch", "compacted")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch under a monotonically increasing ID. Reusing an ID overwrites that batch."""
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
            *self.schema.names
        )
        self._write(
            batch_df.hint("rebalance", self.date_column), self._batches.folder(batch_id)
        )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def read(self) -> DataFrame:
        """Return all rows, each with its source `batch_id`."""
        compaction_id = self._compactions.latest()
        return self._scan(
            [
                *self._compacted_dates(compaction_id).values(),
                *self._date_folders(self._batches, compaction_id),
            ]
        )

    def compact(self, rows_per_file: int = 1_048_576) -> None:
        """Rewrite partitions with new rows since the last compaction, as one sorted file each if the rows fit."""
        compaction_id = self._compactions.latest()
        last_batch_id = self._batches.latest()
        pending_paths = self._date_folders(
            self._batches,
            compaction_id,
            before=None if last_batch_id is None else last_batch_id + 1,
        )
        if not pending_paths:
            return
        affected_partitions = {path.rpartition("/")[2] for path in pending_paths}
        compacted_paths = self._compacted_dates(compaction_id)
        df = self._scan(
            [
                *pending_paths,
                *(
                    path
                    for name, path in compacted_paths.items()
                    if name in affected_partitions
                ),
            ]
        )
        df = df.withColumn("_date", struct(self.date_column))
        file_counts = df.groupBy("_date").agg(
            ceil(count("*") / rows_per_file).alias("_files")
        )
        bucket = pmod(xxhash64(*self.schema.names), "_files")
        repartitioned = (
            skew_join(df, file_counts, ["_date"])
            .repartition("_date", bucket)
            .select(*self.schema.names)
        )
        self._write(
            repartitioned,
            self._compactions.folder(last_batch_id),
            maxRecordsPerFile=rows_per_file,
        )

    def superseded(self) -> list[str]:
        """List directories that were obsolete before the latest compaction, so even slow readers do not need them."""
        previous_id = self._compactions.latest(before=self._compactions.latest())
        if previous_id is None:
            return []
        older_paths = set(self._date_folders(self._compactions, before=previous_id))
        batch_paths = [
            self._batches.folder(batch_id)
            for batch_id in self._batches.versions(before=previous_id + 1)
        ]
        return batch_paths + sorted(
            older_paths - set(self._compacted_dates(previous_id).values())
        )

    def _date_folders(
        self, table: StateTable, after: int | None = None, before: int | None = None
    ) -> list[str]:
        """List the date partition paths of committed versions in an exclusive range, oldest first."""
        patterns = [
            f"{table.folder(version)}/{self.date_column}=*"
            for version in table.versions(after, before)
        ]
        return [
            path
            for pattern in reversed(patterns)
            for path in folders.glob_paths(self.spark, pattern)
        ]

    def _compacted_dates(self, compaction_id: int | None) -> dict[str, str]:
        """Map each date partition to its latest compacted path, up to and including `compaction_id`."""
        paths = (
            []
            if compaction_id is None
            else self._date_folders(self._compactions, before=compaction_id + 1)
        )
        return {path.rpartition("/")[2]: path for path in paths}

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=self.path
        ).select(*self.schema.names)

    def _write(self, df: DataFrame, path: str, **options: int) -> None:
        writer = df.sortWithinPartitions(self.date_column, *self.sort_by).write.options(
            **options
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, mode="overwrite", partitionBy=self.date_column)
