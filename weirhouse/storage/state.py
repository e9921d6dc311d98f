"""Versioned tables whose new state is derived from their previous state.

Parquet cannot be updated in place, and a job cannot overwrite a directory it is reading. Each write
therefore goes to its own version directory, which is committed once Spark writes the `_SUCCESS` marker.
An interrupted job leaves the table unchanged. Nothing is deleted: `superseded` lists what is safe to remove.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession

from weirhouse.sources.tables import Schema, create_empty_df
from weirhouse.storage import folders

Transform = Callable[[DataFrame], DataFrame]


def version_at(moment: datetime) -> int:
    """Convert a run timestamp to a version number (epoch microseconds), so a rerun uses the same version."""
    return (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def version_to_datetime(version: int) -> datetime:
    """Convert a version number from `version_at` back to its timestamp."""
    return datetime(1970, 1, 1) + timedelta(microseconds=version)


class StateTable:
    """A table that reads from its latest committed version. If omitted, the schema is inferred from the files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        prefix: str = "v",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.prefix = prefix

    def versions(
        self, after: int | None = None, before: int | None = None
    ) -> Iterator[int]:
        """Yield the committed version numbers within an exclusive range, newest first."""
        paths = folders.glob_paths(self.spark, f"{self.path}/{self.prefix}[-0-9]*")
        for version in sorted(
            (int(path.rpartition(self.prefix)[2]) for path in paths), reverse=True
        ):
            in_range = (after is None or version > after) and (
                before is None or version < before
            )
            if in_range and folders.exists(
                self.spark, f"{self.folder(version)}/_SUCCESS"
            ):
                yield version

    def latest(self, before: int | None = None) -> int | None:
        return next(self.versions(before=before), None)

    def folder(self, version: int) -> str:
        return f"{self.path}/{self.prefix}{version}"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one preceding version `before`."""
        return self.read_versions(self.latest(before))

    def read_versions(self, *versions: int | None) -> DataFrame:
        """Read the union of the given versions. None represents the empty table before the first write."""
        paths = [self.folder(version) for version in versions if version is not None]
        if paths:
            return self.spark.read.load(paths, "parquet", self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}.")
        return create_empty_df(self.spark, self.schema)

    def store(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as the given version (the next one by default) and read it back."""
        path = self.folder(
            next(self.versions(), -1) + 1 if version is None else version
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def rewrite(self, transform: Transform) -> DataFrame:
        """Apply `transform` to the current snapshot and write the result as the next version."""
        return self.store(transform(self.read()))

    def superseded(self) -> list[str]:
        """List all version directories but the latest two, as a slow reader may still be using the previous one."""
        return [self.folder(version) for version in list(self.versions())[2:]]


class MergeOnReadTable:
    """A table that stores changes as numbered deltas and merges them on read.

    `combine` reduces rows to one per key, for example by summing them or keeping the latest. It must give
    the same result regardless of how the rows were previously grouped. The cost of a merge then scales
    with the size of the delta rather than the size of the table.

    When a tier accumulates `fan_in` versions, they are compacted into the next tier under the latest version
    number. The full table is therefore rewritten only every `fan_in` ** 3 deltas, or on request. With
    `cluster_by`, each version's files cover non-overlapping ranges of that key, so lookups can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: Transform,
        fan_in: int | None = 16,
        cluster_by: str | None = None,
    ):
        self.path = path
        self.combine = combine
        self.fan_in = fan_in
        self.cluster_by = cluster_by
        self._tiers = [
            StateTable(spark, f"{path}/tier{level}", schema) for level in range(3)
        ]
        self._whole = StateTable(spark, f"{path}/whole", schema)

    def merge(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as a delta and return the stored delta. Versions must increase; replaying one is idempotent."""
        delta_df = self._tiers[0].store(self._clustered(self.combine(df)), version)
        for tier, next_tier in pairwise([*self._tiers, self._whole]):
            if (
                self.fan_in is None
                or len(versions := self._pieces()[tier]) < self.fan_in
            ):
                break
            merged_df = (
                self.read()
                if next_tier is self._whole
                else self.combine(tier.read_versions(*versions))
            )
            next_tier.store(self._clustered(merged_df), version)
        return delta_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per key from the current state, or from the state preceding version `before`."""
        versions_by_tier = self._pieces(before)
        df = self._read_pieces(versions_by_tier)
        return self.combine(df) if sum(map(len, versions_by_tier.values())) > 1 else df

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the unmerged rows, possibly several per key, for callers that filter before combining."""
        return self._read_pieces(self._pieces(before))

    def last_part(self) -> int | None:
        return max(chain(*self._pieces().values()), default=None)

    def compact(self) -> None:
        """Rewrite the table with one stored row per key."""
        latest_version = self.last_part()
        if latest_version != self._whole.latest():
            self._whole.store(self._clustered(self.read()), latest_version)

    def superseded(self) -> list[str]:
        """List the directories no longer needed by new readers or by a replay of the latest delta."""
        current = self._pieces()
        previous = self._pieces(before=self.last_part())
        return [
            tier.folder(version)
            for tier in current
            for version in tier.versions()
            if version not in current[tier] + previous[tier]
        ]

    def _pieces(self, before: int | None = None) -> dict[StateTable, list[int]]:
        """Return the versions in each tier that have not been compacted into a higher tier."""
        compacted_through = self._whole.latest(before)
        versions_by_tier = {
            self._whole: [] if compacted_through is None else [compacted_through]
        }
        for tier in reversed(self._tiers):
            versions_by_tier[tier] = list(tier.versions(compacted_through, before))
            compacted_through = max(versions_by_tier[tier], default=compacted_through)
        return versions_by_tier

    def _clustered(self, df: DataFrame) -> DataFrame:
        key = self.cluster_by
        return df.repartitionByRange(key).sortWithinPartitions(key) if key else df

    def _read_pieces(self, versions_by_tier: dict[StateTable, list[int]]) -> DataFrame:
        tier_dfs = [
            tier.read_versions(*versions)
            for tier, versions in versions_by_tier.items()
            if versions
        ]
        return (
            reduce(DataFrame.unionByName, tier_dfs)
            if tier_dfs
            else self._whole.read_versions()
        )
