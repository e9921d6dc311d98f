"""Load CSV snapshots into the raw layer and append their new and changed rows to staging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, isnull, lit, row_number

from weirhouse.functions.hashing import row_hash
from weirhouse.functions.logic import first_matching_name
from weirhouse.functions.times import parse_iso_time, timestamp_ntz_literal
from weirhouse.operators.constraints import TableSpec
from weirhouse.operators.joins import union_all
from weirhouse.operators.mutations import find_changed_rows
from weirhouse.plans.concurrency import run_concurrently, map_concurrently
from weirhouse.plans.lineage import observe_metrics
from weirhouse.sales.layers import create_raw_tables, create_staging_tables
from weirhouse.sales.tables import (
    ORDER_ITEMS,
    ORDERS,
    SALES_TABLES,
    SnapshotFiles,
    snapshot_schema,
    with_default_discount,
    parse_order_timestamps,
)
from weirhouse.storage.catalog import Layer
from weirhouse.storage.lake import LakeTable

# Below this row count, shuffling the whole snapshot is faster than an extra pass to find the changed rows.
_LARGE_SNAPSHOT_ROWS = 1_000_000


def _rejection_reason(spec: TableSpec) -> Column:
    """Return the reason a raw row cannot be staged, or null if the row is valid."""
    reasons = {"sk_missing": isnull("sk")}
    if spec is ORDERS:
        reasons["created_at_unreadable"] = parse_iso_time(col("created_at")).isNull()
    if spec is ORDER_ITEMS:
        reasons |= {
            "amount_missing": isnull("amount"),
            "price_missing": isnull("price"),
        }
        reasons |= {
            f"breaks_{rule}": is_violated
            for rule, is_violated in spec.broken_rules().items()
        }
    return first_matching_name(reasons)


def _normalize_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    if spec is ORDERS:
        return parse_order_timestamps(df)
    return with_default_discount(df) if spec is ORDER_ITEMS else df


class StagingLoad:
    """Maintains the version history of every sales row. Keys deleted from the source remain in staging.

    Each load compares its rows with staging and appends only new and changed ones. Loads are therefore
    idempotent and can be retried after a failure at any point.
    """

    def __init__(self, raw: Layer, staging: Layer, quarantine_folder: str):
        self.raw = raw
        self.staging = staging
        self.quarantine_folder = quarantine_folder
        create_raw_tables(raw)
        create_staging_tables(staging)

    def load(
        self, files: SnapshotFiles, tables: Sequence[TableSpec] = SALES_TABLES
    ) -> None:
        """Load one snapshot. Snapshots must be loaded in `uploaded_at` order."""
        self.load_backlog([(files, tables)])

    def load_backlog(
        self, snapshots: Sequence[tuple[SnapshotFiles, Sequence[TableSpec]]]
    ) -> None:
        """Load the given tables of several snapshots, oldest first. Tables load concurrently and independently."""
        sorted_snapshots = sorted(
            snapshots, key=lambda snapshot: snapshot[0].uploaded_at
        )

        def load_table_backlog(spec: TableSpec) -> None:
            for files, tables in sorted_snapshots:
                if spec in tables:
                    self._load_table(spec, files)

        map_concurrently(self.raw.spark, load_table_backlog, SALES_TABLES)

    def quarantine(self, spec: TableSpec) -> LakeTable:
        """Return the quarantine table of rejected raw rows and their `reason`, partitioned by `load_id`."""
        schema = f"{snapshot_schema(spec)}, reason string, load_id bigint"
        return LakeTable(
            self.raw.spark,
            f"{self.quarantine_folder}/{spec.name}",
            schema,
            partition_by=["load_id"],
        )

    def versions(self) -> DataFrame:
        """Return one row per staged version, numbered from 1 for each table and key."""
        staged_df = union_all(
            self.staging.read(spec.name).select(
                lit(spec.name).alias("table_name"), "sk", "uploaded_at"
            )
            for spec in SALES_TABLES
        )
        # A key has at most one version per load, so `uploaded_at` needs no tiebreaker.
        key_window = Window.partitionBy("table_name", "sk").orderBy("uploaded_at")
        return staged_df.withColumn("version", row_number().over(key_window))

    def _load_table(self, spec: TableSpec, files: SnapshotFiles) -> None:
        source_df = files.dialect(spec).read(
            self.raw.spark, files.path(spec), spec.schema
        )
        raw_df = source_df.withColumn(
            "uploaded_at", timestamp_ntz_literal(files.uploaded_at)
        )
        raw_df, metrics = observe_metrics(
            raw_df, size=count("*"), refused=count(_rejection_reason(spec))
        )
        self.raw.replace(spec.name, raw_df)
        checked_df = self.raw.read(spec.name).withColumn(
            "reason", _rejection_reason(spec)
        )
        run_concurrently(
            self.raw.spark,
            lambda: self._set_aside(
                spec,
                checked_df.where("reason IS NOT NULL"),
                metrics.get["refused"],
                files.load_id,
            ),
            lambda: self._stage(
                spec,
                checked_df.where("reason IS NULL").drop("reason"),
                metrics.get["size"],
            ),
        )

    def _set_aside(
        self, spec: TableSpec, rejected_df: DataFrame, rejected_count: int, load_id: int
    ) -> None:
        quarantine = self.quarantine(spec)
        if rejected_count or str(load_id) in quarantine.partitions():
            quarantine.replace_partitions(
                rejected_df.withColumn("load_id", lit(load_id)), [load_id]
            )

    def _stage(
        self, spec: TableSpec, valid_df: DataFrame, snapshot_row_count: int
    ) -> None:
        incoming_df = _normalize_rows(spec, valid_df).withColumn(
            "hash", row_hash(spec.columns)
        )
        staged_df = self.staging.read(spec.name)
        prefilter_keys = snapshot_row_count >= _LARGE_SNAPSHOT_ROWS and bool(
            staged_df.inputFiles()
        )
        self.staging.insert(
            spec.name,
            find_changed_rows(
                incoming_df, staged_df, "sk", "uploaded_at", "hash", prefilter_keys
            ),
        )
