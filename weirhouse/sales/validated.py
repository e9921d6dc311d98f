"""Validate CSV snapshots against table constraints and upsert them atomically into the five sales tables."""

from collections import Counter
from concurrent.futures import Future
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    lower,
    unix_micros,
    when,
)

from weirhouse.functions.hashing import row_hash
from weirhouse.operators.constraints import (
    TableSpec,
    count_key_violations,
    count_row_violations,
)
from weirhouse.operators.mutations import upsert
from weirhouse.plans.concurrency import job_starter, map_concurrently
from weirhouse.plans.lineage import checkpoint_with_metrics, observe_metrics
from weirhouse.sales.tables import (
    ORDER_ITEMS,
    ORDERS,
    SALES_TABLES,
    SnapshotFiles,
    read_all_snapshots,
    collect_upload_times,
    parse_order_timestamps,
)
from weirhouse.sources.delimited import CORRUPT_RECORD_COLUMN
from weirhouse.sources.tables import create_literal_df, create_empty_df
from weirhouse.storage.folders import new_checkpoint_path, scratch_folder
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.state import StateTable, version_at

_REPORT_SCHEMA = (
    "uploaded_at timestamp_ntz, table_name string, accepted boolean, source_rows bigint, "
    "inserted bigint, updated bigint, target_rows bigint, version bigint, digest bigint, "
    "violations array<struct<constraint string, found bigint>>"
)


@dataclass(frozen=True)
class CheckedTable:
    """Validation result for one snapshot table: typed rows, checksum, record count and violations per constraint."""

    rows: DataFrame
    digest: int
    records: int
    violations: Counter[str]


CheckedSnapshot = dict[TableSpec, CheckedTable]


class _Outcome(NamedTuple):
    """Table state after a run: row counts, current `version` and the `digest` of the last applied snapshot."""

    inserted: int = 0
    updated: int = 0
    target_rows: int = 0
    version: int | None = None
    digest: int | None = None

    def untouched(self) -> "_Outcome":
        return self._replace(inserted=0, updated=0)


_OutcomeFutures = dict[str, Future[_Outcome]]


def _normalize_for_storage(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Normalize UUIDs and timestamps to the canonical form used for storage and comparison."""
    if spec in (ORDERS, ORDER_ITEMS):
        df = df.withColumn("bk", lower("bk"))
    return parse_order_timestamps(df) if spec is ORDERS else df


def _stage_and_validate(
    spark: SparkSession, spec: TableSpec, files: SnapshotFiles, scratch: str
) -> CheckedTable:
    """Parse a file into a scratch table and count row-level violations in the same pass."""
    conditions = {
        "readable": col(CORRUPT_RECORD_COLUMN).isNotNull(),
        **{
            f"{rule} {column}": condition
            for (column, rule), condition in spec.row_faults().items()
        },
    }
    raw_df, observation = observe_metrics(
        files.dialect(spec).read_leniently(spark, files.path(spec), spec.schema),
        records=F.count("*"),
        loaded_keys=F.count(when(isnull(CORRUPT_RECORD_COLUMN), col(spec.key))),
        **{name: count_if(condition) for name, condition in conditions.items()},
    )
    normalized_df = _normalize_for_storage(spec, raw_df.drop(CORRUPT_RECORD_COLUMN))
    path = f"{scratch}/{files.load_id}/{spec.name}"
    staged_df, metrics = checkpoint_with_metrics(
        normalized_df, path, digest=bit_xor(row_hash(spec.columns))
    )
    counts = observation.get
    violations = Counter({name: counts[name] for name in conditions if counts[name]})
    if missing_count := counts["records"] - counts["loaded_keys"]:
        violations["row count"] = missing_count
    return CheckedTable(
        staged_df, metrics["digest"] or 0, counts["records"], violations
    )


def check_snapshot(
    spark: SparkSession, files: SnapshotFiles, scratch: str
) -> CheckedSnapshot:
    """Stage a snapshot in scratch tables and validate it against all constraints."""
    staged_tables = map_concurrently(
        spark,
        lambda spec: _stage_and_validate(spark, spec, files, scratch),
        SALES_TABLES,
    )
    snapshot = dict(zip(SALES_TABLES, staged_tables))
    staged_dfs = {spec: table.rows for spec, table in snapshot.items()}
    violations = {spec.name: table.violations for spec, table in snapshot.items()}
    for table_name, column, rule, count in count_key_violations(staged_dfs).collect():
        violations[table_name][f"{rule} {column}"] = count
    return snapshot


class ValidatedTables:
    """The five sales tables, updated only by snapshots that satisfy every constraint.

    A run writes new table versions, then commits by writing a report that references them. Readers use the
    latest accepted report, so all five tables update atomically and a run that fails before committing can be
    retried. A table whose source rows are unchanged keeps its version, skipping both the join and the write.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._accepted = StateTable(spark, f"{base_path}/accepted_runs", _REPORT_SCHEMA)
        self._rejected = StateTable(spark, f"{base_path}/rejected_runs", _REPORT_SCHEMA)
        self._targets = {
            spec: StateTable(
                spark,
                f"{base_path}/{spec.name}",
                _normalize_for_storage(
                    spec, create_empty_df(spark, spec.schema)
                ).schema,
            )
            for spec in SALES_TABLES
        }

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as of the latest accepted run."""
        return self._targets[spec].read_versions(
            self._outcomes(self._accepted.latest())[spec.name].version
        )

    def history(self) -> DataFrame:
        """Return all run reports: one row per run and table, with any `violations` that caused a rejection."""
        accepted_ids = set(self._accepted.versions())
        return self._reports(
            accepted_ids, set(self._rejected.versions()) - accepted_ids
        )

    def load(self, *snapshots: SnapshotFiles) -> DataFrame:
        """Validate the snapshots, upsert the valid ones in chronological order and return the reports.

        Previously accepted snapshots are skipped; rejected ones are retried. Pending runs execute concurrently:
        an upsert waits only for its validation, its parent tables and its own table's previous version.
        Reports are committed strictly in order.
        """
        runs = {files.load_id: files for files in snapshots}
        accepted_ids = runs.keys() & self._accepted.versions(
            after=min(runs, default=0) - 1
        )
        pending = [runs[load_id] for load_id in sorted(runs.keys() - accepted_ids)]
        with scratch_folder(self.spark) as scratch, job_starter(self.spark) as submit:
            validation_futures = [
                submit(check_snapshot, self.spark, files, scratch) for files in pending
            ]
            latest_id = self._accepted.latest()
            outcomes, report_future = self._progress(latest_id), None
            for files, validation_future in zip(pending, validation_futures):
                snapshot = validation_future.result()
                is_late = latest_id is not None and files.load_id < latest_id
                if is_valid := not any(table.violations for table in snapshot.values()):
                    if is_late:
                        raise ValueError(
                            f"The snapshot of {files.uploaded_at} is older than the one already loaded."
                        )
                    accepted_ids.add(files.load_id)
                    for spec in SALES_TABLES:
                        outcomes = outcomes | {
                            spec.name: submit(
                                self._upsert, spec, snapshot[spec], files, outcomes
                            )
                        }
                outcomes_as_of = (
                    self._progress(self._accepted.latest(before=files.load_id))
                    if is_late
                    else outcomes
                )
                report_future = submit(
                    self._store_report,
                    files,
                    snapshot,
                    outcomes_as_of,
                    is_valid,
                    report_future,
                )
            if report_future:
                report_future.result()
        return self._reports(accepted_ids, runs.keys() - accepted_ids)

    def superseded(self) -> list[str]:
        """List the directories of table versions older than those referenced by the last two accepted runs."""
        retained_ids = list(islice(self._accepted.versions(), 2))
        if not retained_ids:
            return []
        oldest_retained = self._outcomes(retained_ids[-1])
        return [
            table.folder(version)
            for spec, table in self._targets.items()
            for version in table.versions(before=oldest_retained[spec.name].version)
        ]

    def _outcomes(self, load_id: int | None) -> dict[str, _Outcome]:
        """Return table states after an accepted run, or initial states for None. Null versions default to `load_id`."""
        report = self._accepted.read_versions(load_id).withColumn(
            "version", coalesce("version", lit(load_id))
        )
        stored = {
            name: _Outcome(*values)
            for name, *values in report.select(
                "table_name", *_Outcome._fields
            ).collect()
        }
        return {spec.name: stored.get(spec.name, _Outcome()) for spec in SALES_TABLES}

    def _progress(self, load_id: int | None) -> _OutcomeFutures:
        futures = {spec.name: Future() for spec in SALES_TABLES}
        for name, outcome in self._outcomes(load_id).items():
            futures[name].set_result(outcome)
        return futures

    def _upsert(
        self,
        spec: TableSpec,
        source: CheckedTable,
        files: SnapshotFiles,
        outcomes: _OutcomeFutures,
    ) -> _Outcome:
        for parent in spec.parents.values():
            outcomes[parent].result()
        previous = outcomes[spec.name].result()
        target = self._targets[spec]
        if previous.digest == source.digest:
            return previous.untouched()
        action_counts = {
            action: count_if(col("action") == action)
            for action in ("inserted", "updated")
        }
        merged = upsert(target.read_versions(previous.version), source.rows, [spec.key])
        merged, observation = observe_metrics(
            merged, target_rows=F.count("*"), **action_counts
        )
        target.store(merged.select(*spec.columns), files.load_id)
        return _Outcome(**observation.get, version=files.load_id, digest=source.digest)

    def _store_report(
        self,
        files: SnapshotFiles,
        snapshot: CheckedSnapshot,
        outcomes: _OutcomeFutures,
        accepted: bool,
        previous_report: Future | None,
    ) -> None:
        if previous_report:
            previous_report.result()
        rows = []
        for spec, table in snapshot.items():
            outcome = outcomes[spec.name].result()
            violations = [
                {"constraint": name, "found": count}
                for name, count in sorted(table.violations.items())
            ]
            metrics = outcome if accepted else outcome.untouched()
            rows.append(
                (
                    files.uploaded_at,
                    spec.name,
                    accepted,
                    table.records,
                    *metrics,
                    violations,
                )
            )
        reports = self._accepted if accepted else self._rejected
        reports.store(
            create_literal_df(self.spark, rows, _REPORT_SCHEMA).coalesce(1),
            files.load_id,
        )

    def _reports(self, accepted_ids: set[int], rejected_ids: set[int]) -> DataFrame:
        reports = self._accepted.read_versions(*accepted_ids).unionByName(
            self._rejected.read_versions(*rejected_ids)
        )
        return reports.drop("version", "digest")


def sales_upsert_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the violations, with row counts, that make the validated upsert reject each snapshot."""
    tables = read_all_snapshots(spark, data_dir)
    group_by = ["uploaded_at"]
    columns = "uploaded_at timestamp_ntz, table_name string, column_name string, rule_name string, violating_rows long"
    report = LakeTable(
        spark,
        target or new_checkpoint_path(spark, "violations"),
        f"{columns}, load_id bigint",
        ["load_id"],
    )
    violations = count_row_violations(tables, group_by).unionByName(
        count_key_violations(tables, group_by)
    )
    # A snapshot fixed since its last report produces no rows, so its stale partition must be cleared explicitly.
    reprocessed_ids = (
        map(version_at, collect_upload_times(tables.values()))
        if report.exists()
        else ()
    )
    load_id = unix_micros(col("uploaded_at").cast("timestamp"))
    report.replace_partitions(
        violations.withColumn("load_id", load_id), reprocessed_ids
    )
    return report.read().drop("load_id")
