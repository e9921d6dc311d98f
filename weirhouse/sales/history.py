"""Derive change history from successive snapshots.

Each key is first deduplicated to one row per snapshot, so its history size is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
)

from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.joins import skew_join, union_all
from weirhouse.sales.tables import (
    CLIENTS,
    ORDER_ITEMS,
    read_all_snapshots,
    read_snapshots,
)
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import save_table


def _states(snapshots: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one row per key and snapshot, and the names of the columns tracked for changes."""
    value_cols = [
        name for name in snapshots.columns if name not in ("sk", "uploaded_at")
    ]
    return (
        get_latest_rows(
            snapshots.where("sk IS NOT NULL"), ["sk", "uploaded_at"], value_cols
        ),
        value_cols,
    )


def count_column_changes(snapshots: DataFrame) -> DataFrame:
    """Count the previously seen keys whose value changed, per snapshot and column."""
    states, value_cols = _states(snapshots)
    previous_state = lag(struct(*value_cols)).over(
        Window.partitionBy("sk").orderBy("uploaded_at")
    )
    counts = (
        states.withColumn("earlier", previous_state)
        .where("earlier IS NOT NULL")
        .groupBy("uploaded_at")
        .agg(
            count("*").alias("known_keys"),
            *[
                count_if(~col(name).eqNullSafe(col("earlier")[name])).alias(name)
                for name in value_cols
            ],
        )
    )
    return counts.unpivot(
        ["uploaded_at", "known_keys"], value_cols, "column_name", "changed_keys"
    )


def build_version_intervals(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per version of each key. The latest version has a null `valid_to`."""
    states, value_cols = _states(snapshots)
    key_window = Window.partitionBy("sk").orderBy("uploaded_at")
    state = struct(*value_cols)
    changes = states.withColumn(
        "is_change", ~state.eqNullSafe(lag(state).over(key_window))
    ).where("is_change")
    return changes.select(
        "sk",
        col("uploaded_at").alias("valid_from"),
        lead("uploaded_at").over(key_window).alias("valid_to"),
        *value_cols,
    )


def find_deleted_keys(snapshot_keys: DataFrame) -> DataFrame:
    """Find each time a key is missing from its table's next snapshot, given (`table_name`, `sk`, `uploaded_at`) rows."""

    def with_next_upload(
        df: DataFrame, group_cols: list[str], output_col: str
    ) -> DataFrame:
        upload_times = df.groupBy(*group_cols).agg(
            sort_array(collect_set("uploaded_at")).alias("times")
        )
        next_times = F.slice("times", 2, size("times"))
        return upload_times.select(
            *group_cols,
            inline(arrays_zip("times", next_times)).alias("uploaded_at", output_col),
        )

    table_uploads = with_next_upload(
        snapshot_keys.drop("sk").distinct(), ["table_name"], "missing_at"
    )
    key_uploads = with_next_upload(
        snapshot_keys.where("sk IS NOT NULL"), ["table_name", "sk"], "returned_at"
    )
    return (
        skew_join(key_uploads, table_uploads, ["table_name", "uploaded_at"])
        .where(~col("missing_at").eqNullSafe(col("returned_at")))
        .select(
            "table_name",
            "sk",
            "missing_at",
            col("uploaded_at").alias("last_seen_at"),
            "returned_at",
        )
    )


def client_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the client history table, with a validity interval for every version."""
    versions = build_version_intervals(read_snapshots(spark, data_dir, CLIENTS))
    return save_table(versions, target or new_checkpoint_path(spark, "client_history"))


def snapshot_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source deletes, which neither staging nor the upsert propagates."""
    return find_deleted_keys(
        union_all(
            snapshots.select(lit(spec.name).alias("table_name"), "sk", "uploaded_at")
            for spec, snapshots in read_all_snapshots(spark, data_dir).items()
        )
    )


def snapshot_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per column in every snapshot to reveal when a source has reformatted a column."""
    return union_all(
        count_column_changes(snapshots).select(lit(spec.name).alias("table_name"), "*")
        for spec, snapshots in read_all_snapshots(spark, data_dir).items()
    )


def order_items_latest_version(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the appended item versions and write the latest row per key, whether or not it is valid."""
    versions = read_snapshots(spark, data_dir, ORDER_ITEMS).where("sk IS NOT NULL")
    latest_versions = get_latest_rows(
        versions, ["sk"], ["uploaded_at"], count("*").alias("merged_rows")
    )
    return save_table(
        latest_versions, target or new_checkpoint_path(spark, "latest_items")
    )
