"""Upserts, updates and deletes, each as a function from a table's rows to its next rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from weirhouse.functions.logic import null_as_false
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.ordered import number_rows
from weirhouse.plans.lineage import checkpoint_to_parquet


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables whose keys are unique and not null. A source row replaces the target's whole.

    The result has the source's columns and two more. `action` is `inserted`, `updated`, `unchanged` or,
    for a key that the source lacks, `kept`. `changed_columns` lists what an update changed. Nulls equal
    nulls.
    """
    values = [name for name in source.columns if name not in keys]
    old, new = col("_old"), col("_new")
    paired = target.select(*keys, struct(*values).alias("_old")).join(
        source.select(*keys, struct(*values).alias("_new")), list(keys), "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    differing = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), lit(name)) for name in values]
    )
    return paired.select(
        *[
            name if name in keys else coalesce(new, old)[name].alias(name)
            for name in source.columns
        ],
        action.alias("action"),
        when(old != new, differing).otherwise("").alias("changed_columns"),
    )


def find_changed_rows(
    incoming: DataFrame,
    staged: DataFrame,
    key: str,
    version: str,
    content: str,
    keys_first: bool = False,
) -> DataFrame:
    """Each key's latest incoming row, if it is new or differs from the key's latest staged version.

    Only the key, the version and the `content` hash are read from the staged history. Rows that are not newer
    than what is staged are left out too, so loading any snapshot a second time adds nothing. `keys_first` gives
    the same rows, but spends an extra pass on finding the keys that differ, and shuffles whole rows only for those.
    """
    latest = staged.groupBy(key).agg(
        F.max(version).alias("_version"), max_by(content, version).alias("_content")
    )
    is_change = isnull("_version") | (col(version) > col("_version")) & (
        col(content) != col("_content")
    )
    if keys_first:
        differing = (
            incoming.select(key, version, content)
            .join(latest, key, "left")
            .where(is_change)
        )
        # Frozen, these keys have a known size. If they are few, the rows need not be shuffled to meet them.
        latest = checkpoint_to_parquet(differing.select(*latest.columns).distinct())
        incoming = incoming.join(latest, key, "left_semi").select(*incoming.columns)
    return (
        get_latest_rows(incoming, [key], [version])
        .join(latest, key, "left")
        .where(is_change)
        .select(*incoming.columns)
    )


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column], marker: str
) -> DataFrame:
    """Apply the assignments, which all see the old values, where the condition holds; `marker` says where."""
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return rows.withColumns({**updates, marker: null_as_false(condition)})


def delete_first(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """All rows except the one that comes first in the order. `key` must be unique and not null."""
    doomed = rows.orderBy(*order).limit(1).select(key)
    return rows.join(broadcast(doomed), key, "left_anti").select(*rows.columns)


def assign_surrogate_keys(
    existing: DataFrame, new: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Number the new rows in order, without gaps, continuing after the greatest existing key or from 1."""
    last_key = existing.agg(F.max(key)).first()[0] or 0
    return number_rows(new, order, key, first=last_key + 1)
