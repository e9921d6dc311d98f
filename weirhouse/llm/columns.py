"""Helpers for adding columns without temporary name collisions and for splitting text into words."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from weirhouse.plans.lineage import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input yields an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def _get_unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once even if a downstream filter reads them."""
    temp_col = _get_unused_column_name(df)
    staged = df.select("*", explode(array(struct_col)).alias(temp_col))
    return staged.withColumns(
        {
            field: col(temp_col)[field]
            for field in staged.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup` on its `key` column and add the columns returned by `build_columns(entry)`.

    `entry` is the matching lookup row as a struct, or null if there is no match. The join is null-safe.
    The lookup is checkpointed first so that Spark knows its size: it can broadcast a small lookup before
    shuffling any text, and split skewed join keys for a large one.
    """
    key_name = _get_unused_column_name(df)
    keyed = df.withColumn(key_name, join_key)
    entry_name = _get_unused_column_name(keyed)
    entries = checkpoint_to_parquet(lookup).select(struct("*").alias(entry_name))
    joined = keyed.join(
        entries, col(key_name).eqNullSafe(col(entry_name)["key"]), "left"
    )
    return joined.withColumns(build_columns(col(entry_name))).drop(key_name, entry_name)
