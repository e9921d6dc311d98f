"""Profiling and type inference for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, coalesce, col, count, lit, when

from weirhouse.functions.logic import first_matching_name
from weirhouse.functions.text import empty_as_null, is_full_match
from weirhouse.functions.times import parse_date, parse_wall_time

# One bit per type, narrowest first. A column matches a type only if all of its values do.
_TYPE_BITS = {"integer": 1, "decimal": 2, "date": 4, "timestamp": 8}
_INTEGER = r"-?(?:0|[1-9]\d{0,17})"


def _matching_type_mask(value: Column) -> Column:
    return (
        when(
            is_full_match(value, _INTEGER),
            _TYPE_BITS["integer"] | _TYPE_BITS["decimal"],
        )
        .when(is_full_match(value, rf"{_INTEGER}\.\d+"), _TYPE_BITS["decimal"])
        .when(parse_date(value).isNotNull(), _TYPE_BITS["date"])
        .when(parse_wall_time(value).isNotNull(), _TYPE_BITS["timestamp"])
        .when(value != "", 0)
    )


def infer_types(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the non-empty value count (`filled`) and `inferred_type` for each group and non-grouping column.

    Numbers with leading zeros are treated as identifiers and stay `text`, as does a column without values.
    """
    unpivoted = df.unpivot(list(group_by), None, "column_name", "value")
    column_stats = unpivoted.groupBy(*group_by, "column_name").agg(
        count(empty_as_null(col("value"))).alias("filled"),
        bit_and(_matching_type_mask(col("value"))).alias("types"),
    )
    narrowest_type = first_matching_name(
        {name: col("types").bitwiseAND(bit) > 0 for name, bit in _TYPE_BITS.items()}
    )
    return column_stats.withColumn(
        "inferred_type", coalesce(narrowest_type, lit("text"))
    ).drop("types")
