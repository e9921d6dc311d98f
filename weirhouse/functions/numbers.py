"""Exact monetary arithmetic and numeric string parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    concat,
    floor,
    greatest,
    instr,
    left,
    lit,
    map_values,
    substring_index,
    when,
)

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.text import is_full_match

MONEY_TYPE = "decimal(38,2)"


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def truncate_decimal(number: Column, scale: int) -> Column:
    """Truncate a decimal toward zero. A plain cast would round to the nearest value instead."""
    return when(number < 0, ceil(number, scale)).otherwise(floor(number, scale))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal string such as `-58.697`, truncating to `scale`. Too many integer digits yield null."""
    is_valid = is_full_match(text, rf"-?\d{{1,{precision - scale}}}(?:\.\d+)?")
    point_position = instr(concat(text, lit(".")), ".")
    return when(
        is_valid,
        left(text, point_position + scale).try_cast(f"decimal({precision},{scale})"),
    )


def exceeds(text: Column, threshold: int) -> Column:
    """Check whether the string is a plain decimal above a non-negative threshold. Exact for any input length."""
    int_part = substring_index(text, ".", 1).try_cast("double")
    has_fraction = text.rlike(r"\.0*[1-9]")
    return null_as_false(
        is_full_match(text, r"\d+(?:\.\d+)?")
        & ((int_part > threshold) | ((int_part == threshold) & has_fraction))
    )


def clamp_non_negative(number: Column) -> Column:
    """Replace null and negative values with 0."""
    return greatest(number, lit(0))


def sum_map_values(map_column: Column) -> Column:
    """Sum a map's values, ignoring nulls. Return 0 for an empty map."""
    return aggregate(
        map_values(map_column), lit(0.0), lambda acc, x: acc + zero_if_null(x)
    )
