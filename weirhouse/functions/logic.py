"""Null-safe predicates and lookups implemented as CASE expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(
        *[when(condition, lit(name)) for name, condition in conditions.items()]
    )


def replace_values(value: Column, replacements: Mapping[object, object]) -> Column:
    """Replace exact matches in a single pass, leaving other values unchanged."""
    return coalesce(
        *[when(value == old, lit(new)) for old, new in replacements.items()], value
    )
