"""Strict JSON parsing, evaluated once per row.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value, and cannot
distinguish malformed input from a document with missing fields. The input is therefore wrapped as the first
element of a two-element array, which only parses intact if the input is exactly one well-formed value. The
array is nested in a two-entry map whose last key is a random sentinel. Input that closes the array itself is
detected because it either adds a map entry or ends the document before the sentinel.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from weirhouse.functions.logic import null_as_false

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}
_SENTINEL = secrets.token_hex(16)


def _parse_wrapped(text: Column, value_type: str) -> Column:
    wrapped = concat(
        lit('{"sealed":{"text":['), text, lit(f',null],"{_SENTINEL}":null}}}}')
    )
    return from_json(
        wrapped,
        f"sealed map<string, array<{value_type}>>, refused string",
        _STRICT_JSON_OPTIONS,
    )


def _is_fully_parsed(parsed: Column) -> Column:
    has_expected_keys = map_keys(parsed["sealed"]) == lit(["text", _SENTINEL])
    return null_as_false(
        parsed["refused"].isNull()
        & has_expected_keys
        & (size(parsed["sealed"]["text"]) == 2)
    )


def _build_parse_result(*values: Column | bool | None) -> Column:
    field_names = ("doc", "is_json", "is_object", "is_typed")
    return struct(*[lit(value).alias(name) for name, value in zip(field_names, values)])


def parse_json(df: DataFrame, column: str, schema: str = "struct<>") -> DataFrame:
    """Parse a JSON string column with the given struct or map schema, adding four columns:

    - `doc`: the parsed object, or null if the input is not a valid JSON object;
    - `is_json`: whether the input is a single valid JSON value of any type;
    - `is_object`: whether that value is an object;
    - `is_typed`: whether it is an object whose declared fields all match their schema types.
    """
    text = col(column)

    def validate_parsed(parsed: Column) -> Column:
        matches_schema = _is_fully_parsed(parsed)
        value = get(parsed["sealed"]["text"], 0)
        # Any JSON value can be read as a string, so a second parse separates syntax errors from type mismatches.
        is_json = _is_fully_parsed(_parse_wrapped(text, "string"))
        return (
            when(
                matches_schema,
                _build_parse_result(value, True, value.isNotNull(), value.isNotNull()),
            )
            .when(
                is_json, _build_parse_result(value, True, text.rlike(r"\A\s*\{"), False)
            )
            .otherwise(_build_parse_result(None, False, False, False))
        )

    # The generator blocks predicate pushdown, so downstream filters reuse its result instead of reparsing.
    return df.select(
        "*", inline(transform(array(_parse_wrapped(text, schema)), validate_parsed))
    )
