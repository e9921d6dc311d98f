"""Test column expressions against hand-computed values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.awkward import MALFORMED_JSON, UUIDS
from tests.compare import assert_rows, to_sorted_rows
from weirhouse.functions import logic, numbers, text, times
from weirhouse.functions.hashing import row_hash
from weirhouse.functions.json import parse_json
from weirhouse.plans.explain import PlanSummary
from weirhouse.sources.tables import create_literal_df


@pytest.fixture
def check(spark):
    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(to_sorted_rows(input_df.select("value", function(col("value")))))
            == cases
        )

    return assert_cases


def test_parse_iso_time_converts_to_utc_and_truncates_to_seconds(check):
    valid_cases = {
        "2020-04-08T20:12:46.705813+03:00": datetime(2020, 4, 8, 17, 12, 46),
        "2024-02-29 23:59:59.9999999-0430": datetime(2024, 3, 1, 4, 29, 59),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "",
        "junk",
        "2024-03-05",
        "2023-02-29T00:00:00",
        "2024-03-05T10:00:60",
        "2024-03-05T10:00:00\n",
        None,
    ]
    check(times.parse_iso_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_wall_time_and_date_parsers_require_exact_format(check):
    check(
        times.parse_wall_time,
        {
            "2024-07-31 10:15:00": datetime(2024, 7, 31, 10, 15),
            "2024-07-31T10:15:00": None,
        },
    )
    check(
        times.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2024-2-9": None,
            "0000-01-01": None,
            " 2024-02-29": None,
        },
    )


def test_out_of_range_epoch_values_return_null(check):
    check(
        times.from_epoch_millis,
        {-1: datetime(1969, 12, 31, 23, 59, 59, 999000), 2**63 - 1: None},
        "bigint",
    )
    check(
        times.from_epoch_micros,
        {1704153599999999: datetime(2024, 1, 1, 23, 59, 59, 999999), -(2**63): None},
        "bigint",
    )


def test_parse_years_as_months(check):
    check(
        times.parse_years_as_months,
        {
            "7 years": 84,
            "1 year": 12,
            "0 years": 0,
            "1000 years": None,
            "7 Years": None,
        },
    )


def test_decimals_are_truncated_toward_zero(check):
    valid_cases = {
        "58.697": Decimal("58.69"),
        "-58.697": Decimal("-58.69"),
        "95": Decimal("95"),
        "0." + "9" * 60: Decimal("0.99"),
    }
    check(
        lambda value: numbers.parse_decimal(value, 12, 2),
        valid_cases | dict.fromkeys(["412,50", "1e3", "+1", "12345678901"]),
    )
    truncation_cases = {
        Decimal("0.2970"): Decimal("0.29"),
        Decimal("-0.2970"): Decimal("-0.29"),
    }
    check(
        lambda value: numbers.truncate_decimal(value, 2),
        truncation_cases,
        "decimal(38,4)",
    )


def test_exceeds_compares_amounts_without_precision_loss(check):
    above_threshold = ["300.5", "410.5", "0301", "300." + "0" * 40 + "1", "9" * 400]
    other_inputs = [
        "95.0",
        "300",
        "300.00",
        "299." + "9" * 40,
        "-400",
        "4e2",
        "n/a",
        None,
    ]
    check(
        lambda value: numbers.exceeds(value, 300),
        dict.fromkeys(above_threshold, True) | dict.fromkeys(other_inputs, False),
    )


def test_uuid_normalization_and_ipv4_validation(check):
    check(
        text.uuid_or_nil,
        {
            UUIDS[5].upper(): UUIDS[5],
            UUIDS[5] + "\n": text.NIL_UUID,
            None: text.NIL_UUID,
        },
    )
    check(
        text.is_ipv4,
        {
            "0.10.199.255": True,
            "300.1.1.1": False,
            "1.2.3.04": False,
            "1.2.3": False,
            None: None,
        },
    )


def test_comma_segment_extracts_trimmed_value(check):
    check(
        lambda place: text.comma_segment(place, 1),
        {"a, b, c": "b", "a,": "", "open sea": None, None: None},
    )


def test_replace_values_does_not_chain_replacements(check):
    check(
        lambda value: logic.replace_values(value, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "z": "z", None: None},
    )


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        (None, None),
        ("", ""),
    ]
    hashes_df = create_literal_df(spark, pairs, "x string, y string").select(
        row_hash(["x", "y"])
    )
    assert len(set(to_sorted_rows(hashes_df))) == len(pairs)


def test_only_strict_json_is_valid(spark):
    malformed = [
        *MALFORMED_JSON,
        '{"a": 01}',
        '{"b": "\t"}',
        '{"b": "\\x"}',
        '{"a": 1}]',
        '{"a": 1}, null',
        '﻿{"a": 1}',
    ]
    cases = dict.fromkeys(malformed, (None, False, False, False)) | {
        ' {"b": [{}],\n"a": 1} ': (1, True, True, True),
        '{"a": "one"}': (None, True, True, False),
        "{}": (None, True, True, True),
        '[{"a": 1}]': (None, True, False, False),
        "null": (None, True, False, False),
        '"{}"': (None, True, False, False),
    }
    parsed_df = parse_json(
        create_literal_df(spark, [(body,) for body in cases], "body string"),
        "body",
        "struct<a int>",
    )
    result_df = parsed_df.select("body", "doc.a", "is_json", "is_object", "is_typed")
    assert_rows(result_df, [(body, *expected) for body, expected in cases.items()])


def test_filters_on_parsed_fields_do_not_reparse_json(spark):
    parsed_df = parse_json(
        spark.range(1).selectExpr("string(id) AS body"), "body", "struct<a int, b int>"
    )
    filtered_df = parsed_df.where("is_object AND doc.a > 0 AND doc.b > 0")
    assert PlanSummary.of(filtered_df).text.count("from_json") == PlanSummary.of(
        parsed_df
    ).text.count("from_json")
