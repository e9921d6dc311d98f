import csv
from datetime import date, datetime
from itertools import product

import pytest

from tests.compare import assert_rows, to_sorted_rows
from weirhouse.sources.delimited import CsvFormat
from weirhouse.sources.http import fetch_urls
from weirhouse.sources.tables import create_literal_df


@pytest.mark.parametrize(
    "dialect", [CsvFormat(), CsvFormat(";", header=False)], ids=["header", "no header"]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path, dialect):
    texts = [
        "".join(chars) for chars in product(["", *'",;\\\n\r \t#ё\0\ufeff'], repeat=3)
    ] + ["x" * 100_000, None]
    timestamp = datetime(2024, 8, 1, 1, 2, 3, 456789)
    table = dialect.table(
        spark, str(tmp_path / "export"), "at timestamp_ntz, middle string, last string"
    )
    table.replace(
        create_literal_df(
            spark, [(timestamp, text, text) for text in texts], table.schema
        )
    )
    assert_rows(
        table.read(), [(timestamp, text or None, text or None) for text in texts]
    )


def test_external_csv_columns_are_mapped_by_position(spark, tmp_path):
    rows = [(1, "000000000042", 'a, "b"\nc'), (2, None, None)]
    with open(path := tmp_path / "clients.csv", "w", newline="") as file:
        csv.writer(file).writerows([("order", "tax", "text"), *rows])
    dialect = CsvFormat(line_end=None)
    schema = "order_id int, inn string, address string"
    assert_rows(dialect.read(spark, str(path), schema), rows)
    assert_rows(
        dialect.read_by_header(spark, str(path), "order int, tax string, text string"),
        rows,
    )
    with pytest.raises(Exception, match="header"):
        to_sorted_rows(dialect.read_by_header(spark, str(path), schema))
    assert dict(dialect.read_undeclared(spark, str(path)).dtypes)["order"] == "string"
    assert (
        dict(dialect.read_undeclared(spark, str(path), infer_types=True).dtypes)[
            "order"
        ]
        == "int"
    )


def test_malformed_value_fails_only_strict_read(spark, tmp_path):
    (path := tmp_path / "t.csv").write_text("a,b\n1,x\nnope,y\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        to_sorted_rows(CsvFormat().read(spark, str(path), "a int, b string"))
    lenient_rows = to_sorted_rows(
        CsvFormat().read_leniently(spark, str(path), "a int, b string")
    )
    assert [(a, b, record and record.strip()) for a, b, record in lenient_rows] == [
        (None, "y", "nope,y"),
        (1, "x", None),
    ]


def test_failed_request_returns_row_without_raising(spark, tmp_path):
    (tmp_path / "there.json").write_text("ёж", encoding="utf-8")
    urls = [(name, (tmp_path / f"{name}.json").as_uri()) for name in ("there", "gone")]
    responses = fetch_urls(
        create_literal_df(spark, urls, "name string, url string"), connections=2
    )
    assert_rows(responses.drop("url"), [("there", 200, "ёж"), ("gone", None, None)])
