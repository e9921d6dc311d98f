"""End-to-end tests that build the card mart from files on disk. All card numbers are synthetic."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows
from weirhouse.cards.feed import FILE_KINDS, TRANSACTIONS, DropFolder
from weirhouse.cards.intake import TypedTransactions
from weirhouse.cards.mart import CardMart, PublishedMart
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.load_log import LoadLog

FIRST = date(2024, 7, 31)
SECOND = date(2024, 8, 1)
THIRD = date(2024, 8, 2)
NOW = datetime(2024, 8, 15, 12)


def write_daily_files(
    folder, day: date, first_amounts: dict[str, list[str]], kinds=FILE_KINDS
) -> None:
    """Write one day's feed files for the given issued cards.

    Each card with amounts gets first transactions tied on timestamp, followed by one large transaction.
    """
    first_txns = [
        f"{card};{amount};{day} 10:00:00"
        for card, amounts in first_amounts.items()
        for amount in amounts
    ]
    contents = (
        [
            f"md5-{card};{day} 08:00:00;https://cards.example;visit"
            for card in first_amounts
        ],
        [f"выдана;{day} 09:00:00;{card};md5-{card}" for card in first_amounts],
        first_txns
        + [
            f"{card};500;{day} 11:00:00"
            for card, amounts in first_amounts.items()
            if amounts
        ],
    )
    folder.mkdir(exist_ok=True)
    for kind, lines in zip(kinds, contents):
        text = "\n".join([";".join(kind.columns), *[f"{line};{day}" for line in lines]])
        (folder / kind.file_name(day)).write_text(text, encoding="utf-8")


@pytest.fixture
def mart(spark, tmp_path):
    return CardMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def run(spark, mart, tmp_path):
    def run_days(*days: date) -> LoadLog:
        log = LoadLog(spark, str(tmp_path / "log"))
        mart.run_daily(DropFolder(spark, str(tmp_path / "drop")), days, log, NOW)
        return log

    return run_days


def test_largest_first_transaction_determines_level(mart, run, tmp_path):
    write_daily_files(
        tmp_path / "drop",
        FIRST,
        {"001": ["95.0", "410.5"], "002": ["300.00"], "003": ["300.5"], "004": []},
    )
    run(FIRST)
    assert_rows(
        mart.table.read().select("card_num", "transaction_level"),
        [("001", True), ("002", False), ("003", True)],
    )


def test_rerun_overwrites_partition_and_missing_file_does_not_block_other_days(
    spark, mart, run, tmp_path
):
    write_daily_files(tmp_path / "drop", FIRST, {"001": ["1"]})
    write_daily_files(tmp_path / "drop", SECOND, {"002": ["1"]})
    write_daily_files(tmp_path / "drop", THIRD, {"003": ["1"]}, kinds=FILE_KINDS[:2])
    (tmp_path / "drop" / "cards_2024-13-01.csv").touch()
    assert DropFolder(spark, str(tmp_path / "drop")).dates() == [FIRST, SECOND, THIRD]
    run(FIRST, SECOND, THIRD)
    write_daily_files(tmp_path / "drop", FIRST, {"001": []})
    log = run(FIRST)
    assert_rows(
        mart.table.read().select("card_num", "partition_date"), [("002", str(SECOND))]
    )
    expected_counts = [
        (str(FIRST), 1),
        (str(SECOND), 1),
        (str(THIRD), 0),
        (str(FIRST), 0),
    ]
    assert_rows(log.read().select("load_date", "total_rows"), expected_counts)


def test_published_days_are_immutable(spark, mart, run, tmp_path):
    published = PublishedMart(spark, str(tmp_path / "warehouse"))
    write_daily_files(tmp_path / "drop", FIRST, {"001": ["1"]})
    run(FIRST)
    published.publish(mart, [FIRST, SECOND])
    for day in (FIRST, SECOND, THIRD):
        write_daily_files(tmp_path / "drop", day, {"002": ["1"]})
    run(FIRST, SECOND, THIRD)
    for _ in range(2):
        published.publish(mart, [FIRST, SECOND])
    assert_rows(
        published.read().select("card_num", "load_date"),
        [("001", str(FIRST)), ("002", str(SECOND))],
    )
    assert {path.name for path in tmp_path.glob("warehouse/month*")} == {
        "month_key=202407",
        "month_key=202408",
    }


def test_quarantine_preserves_raw_values(spark, tmp_path):
    valid, invalid = (
        ("0" * 16, amount, "2024-08-01 10:00:00", "2024-08-01", "f.csv")
        for amount in ("58.697", "412,50")
    )
    transactions = TypedTransactions(spark, str(tmp_path))
    transactions.load(
        create_literal_df(
            spark, [valid, invalid], f"{TRANSACTIONS.schema}, file_name string"
        )
    )
    assert_rows(transactions.quarantine.read(), [(*invalid, "amount")])
    assert_rows(transactions.table.read().selectExpr("string(amount)"), [("58.69",)])
