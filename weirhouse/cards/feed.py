"""File layouts and columns of the card feed. All values arrive as strings."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_extract

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.numbers import exceeds, parse_decimal
from weirhouse.functions.times import (
    DATE_PATTERN,
    epoch_millis,
    parse_date,
    parse_wall_time,
)
from weirhouse.sources.delimited import CsvFormat
from weirhouse.sources.tables import create_empty_df, read_table
from weirhouse.storage import folders

# The status value of an issued card (Russian for "issued"), and the amount above which spend counts as high.
ISSUED_STATUS = "выдана"
HIGH_SPEND_THRESHOLD = 300


class FileKind(NamedTuple):
    table: str
    prefix: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all delivered rows from a data directory, including each row's source `file_name`."""
        return read_table(
            spark, data_dir, self.table, f"{self.schema}, file_name string"
        )

    def file_name(self, day: date | str) -> str:
        return f"{self.prefix}{day}.csv"


ORDERS = FileKind(
    "card_orders",
    "cards_",
    ("card_num_md5", "card_order_dt", "url", "cookie", "load_date"),
)
STATUSES = FileKind(
    "card_statuses",
    "cards_status_",
    ("status", "status_datetime", "card_num", "card_num_md5", "load_date"),
)
TRANSACTIONS = FileKind(
    "card_transactions",
    "transactions_",
    ("card_num", "amount", "transaction_datetime", "load_date"),
)
FILE_KINDS = (ORDERS, STATUSES, TRANSACTIONS)


class CardFeed(NamedTuple):
    """The order, status and transaction DataFrames of the card feed."""

    orders: DataFrame
    statuses: DataFrame
    transactions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CardFeed":
        return cls(*[kind.read(spark, data_dir) for kind in FILE_KINDS])

    def where(self, condition: Column) -> "CardFeed":
        return CardFeed(*[df.where(condition) for df in self])

    def on_time(self) -> "CardFeed":
        """Keep only rows whose `load_date` matches the date in their file name."""
        return self.where(col("load_date") == extract_file_date())


@dataclass(frozen=True)
class DropFolder:
    """Landing directory for the daily semicolon-delimited files, each a single file or a directory of part files.

    Feed fields contain no line breaks, so large files can be split across tasks. Override `csv` if fields can
    span multiple lines.
    """

    spark: SparkSession
    path: str
    csv: CsvFormat = CsvFormat(separator=";", line_end=None, line_breaks=False)

    def _files(self, kind: FileKind) -> dict[date, str]:
        paths_by_date = {}
        for path in folders.glob_paths(
            self.spark, f"{self.path}/{kind.file_name('????-??-??')}"
        ):
            try:
                paths_by_date[
                    date.fromisoformat(
                        path.removesuffix(".csv").rpartition(kind.prefix)[2]
                    )
                ] = path
            except ValueError:
                continue
        return paths_by_date

    def dates(self) -> list[date]:
        """Return the sorted dates that have at least one file."""
        return sorted({day for kind in FILE_KINDS for day in self._files(kind)})

    def read(self, dates: Iterable[date]) -> CardFeed:
        """Read the files for the given dates, dropping rows whose `load_date` does not match the file date.

        A missing file is treated as empty.
        """
        requested_dates = set(dates)
        return CardFeed(
            *[self._read_kind(kind, requested_dates) for kind in FILE_KINDS]
        )

    def _read_kind(self, kind: FileKind, dates: set[date]) -> DataFrame:
        paths = [path for day, path in self._files(kind).items() if day in dates]
        if not paths:
            return create_empty_df(self.spark, kind.schema)
        expected_file = concat(lit(f"/{kind.prefix}"), "load_date", lit(".csv"))
        return self.csv.read(self.spark, paths, kind.schema).where(
            col("_metadata.file_path").contains(expected_file)
        )


def extract_file_date() -> Column:
    """Extract the date string from `file_name`, or an empty string if there is none."""
    return regexp_extract("file_name", DATE_PATTERN, 0)


def is_issued() -> Column:
    return null_as_false(col("status") == ISSUED_STATUS)


def parse_load_date() -> Column:
    return parse_date(col("load_date"))


def parse_amount() -> Column:
    return parse_decimal(col("amount"), 12, 2)


def parse_transaction_time() -> Column:
    return parse_wall_time(col("transaction_datetime"))


def parse_status_time() -> Column:
    return parse_wall_time(col("status_datetime"))


def aggregate_first_spend(transactions_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's earliest transaction time (`first_ms`) and whether any amount then was high (`was_high`).

    Keys with no parseable transaction time are dropped.
    """
    # Pack the timestamp and high-spend flag into one number so that a plain `min` finds both without a sort.
    packed = epoch_millis(parse_transaction_time()) * 2 + (
        ~exceeds(col("amount"), HIGH_SPEND_THRESHOLD)
    ).cast("int")
    first_spend_df = (
        transactions_df.groupBy(*keys)
        .agg(F.min(packed).alias("packed"))
        .where("packed IS NOT NULL")
    )
    return first_spend_df.selectExpr(
        *keys, "packed >> 1 AS first_ms", "packed & 1 = 0 AS was_high"
    )
