"""Ingestion checks for the card feed: daily file inventory, type inference and typed loading."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    regexp_extract,
    struct,
    when,
)

from weirhouse.cards.feed import (
    FILE_KINDS,
    TRANSACTIONS,
    CardFeed,
    FileKind,
    parse_transaction_time,
    parse_amount,
    parse_load_date,
)
from weirhouse.functions.logic import first_matching_name
from weirhouse.functions.numbers import zero_if_null
from weirhouse.functions.text import is_full_match
from weirhouse.functions.times import parse_date
from weirhouse.operators.calendar import explode_date_range
from weirhouse.operators.joins import union_all
from weirhouse.operators.profiling import infer_types
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable

# Fallback start date of the feed, used until a card orders file has arrived.
DEFAULT_FIRST_DAY = date(2024, 8, 1)

_ROW_COUNT_COLUMNS = ("order_rows", "status_rows", "transaction_rows")


def _cast_transactions(transactions_df: DataFrame) -> DataFrame:
    """Add `typed`, a struct of the four cast values, and `rejected_for`, the first field that failed to cast."""
    typed_columns = {
        "card_num": when(is_full_match(col("card_num"), r"\d{16}"), col("card_num")),
        "amount": parse_amount(),
        "transaction_ts": parse_transaction_time(),
        "load_date": parse_load_date(),
    }
    typed_struct = struct(
        *[column.alias(name) for name, column in typed_columns.items()]
    )
    # Filters cannot be pushed down below a generator, so each value is cast only once.
    cast_df = transactions_df.withColumn("typed", explode(array(typed_struct)))
    return cast_df.withColumn(
        "rejected_for",
        first_matching_name({name: isnull(f"typed.{name}") for name in typed_columns}),
    )


class TypedTransactions:
    """A typed transactions table, plus a quarantine table that keeps the raw strings of rejected rows."""

    def __init__(self, spark: SparkSession, base_path: str):
        typed_schema = "card_num string, amount decimal(12,2), transaction_ts timestamp_ntz, load_date date"
        raw_schema = "card_num string, amount string, transaction_datetime string, load_date string"
        self.table = LakeTable(
            spark, f"{base_path}/typed", f"{typed_schema}, file_name string"
        )
        self.quarantine = LakeTable(
            spark,
            f"{base_path}/quarantine",
            f"{raw_schema}, file_name string, rejected_for string",
        )

    def load(self, transactions_df: DataFrame) -> None:
        cast_df = _cast_transactions(transactions_df)
        run_concurrently(
            transactions_df.sparkSession,
            lambda: self.table.append(
                cast_df.where("rejected_for IS NULL").select("typed.*", "file_name")
            ),
            lambda: self.quarantine.append(cast_df.where("rejected_for IS NOT NULL")),
        )

    def read_all(self) -> DataFrame:
        """Return the typed union of valid and quarantined rows, with nulls for values that failed to cast."""
        rejected_df = _cast_transactions(self.quarantine.read()).select(
            "typed.*", "file_name", "rejected_for"
        )
        return self.table.read().unionByName(rejected_df, allowMissingColumns=True)


def file_inventory(feed: CardFeed) -> DataFrame:
    """Count the rows in each day's three files, from the first date with card orders to the last with any file."""

    def count_by_file(kind: FileKind, df: DataFrame, label: str) -> DataFrame:
        file_date = parse_date(
            regexp_extract("file_name", rf"\A{re.escape(kind.prefix)}(.*)\.csv\z", 1)
        )
        return (
            df.groupBy("file_name")
            .count()
            .select(file_date.alias("file_date"), lit(label).alias("of"), "count")
        )

    file_counts_df = union_all(map(count_by_file, FILE_KINDS, feed, _ROW_COUNT_COLUMNS))
    start_date = coalesce(
        F.min(when(col("of") == "order_rows", col("file_date"))), lit(DEFAULT_FIRST_DAY)
    )
    bounds_df = file_counts_df.where("count > 0").agg(
        start_date.alias("first"), F.max("file_date").alias("last")
    )
    dates_df = bounds_df.select(
        explode_date_range(col("first"), col("last")).alias("file_date")
    )
    counts = [
        zero_if_null(F.sum(when(col("of") == label, col("count")))).alias(label)
        for label in _ROW_COUNT_COLUMNS
    ]
    inventory_df = (
        dates_df.join(file_counts_df, "file_date", "left")
        .groupBy("file_date")
        .agg(*counts)
    )
    return inventory_df.withColumn("complete", least(*_ROW_COUNT_COLUMNS) > 0)


def card_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date of the card feed and flag whether all of its files have arrived."""
    return file_inventory(CardFeed.read(spark, data_dir))


def card_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file to detect schema drift."""
    return union_all(
        infer_types(df, ["file_name"]).select(lit(kind.table).alias("table_name"), "*")
        for kind, df in zip(FILE_KINDS, CardFeed.read(spark, data_dir))
    )


def card_transactions_typed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each transaction to the typed table or the quarantine table, and return the rows of both."""
    transactions_df = TRANSACTIONS.read(spark, data_dir)
    tables = TypedTransactions(
        spark, target or new_checkpoint_path(spark, "typed_transactions")
    )
    tables.load(transactions_df)
    return tables.read_all()
