"""The daily debit-card mart: building it in the lake, publishing it to the warehouse and monitoring it."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.cards.feed import (
    CardFeed,
    DropFolder,
    extract_file_date,
    aggregate_first_spend,
    is_issued,
    parse_load_date,
)
from weirhouse.functions.numbers import zero_if_null
from weirhouse.functions.text import empty_as_null
from weirhouse.functions.times import month_key, parse_date
from weirhouse.operators.joins import skew_join
from weirhouse.run_times import DEFAULT_FIRST_LOAD, DEFAULT_NOW
from weirhouse.sources.delimited import CsvFormat
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.load_log import LoadLog

MART_NAME = "debit_cards"

_FACT_SCHEMA = "card_order_dt string, card_num string, cookie string, url string, transaction_level boolean, status_flag boolean"


def build_mart(feed: CardFeed) -> DataFrame:
    """Build one row per card, status and order for each date on which the card also had a transaction.

    `transaction_level` indicates whether the day's first spend was high, and `status_flag` whether the card
    was issued. `load_date` is part of every join key, so one job builds any number of dates independently.
    Each input is deduplicated before the join to limit fan-out on high-volume cards.
    """

    def select_distinct(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            "load_date", *[empty_as_null(col(name)).alias(name) for name in columns]
        ).distinct()

    first_spend_df = aggregate_first_spend(
        feed.transactions, ["load_date", "card_num"]
    ).drop("first_ms")
    statuses_df = select_distinct(feed.statuses, "card_num", "card_num_md5", "status")
    orders_df = select_distinct(
        feed.orders, "card_num_md5", "card_order_dt", "url", "cookie"
    )
    used_cards_df = skew_join(statuses_df, first_spend_df, ["load_date", "card_num"])
    matched_df = (
        skew_join(orders_df, used_cards_df, ["load_date", "card_num_md5"])
        .drop("card_num_md5")
        .distinct()
    )
    return matched_df.select(
        "card_order_dt",
        "card_num",
        "cookie",
        "url",
        col("was_high").alias("transaction_level"),
        is_issued().alias("status_flag"),
        col("load_date").alias("partition_date"),
        "load_date",
    )


def count_per_date(mart_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the mart's row count (`total_rows`) for each given date, for the load log."""
    dates_df = create_literal_df(
        mart_df.sparkSession, [(str(day),) for day in dates], "load_date string"
    )
    counts_df = dates_df.join(mart_df.groupBy("load_date").count(), "load_date", "left")
    return counts_df.select("load_date", zero_if_null("count").alias("total_rows"))


class CardMart:
    """The mart's lake table: CSV with a header, partitioned by date. A run overwrites only the dates it processes."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_FACT_SCHEMA}, partition_date string, load_date string"
        self.table = CsvFormat().table(
            spark, path, schema, partition_by=["partition_date"]
        )

    def run_daily(
        self, source: DropFolder, dates: Sequence[date], log: LoadLog, now: datetime
    ) -> None:
        """Build each date's partition from that date's three files, and log its row count."""
        self.table.replace_partitions(build_mart(source.read(dates)), dates)
        log.record(
            MART_NAME, count_per_date(self.table.read_partitions(dates), dates), now
        )

    def backfill(self, feed: CardFeed, start_date: date, end_date: date) -> None:
        """Rebuild an inclusive date range from all of its rows, regardless of which file they arrived in."""
        # Valid date strings sort chronologically, and only a string comparison is pushed down to the scan.
        filtered_feed = feed.where(
            col("load_date").between(str(start_date), str(end_date))
            & parse_load_date().isNotNull()
        )
        self.table.replace_partitions(
            build_mart(filtered_feed), self.table.days_stored(start_date, end_date)
        )


class PublishedMart:
    """The mart's warehouse table, partitioned by month. Published dates are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_FACT_SCHEMA}, load_date string, month_key int"
        self.table = LakeTable(
            spark, path, schema, partition_by=["month_key"], sort_by=["card_order_dt"]
        )

    def publish(self, mart: CardMart, dates: Sequence[date]) -> None:
        """Append the given dates from the lake, skipping any that already have rows in the warehouse."""
        months = {day.year * 100 + day.month for day in dates}
        published_dates = {
            row.load_date
            for row in self.table.read_partitions(months)
            .select("load_date")
            .distinct()
            .collect()
        }
        if missing_dates := [day for day in dates if str(day) not in published_dates]:
            self.table.append(
                mart.table.read_partitions(missing_dates).withColumn(
                    "month_key", month_key(parse_load_date())
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("month_key")


def _get_mart_dates(feed: CardFeed) -> list[date]:
    """Return the sorted dates that have a card order; no other date can have mart rows."""
    dates_df = (
        feed.orders.select("load_date").distinct().select(parse_load_date()).dropna()
    )
    return sorted(day for (day,) in dates_df.collect())


def card_mart_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart for all dates in the feed, including late-arriving rows."""
    feed = CardFeed.read(spark, data_dir)
    mart = CardMart(spark, target or new_checkpoint_path(spark, "card_mart"))
    if mart_dates := _get_mart_dates(feed):
        mart.backfill(feed, mart_dates[0], mart_dates[-1])
    return mart.table.read()


def card_mart_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load: datetime = DEFAULT_FIRST_LOAD,
) -> DataFrame:
    """Publish the mart from on-time rows dated before `first_load`, then publish again after a full backfill."""
    feed = CardFeed.read(spark, data_dir)
    base_path = target or new_checkpoint_path(spark, "card_publishing")
    mart = CardMart(spark, f"{base_path}/lake")
    published_mart = PublishedMart(spark, f"{base_path}/warehouse")
    mart_dates = _get_mart_dates(feed)
    for batch, dates in (
        (feed.on_time(), [day for day in mart_dates if day < first_load.date()]),
        (feed, mart_dates),
    ):
        if dates:
            mart.backfill(batch, dates[0], dates[-1])
            published_mart.publish(mart, dates)
    return published_mart.read()


def card_mart_monitoring(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    now: datetime = DEFAULT_NOW.replace(hour=12),
) -> DataFrame:
    """Log daily mart row counts without late rows and, a day later, with them, then rebuild the monitoring table."""
    feed = CardFeed.read(spark, data_dir)
    base_path = target or new_checkpoint_path(spark, "card_monitoring")
    file_dates_df = (
        feed.orders.select("file_name")
        .distinct()
        .select(parse_date(extract_file_date()))
        .dropna()
    )
    dates = sorted({day for (day,) in file_dates_df.collect()})
    log = LoadLog(spark, f"{base_path}/log")
    log.record(MART_NAME, count_per_date(build_mart(feed.on_time()), dates), now)
    log.record(
        MART_NAME, count_per_date(build_mart(feed), dates), now + timedelta(days=1)
    )
    return log.rebuild_monitoring(f"{base_path}/monitoring")
