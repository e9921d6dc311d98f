"""Table-level monitoring reports."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    map_keys,
    shiftright,
    size,
    sort_array,
    to_date,
    when,
)

from weirhouse.cards.feed import FILE_KINDS, extract_file_date
from weirhouse.functions.json import parse_json
from weirhouse.functions.numbers import sum_map_values, zero_if_null
from weirhouse.functions.times import date_literal, parse_date, timestamp_ntz_literal
from weirhouse.operators.calendar import fill_missing_days
from weirhouse.operators.joins import union_all
from weirhouse.run_times import DEFAULT_NOW
from weirhouse.sales.tables import SALES_TABLES
from weirhouse.sources.tables import read_table
from weirhouse.streaming.logs import ArchivedLog

# Load timestamp column for each table.
LOAD_TIME_COLUMNS = {
    **{f"raw_{spec.name}": "uploaded_at" for spec in SALES_TABLES},
    "app_installs": "committed_at",
    "topic_messages": "kafka_ts",
}


def compute_freshness(
    load_times: Mapping[str, DataFrame], since: datetime
) -> DataFrame:
    """Return one row of freshness metrics per table, including empty tables.

    `load_times` maps each table name to a single-column DataFrame of load timestamps.
    """

    def summarize_loads(table_name: str, timestamps: DataFrame) -> DataFrame:
        load_counts = timestamps.toDF("loaded_at").groupBy("loaded_at").count()
        return load_counts.agg(
            lit(table_name).alias("table_name"),
            zero_if_null(F.sum("count")).alias("total_rows"),
            count("loaded_at").alias("load_times"),
            F.max("loaded_at").alias("newest_load"),
            zero_if_null(
                F.sum(
                    when(col("loaded_at") >= timestamp_ntz_literal(since), col("count"))
                )
            ).alias("recent_rows"),
        )

    return union_all(
        summarize_loads(name, timestamps) for name, timestamps in load_times.items()
    )


def table_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, minutes: int = 10
) -> DataFrame:
    """Report each table's latest load time and the number of rows loaded in the last `minutes` minutes."""
    load_times = {
        name: read_table(spark, data_dir, name, f"{column} timestamp_ntz")
        for name, column in LOAD_TIME_COLUMNS.items()
    }
    return compute_freshness(load_times, now - timedelta(minutes=minutes))


def detect_volume_changes(
    arrivals: DataFrame, end_date: date, days: int, factor: float
) -> DataFrame:
    """Compare the row count per (`dataset`, `day`) with the median of the preceding `days` days.

    `is_unusual` is true if the two differ by more than a factor of `factor`. Missing days are zero-filled
    through `end_date`, so a stalled feed is also flagged.
    """
    daily_counts = (
        arrivals.where("day IS NOT NULL")
        .groupBy("dataset", "day")
        .agg(count("*").alias("row_count"))
    )
    filled_counts = fill_missing_days(
        daily_counts,
        ["dataset"],
        "day",
        zeroed=["row_count"],
        last=date_literal(end_date),
    )
    trailing_window = (
        Window.partitionBy("dataset").orderBy("day").rowsBetween(-days, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(trailing_window))
    with_baseline = filled_counts.withColumn(
        "usual_rows", get(prior_counts, shiftright(size(prior_counts), 1))
    )
    count_cols = ("row_count", "usual_rows")
    return with_baseline.withColumn(
        "is_unusual", greatest(*count_cols) > least(*count_cols) * factor
    )


def daily_volume_changes(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    days: int = 7,
    factor: float = 2,
) -> DataFrame:
    """Flag daily row count anomalies for topics, card files and app installs.

    Each dataset is checked through the last full day before `now`, even if it has stopped receiving data.
    """
    installs = read_table(spark, data_dir, "app_installs", "committed_at timestamp_ntz")
    feeds = [
        ArchivedLog.in_folder(spark, data_dir)
        .read()
        .select("kafka_topic", to_date("kafka_ts")),
        installs.select(lit("app_installs"), to_date("committed_at")),
        *[
            kind.read(spark, data_dir).select(
                lit(kind.table), parse_date(extract_file_date())
            )
            for kind in FILE_KINDS
        ],
    ]
    arrivals = union_all(feed.toDF("dataset", "day") for feed in feeds)
    return detect_volume_changes(arrivals, now.date() - timedelta(days=1), days, factor)


def json_object_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key count and sum of values in each event's `props`, which may have arbitrary keys.

    Both are null unless `props` is a JSON object containing only numbers and nulls.
    """
    events = read_table(spark, data_dir, "events", "event_id bigint, props string")
    events = parse_json(events, "props", "map<string, double>")
    numeric_props = when(col("is_typed"), col("doc"))
    return events.select(
        "event_id",
        array_size(map_keys(numeric_props)).alias("key_count"),
        sum_map_values(numeric_props).alias("total"),
    )
