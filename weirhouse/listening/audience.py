"""Audience metrics: active listeners and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from weirhouse.functions.text import null_as_empty
from weirhouse.listening.events import (
    deduplicate_events,
    event_time,
    read_messages,
    parse_user_events,
)

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    events_df = parse_user_events(read_messages(spark, data_dir))
    # Window partitions hold at most one row per day, both for each user and for each cohort below.
    active_days_df = (
        events_df.select("user_id", to_date(event_time()).alias("day"))
        .where("day IS NOT NULL")
        .distinct()
    )
    cohorts_df = (
        active_days_df.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("active_users"))
    )
    # Every user in a cohort is active on its first day, so the maximum daily count is the cohort size.
    with_size_df = cohorts_df.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_size_df.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def active_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct listeners per country.

    The rolling estimate merges seven daily HyperLogLog sketches, so events are aggregated only once.
    """
    events_df = deduplicate_events(
        parse_user_events(read_messages(spark, data_dir), "country"),
        to_date(event_time()).alias("day"),
        null_as_empty(col("country")).alias("country"),
        "user_id",
    )
    daily_df = events_df.groupBy("day", "country").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("event_date"), "country")
        .agg(
            F.max(when(is_same_day, col("events"))).alias("event_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("listeners"),
            hll_sketch_estimate(hll_union_agg("users")).alias("listeners_7d"),
        )
        .where("event_count IS NOT NULL")
    )
