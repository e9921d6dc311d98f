"""Status history reports and completeness checks based on the change log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from weirhouse.functions.logic import first_matching_name
from weirhouse.functions.text import null_as_empty
from weirhouse.functions.times import from_epoch_millis
from weirhouse.operators.calendar import fill_missing_days
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.ordered import with_previous_value
from weirhouse.order_events.changes import (
    IMAGE_FIELDS,
    LOG_ORDER,
    filter_keyed_envelopes,
    read_envelopes,
    deduplicate_envelopes,
)
from weirhouse.plans.lineage import checkpoint_with_metrics


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of statuses, with duration statistics for those with both timestamps."""
    duration_micros = col("after.ts").cast("decimal(20,0)") - col("before.ts")
    transitions = deduplicate_envelopes(
        read_envelopes(spark, data_dir).where(
            "before IS NOT NULL OR after IS NOT NULL"
        ),
        null_as_empty(col("before.status")).alias("status_from"),
        null_as_empty(col("after.status")).alias("status_to"),
        when(duration_micros >= 0, duration_micros).alias("micros"),
    )
    return transitions.groupBy("status_from", "status_to").agg(
        count("*").alias("transitions"),
        count("micros").alias("timed"),
        (try_divide(F.sum("micros").cast("double"), count("micros")) / 1e6).alias(
            "mean_seconds"
        ),
        (F.max("micros").cast("double") / 1e6).alias("max_seconds"),
    )


def _compute_daily_status_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change in the number of ids per `day` and `status`. A null status means deleted."""
    id_window = Window.partitionBy("id").orderBy("day")
    # A backdated change supersedes earlier log entries, even those dated later.
    effective_status = F.max(struct(*LOG_ORDER, "status")).over(id_window)["status"]
    states = get_latest_rows(changes, ["id", "day"], LOG_ORDER).select(
        "id", "day", effective_status.alias("entered")
    )
    transitions = states.withColumn("left", lag("entered").over(id_window))
    deltas = transitions.selectExpr(
        "day", "stack(2, entered, 1, left, -1) AS (status, gain)"
    )
    return deltas.groupBy("day", "status").agg(F.sum("gain").alias("gain"))


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each status at the end of every day.

    The counts are running sums of daily deltas, which avoids exploding each id into one row per day.
    """
    day = to_date(from_epoch_millis(col("ts_ms"))).alias("day")
    status = when(col("after").isNotNull(), null_as_empty(col("after.status"))).alias(
        "status"
    )
    dated_changes = filter_keyed_envelopes(read_envelopes(spark, data_dir)).where(
        (col("ts_ms") > 0) & day.isNotNull()
    )
    deltas = _compute_daily_status_deltas(
        deduplicate_envelopes(dated_changes, "id", day, status)
    )
    # Cast to string, because Python dates do not support years beyond 9999.
    deltas, metrics = checkpoint_with_metrics(deltas, last=F.max("day").cast("string"))
    running_total = F.sum("gain").over(Window.partitionBy("status").orderBy("day"))
    counts = (
        deltas.where("status IS NOT NULL")
        .select("day", "status", running_total)
        .toDF("as_of_date", "status", "row_count")
    )
    last_day = lit(metrics["last"]).cast("date")
    return fill_missing_days(
        counts, ["status"], "as_of_date", zeroed=[], last=last_day
    ).where("row_count > 0")


def _expand_null_image(image: str) -> Column:
    """Return the row image as a non-null struct. A missing image becomes a struct of null fields."""
    return struct(*[f"{image}.{name}" for name in IMAGE_FIELDS])


def order_cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose before image does not match the row's previous state, indicating a lost change."""
    changes = deduplicate_envelopes(
        filter_keyed_envelopes(read_envelopes(spark, data_dir)),
        "id",
        "before",
        _expand_null_image("after").alias("after"),
    )
    is_first = isnull("left_at")
    problem = first_matching_name(
        {
            "no_insert": is_first & col("before").isNotNull(),
            "image_mismatch": _expand_null_image("before") != col("left_at"),
        }
    )
    flagged = with_previous_value(
        changes, ["id"], LOG_ORDER, "after", "left_at"
    ).withColumn("problem", problem)
    return flagged.where("problem IS NOT NULL").select(
        "kafka_partition", "kafka_offset", "id", "problem"
    )
