"""Track-level engagement metrics from clickstream events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    lower,
    spark_partition_id,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.numbers import zero_if_null
from weirhouse.functions.text import is_uuid, null_as_empty, uuid_or_null
from weirhouse.functions.times import MINUTE_MS
from weirhouse.listening.events import (
    EventType,
    deduplicate_events,
    event_time,
    is_event_type,
    parse_messages,
    read_messages,
    parse_user_events,
)
from weirhouse.operators.ordered import with_previous_value
from weirhouse.operators.ranking import top_k_per_group

# With this many counters, a frequent-items sketch overestimates by less than 0.03% of the total item count.
_SKETCH_COUNTERS = 10_000
# Pre-aggregate sketches into this many shards so that no single task has to merge one sketch per input file.
_SKETCH_SHARDS = 256


def filter_plays(events: DataFrame) -> DataFrame:
    """Return play events with a valid track UUID, adding the lowercased UUID as `track`."""
    plays = events.where(is_event_type(EventType.PLAY) & is_uuid(col("uuid_track")))
    return plays.withColumn("track", lower("uuid_track"))


def track_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners, skips and playlist adds per track. Skips are attributed to the skipped track."""
    is_play = is_event_type(EventType.PLAY)
    is_add = is_event_type(EventType.ADD_TO_PLAYLIST)
    is_skip = is_event_type(EventType.SKIP_FORWARD, EventType.SKIP_BACK)
    track = when(is_skip, col("uuid_track_prev")).when(
        is_play | is_add, col("uuid_track")
    )
    events = parse_user_events(
        read_messages(spark, data_dir), "event_type_id", "uuid_track", "uuid_track_prev"
    )
    actions = deduplicate_events(
        events.where(is_uuid(track)),
        lower(track).alias("track"),
        "event_type_id",
        when(is_play, col("user_id")).alias("listener"),
    )
    counts = actions.groupBy("track").agg(
        count_if(is_play).alias("plays"),
        count_distinct("listener").alias("listeners"),
        count_if(is_skip).alias("skips"),
        count_if(is_add).alias("playlist_adds"),
    )
    return counts.withColumn("skip_rate", try_divide("skips", "plays"))


def track_like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like or unlike to the user's most recent track, since these events carry no track ID."""
    events = parse_user_events(
        read_messages(spark, data_dir),
        "event_type_id",
        "uuid_track",
        "uuid_track_current",
    )
    is_feedback = null_as_false(is_event_type(EventType.LIKE, EventType.UNLIKE))
    track = coalesce(
        uuid_or_null(col("uuid_track")), uuid_or_null(col("uuid_track_current"))
    )
    liked = when(is_feedback, is_event_type(EventType.LIKE)).alias("liked")
    timeline = deduplicate_events(
        events, "user_id", "ts_ms", liked, when(~is_feedback, track).alias("track")
    )
    timeline = timeline.withColumn(
        "hearing", when(col("track").isNotNull(), struct("ts_ms", "track"))
    )
    # Nulls sort first, so on a timestamp tie a like or unlike is attributed to the highest track ID.
    attributed = with_previous_value(
        timeline, ["user_id"], ["ts_ms", "liked", "track"], "hearing", "heard"
    )
    return attributed.where("liked IS NOT NULL").selectExpr(
        "user_id",
        "ts_ms",
        "liked",
        "heard.track",
        "ts_ms - heard.ts_ms AS heard_ms_ago",
    )


def track_listening_time(
    spark: SparkSession, data_dir: str, longest_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute daily listening time per track. Playback lasts until the user's next play, pause, resume or skip.

    If no such event follows within `longest_ms`, the start is counted but adds no listening time.
    """
    is_play = is_event_type(EventType.PLAY, EventType.RESUME)
    is_skip = is_event_type(EventType.SKIP_FORWARD, EventType.SKIP_BACK)
    track = uuid_or_null(
        when(is_play, col("uuid_track")).when(is_skip, col("uuid_track_current"))
    )
    events = parse_user_events(
        read_messages(spark, data_dir),
        "event_type_id",
        "uuid_track",
        "uuid_track_current",
    )
    playback_events = events.where(is_play | is_skip | is_event_type(EventType.PAUSE))
    timeline = deduplicate_events(
        playback_events, "user_id", "ts_ms", "event_type_id", track.alias("track")
    )
    timeline = timeline.withColumn("event", struct("ts_ms", "track"))
    lagged = with_previous_value(
        timeline, ["user_id"], ["ts_ms", "event_type_id", "track"], "event", "ended"
    )
    # Emit two records per event: its own start, and the duration of the playback it ends.
    start_record = struct(
        col("event").alias("start"), lit(None).cast("bigint").alias("length")
    )
    end_record = struct(
        col("ended").alias("start"), (col("ts_ms") - col("ended.ts_ms")).alias("length")
    )
    valid_duration = when(col("length") <= longest_ms, col("length"))
    return (
        lagged.select(inline(array(start_record, end_record)))
        .select("start.*", "length")
        .dropna(subset="track")
        .groupBy(to_date(event_time()).alias("event_date"), "track")
        .agg(
            count_if(isnull("length")).alias("starts"),
            count(valid_duration).alias("timed_starts"),
            zero_if_null(F.sum(valid_duration)).alias("listened_ms"),
        )
    )


def top_tracks_per_country(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` tracks per week and country, ranked by listeners, then plays. Weeks start on Monday."""
    plays = deduplicate_events(
        filter_plays(
            parse_user_events(
                read_messages(spark, data_dir), "event_type_id", "uuid_track", "country"
            )
        ),
        trunc(event_time(), "week").alias("week_start"),
        null_as_empty(col("country")).alias("country"),
        "track",
        "user_id",
    )
    track_counts = plays.groupBy("week_start", "country", "track").agg(
        count_distinct("user_id").alias("listeners"), count("*").alias("plays")
    )
    charts = top_k_per_group(
        track_counts,
        ["week_start", "country"],
        [desc("listeners"), desc("plays"), "track"],
        k,
        "chart_rank",
    )
    return charts.select(
        "week_start", "country", "chart_rank", "track", "listeners", "plays"
    )


def heavy_tracks_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters (tracks with at least `share` of all plays) in one pass that shuffles only sketches.

    Counts are never underestimated, so there are no false negatives. Tracks just below the threshold may appear.
    """
    plays = filter_plays(
        parse_messages(read_messages(spark, data_dir), "event_type_id", "uuid_track")
    )
    partial_sketches = plays.groupBy(spark_partition_id() % _SKETCH_SHARDS).agg(
        expr(f"approx_top_k_accumulate(track, {_SKETCH_COUNTERS})").alias("sketch"),
        count("*").alias("plays"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would have no sketch to merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})").alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    max_candidates = min(math.ceil(2 / share), _SKETCH_COUNTERS)
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")).alias(
        "track", "plays"
    )
    return merged.select(estimates, "total_plays").where(
        col("plays") / col("total_plays") >= share
    )
