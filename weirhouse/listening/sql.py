"""DuckDB reference queries that compute the expected output of the clickstream jobs."""

from weirhouse.functions.sql import canonical_uuid, from_millis, strict_json
from weirhouse.listening.events import EVENT_PARAMS

_NIL_UUID = "'00000000-0000-0000-0000-000000000000'"
_PARAMS = ", ".join(
    f"(doc->>'$.event_params.{name}')::{sql_type} AS {name}"
    for name, sql_type in EVENT_PARAMS.items()
)

_EVENTS_CTE = f"""
WITH parsed AS MATERIALIZED (
    SELECT * EXCLUDE (doc), coalesce(json_type(doc) = 'OBJECT', false) AS readable, {_PARAMS},
        (doc->>'$.event_timestamp_ms.ts_ms')::BIGINT AS ts_ms
    FROM (SELECT *, {strict_json("msg_value")} AS doc FROM topic_messages WHERE kafka_topic = 'listening')
),
messages AS (
    SELECT *, {canonical_uuid("user_id")} AS listener, {canonical_uuid("uuid_track")} AS track,
        {canonical_uuid("uuid_track_prev")} AS left_track, {canonical_uuid("uuid_track_current")} AS reached_track,
        {from_millis("ts_ms")} AS happened_at,
        coalesce(regexp_full_match(ipv4 || '.', '((0|[1-9][0-9]{{0,2}})[.]){{4}}')
            AND list_max(TRY_CAST(string_split(ipv4, '.') AS INT[])) < 256, false) AS has_address
    FROM parsed
),
user_events AS MATERIALIZED (SELECT DISTINCT ON (msg_value) * FROM messages WHERE listener IS NOT NULL AND ts_ms > 0)"""

CLICKSTREAM_TO_TABLE = f"""{_EVENTS_CTE}
SELECT if(event_type_id > 0, event_type_id % 65536, 0)::INT AS event_type_id, coalesce(event_type, '') AS event_type,
    coalesce(listener, {_NIL_UUID}) AS user_id, coalesce(platform_token, '') AS platform_token,
    if(has_address, ipv4, NULL) AS ipv4,
    coalesce(country, '') AS country, coalesce(reached_track, {_NIL_UUID}) AS uuid_track_current,
    coalesce(left_track, {_NIL_UUID}) AS uuid_track_prev, if(ts_ms > 0, ts_ms, 0) AS ts, kafka_topic, kafka_partition,
    kafka_offset
FROM messages
"""

_JSON_MEMBERS = ", ".join(
    f"""'"{name}":' || to_json({"listener" if name == "user_id" else name})"""
    for name in EVENT_PARAMS
)
CLICKSTREAM_PUBLISH = f"""{_EVENTS_CTE}
SELECT kafka_partition, kafka_offset,
    printf('{{"event_params":{{%s}},"event_timestamp_ms":{{"ts":%d,"ts_ms":%d}}}}',
        concat_ws(',', {_JSON_MEMBERS}), ts_ms // 1000, ts_ms) AS message
FROM messages WHERE listener IS NOT NULL AND ts_ms > 0
"""

CLICKSTREAM_DISTINCT_MESSAGES = f"""{_EVENTS_CTE}
SELECT DISTINCT md5(msg_value) AS message_md5, event_type_id, user_id, ts_ms FROM messages WHERE readable
"""

CLICKSTREAM_FIELD_QUALITY = f"""{_EVENTS_CTE}
SELECT kafka_ts::DATE AS arrival_date, coalesce(platform_token, '') AS platform_token, count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (readable AND listener IS NULL) AS bad_user,
    count(*) FILTER (readable AND NOT has_address) AS bad_address,
    count(*) FILTER (readable AND coalesce(event_type_id, 0) NOT BETWEEN 1 AND 8) AS bad_type,
    count(*) FILTER (readable AND coalesce(ts_ms, 0) <= 0) AS bad_time
FROM messages GROUP BY 1, 2
"""

CLICKSTREAM_HOURLY_COUNTS = f"""{_EVENTS_CTE}
SELECT date_trunc('hour', happened_at) AS hour_start, coalesce(country, '') AS country,
    coalesce(event_type, '') AS event_type,
    count(*) AS event_count, count(*) FILTER (kafka_ts > happened_at + INTERVAL 1 HOUR) AS late_count
FROM messages WHERE ts_ms > 0 GROUP BY 1, 2, 3
"""

LISTENING_SESSIONS = f"""{_EVENTS_CTE},
pauses AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY listener ORDER BY ts_ms) AS pause FROM user_events),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY listener ORDER BY ts_ms) AS visit FROM pauses
)
SELECT listener AS user_id, min(happened_at) AS session_start, max(happened_at) AS session_end,
    count(*) AS event_count, count(*) FILTER (event_type_id = 1) AS plays
FROM numbered GROUP BY listener, visit
"""

TRACK_ENGAGEMENT = f"""{_EVENTS_CTE}
SELECT subject AS track, count(*) FILTER (event_type_id = 1) AS plays,
    count(DISTINCT listener) FILTER (event_type_id = 1) AS listeners,
    count(*) FILTER (event_type_id IN (4, 5)) AS skips,
    count(*) FILTER (event_type_id = 6) AS playlist_adds, skips / nullif(plays, 0) AS skip_rate
FROM (SELECT *, if(event_type_id IN (4, 5), left_track, track) AS subject FROM user_events
    WHERE event_type_id IN (1, 4, 5, 6))
WHERE subject IS NOT NULL GROUP BY subject
"""

TRACK_LIKE_ATTRIBUTION = f"""{_EVENTS_CTE},
hearings AS (
    SELECT listener, ts_ms AS heard_at, max(coalesce(track, reached_track)) AS heard FROM user_events
    WHERE coalesce(event_type_id, 0) NOT IN (7, 8) GROUP BY 1, 2 HAVING heard IS NOT NULL
)
SELECT e.listener AS user_id, ts_ms, event_type_id = 7 AS liked, heard AS track, ts_ms - heard_at AS heard_ms_ago
FROM (FROM user_events WHERE event_type_id IN (7, 8)) e ASOF LEFT JOIN hearings h ON h.listener = e.listener
    AND heard_at <= ts_ms
"""

TOP_TRACKS_PER_COUNTRY = f"""{_EVENTS_CTE}
SELECT week_start, country,
    row_number() OVER (PARTITION BY week_start, country ORDER BY listeners DESC, plays DESC, track)::INT AS chart_rank,
    track, listeners, plays
FROM (
    SELECT date_trunc('week', happened_at)::DATE AS week_start, coalesce(country, '') AS country, track,
        count(DISTINCT listener) AS listeners, count(*) AS plays
    FROM user_events WHERE event_type_id = 1 AND track IS NOT NULL GROUP BY 1, 2, 3
) QUALIFY chart_rank <= 10
"""

LISTENER_RETENTION = f"""{_EVENTS_CTE},
cohorts AS (
    SELECT listener, min(happened_at)::DATE AS cohort_date,
        count(*) OVER (PARTITION BY min(happened_at)::DATE) AS cohort_users
    FROM user_events GROUP BY listener
)
SELECT cohort_date, (happened_at::DATE - cohort_date)::INT AS day_offset, count(DISTINCT listener) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM user_events JOIN cohorts USING (listener) WHERE happened_at IS NOT NULL GROUP BY 1, 2, 4
"""

# Ground truth: exact counts for validating the approximate jobs, and plays for evaluating recommendations.
ACTIVE_LISTENERS = f"""{_EVENTS_CTE},
visits AS (SELECT happened_at::DATE AS event_date, coalesce(country, '') AS country, listener FROM user_events)
SELECT event_date, country, count(*) AS event_count, count(DISTINCT listener) AS listeners,
    (
        SELECT count(DISTINCT listener) FROM visits w
        WHERE w.country = v.country AND v.event_date - w.event_date BETWEEN 0 AND 6
    ) AS listeners_7d
FROM visits v WHERE event_date IS NOT NULL GROUP BY event_date, country
"""
TRACK_PLAY_COUNTS = f"""{_EVENTS_CTE}
SELECT track, count(*) AS plays FROM messages WHERE event_type_id = 1 AND track IS NOT NULL GROUP BY 1
"""
USER_PLAYS = f"""{_EVENTS_CTE}
SELECT listener, track, happened_at FROM user_events WHERE event_type_id = 1 AND track IS NOT NULL
"""

TRACK_LISTENING_TIME = f"""{_EVENTS_CTE},
controls AS (
    SELECT listener, ts_ms, happened_at, event_type_id,
        CASE WHEN event_type_id IN (1, 3) THEN track WHEN event_type_id IN (4, 5) THEN reached_track END AS started
    FROM user_events WHERE event_type_id BETWEEN 1 AND 5
)
SELECT happened_at::DATE AS event_date, started AS track, count(*) AS starts,
    count(*) FILTER (length <= 1800000) AS timed_starts,
    coalesce(sum(length) FILTER (length <= 1800000), 0)::BIGINT AS listened_ms
FROM (SELECT *, lead(ts_ms) OVER (PARTITION BY listener ORDER BY ts_ms, event_type_id, started NULLS FIRST) - ts_ms
    AS length FROM controls)
WHERE started IS NOT NULL GROUP BY ALL
"""

# Covers only the compaction report columns that are independent of file layout.
CLICKSTREAM_DATE_CONTENTS = f"""{_EVENTS_CTE}
SELECT {from_millis("ts")}::DATE AS event_date, count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts,
    count(DISTINCT kafka_ts::DATE) AS batches
FROM (SELECT kafka_ts, if(ts_ms > 0, ts_ms, 0) AS ts FROM messages) GROUP BY ALL
"""
