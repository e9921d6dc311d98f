"""DuckDB SQL reference queries for the monitoring reports."""

from weirhouse.cards.feed import FILE_KINDS
from weirhouse.cards.sql import FILE_DATE
from weirhouse.functions.sql import parse_date, strict_json
from weirhouse.monitoring.tables import LOAD_TIME_COLUMNS

_MESSAGES_SUBQUERY = (
    f"(SELECT *, {strict_json('msg_value')} AS doc FROM topic_messages)"
)

TABLE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows, count(DISTINCT {column}) AS load_times,
        max({column}) AS newest_load, count(*) FILTER ({column} >= '2024-08-14 23:50:00') AS recent_rows FROM {table}"""
    for table, column in LOAD_TIME_COLUMNS.items()
)

DAILY_VOLUME_CHANGES = f"""
WITH arrivals AS (
    SELECT kafka_topic AS dataset, kafka_ts::DATE AS day FROM topic_messages
    UNION ALL SELECT 'app_installs', committed_at::DATE FROM app_installs
    {" ".join(f"UNION ALL SELECT '{kind.table}', {parse_date(FILE_DATE)} FROM {kind.table}" for kind in FILE_KINDS)}
),
days AS (
    SELECT dataset, unnest(generate_series(min(day), greatest(max(day), '2024-08-14'), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals GROUP BY 1
),
counts AS (SELECT dataset, day, count(a.day) AS row_count FROM days LEFT JOIN arrivals a USING (dataset, day)
    GROUP BY ALL)
SELECT *, -quantile_disc(-row_count, 0.5) OVER week_before AS usual_rows,
    coalesce(row_count > 2 * usual_rows OR usual_rows > 2 * row_count, false) AS is_unusual
FROM counts WINDOW week_before AS (PARTITION BY dataset ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

MESSAGE_FIELD_INVENTORY = rf"""
SELECT kafka_topic, regexp_replace(fullkey[3:], '(\[)[0-9]+|"', '\1', 'g') AS field,
    count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    min(kafka_ts)::DATE AS first_seen, max(kafka_ts)::DATE AS last_seen
FROM {_MESSAGES_SUBQUERY}, json_tree(doc) WHERE json_type(doc) = 'OBJECT' AND fullkey <> '$' AND fullkey NOT LIKE '%]'
GROUP BY ALL
"""

JSON_OBJECT_TOTALS = f"""
SELECT event_id, len(numbers)::INT AS key_count, list_sum(list_append(numbers, if(numbers IS NULL, NULL, 0))) AS total
FROM (
    SELECT event_id,
        CASE WHEN json_type(doc) = 'OBJECT'
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.*'))
            THEN json_extract_string(doc, '$.*')::DOUBLE[] END AS numbers
    FROM (SELECT event_id, {strict_json("props")} AS doc FROM events)
)
"""

RECENT_MESSAGE_FAILURES = f"""
SELECT row_number() OVER (ORDER BY kafka_ts DESC, kafka_topic, kafka_partition, kafka_offset)::INT AS failure_rank,
    kafka_ts, kafka_topic, kafka_partition, kafka_offset,
    if(coalesce(msg_value, '') = '', 'empty', 'invalid_json') AS reason, msg_value
FROM {_MESSAGES_SUBQUERY} WHERE kafka_ts >= '2024-08-14 23:00:00' AND json_type(doc) IS DISTINCT FROM 'OBJECT'
QUALIFY failure_rank <= 50
"""

TOPIC_OFFSET_AUDIT = """
SELECT kafka_topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (msg_value <> '' AND delivery > 1) AS resent
FROM (
    SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition
        ORDER BY kafka_offset) - 1 AS skipped,
        row_number() OVER (
            PARTITION BY kafka_topic, msg_value ORDER BY kafka_ts, kafka_partition, kafka_offset
        ) AS delivery
    FROM topic_messages
) GROUP BY kafka_topic, kafka_partition
"""

# Per-message lags, for which the report computes approximate quantiles.
MESSAGE_LAGS = f"""
SELECT kafka_topic, kafka_ts::DATE AS arrival_date, epoch_us(kafka_ts) // 1000 - happened_ms AS lag
FROM (SELECT *, (doc->>if(kafka_topic = 'listening', '$.event_timestamp_ms.ts_ms', '$.ts_ms'))::BIGINT AS happened_ms
    FROM {_MESSAGES_SUBQUERY})
WHERE happened_ms > 0
"""
