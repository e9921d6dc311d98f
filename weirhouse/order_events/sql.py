"""DuckDB reference queries for the CDC jobs."""

from weirhouse.functions.sql import (
    from_micros,
    from_millis,
    strict_json,
    truncate_to_seconds,
)
from weirhouse.order_events.changes import IMAGE_FIELDS


def _image_columns_sql(name: str) -> str:
    return f"""coalesce(json_type(doc, '$.{name}') = 'OBJECT', false) AS has_{name},
    (doc->>'$.{name}.id')::BIGINT AS {name}_id,
        (doc->>'$.{name}.order_id')::BIGINT AS {name}_order_id, doc->>'$.{name}.status' AS {name}_status,
        (doc->>'$.{name}.ts')::BIGINT AS {name}_ts"""


_CHANGE_LOG_CTE = f"""
WITH envelopes AS MATERIALIZED (
    SELECT kafka_partition, kafka_offset, coalesce(json_type(doc) = 'OBJECT', false) AS readable, doc->>'$.op' AS op,
        (doc->>'$.ts_ms')::BIGINT AS ts_ms, {_image_columns_sql("before")}, {_image_columns_sql("after")}, coalesce(after_id, before_id) AS id,
        row_number() OVER (PARTITION BY msg_value ORDER BY kafka_offset, kafka_partition) = 1 AS is_original
    FROM (SELECT *, {strict_json("msg_value")} AS doc FROM topic_messages WHERE kafka_topic = 'order_events')
),
live AS (
    SELECT id, after_order_id AS order_id, after_status AS status, {from_micros("after_ts")} AS ts, kafka_offset
    FROM envelopes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1 AND has_after
)"""

ORDER_CDC_DECODE = f"""{_CHANGE_LOG_CTE}
SELECT kafka_partition, kafka_offset, readable, op, {from_millis("ts_ms")} AS changed_at,
    if(has_after, after_id, before_id) AS id, if(has_after, after_order_id, before_order_id) AS order_id,
    before_status AS status_before, after_status AS status_after,
    {from_micros("before_ts")} AS ts_before, {from_micros("after_ts")} AS ts_after
FROM envelopes
"""

ORDER_CDC_TO_LAKE = f"""{_CHANGE_LOG_CTE}
SELECT after_id AS id, after_order_id AS order_id, after_status AS status,
    {truncate_to_seconds(from_micros("after_ts"))} AS ts_utc, ts_utc::DATE AS event_date
FROM envelopes WHERE has_after
"""

ORDER_CDC_MIRROR = f"{_CHANGE_LOG_CTE} SELECT * FROM live"

ORDER_EVENTS_AS_OF = f"""{_CHANGE_LOG_CTE}
SELECT id, after_order_id AS order_id, after_status AS status, {from_micros("after_ts")} AS ts, kafka_offset
FROM envelopes WHERE id IS NOT NULL AND is_original AND {from_millis("ts_ms")} <= '2024-08-08'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1 AND has_after
"""

ORDER_STATUS_ADVANCE = f"""{_CHANGE_LOG_CTE},
steps(old, new) AS (VALUES ('created', 'processing'), ('processing', 'shipped'), ('shipped', 'delivered'))
SELECT id, order_id, coalesce(new, status) AS status, if(new IS NULL, ts, TIMESTAMP '2024-08-15') AS ts,
    new IS NOT NULL AS advanced
FROM live LEFT JOIN steps ON old = status AND id % 5 = 0
"""

ORDER_EVENT_DELETE_NEWEST = f"""{_CHANGE_LOG_CTE}
SELECT id, order_id, status, ts FROM live ORDER BY ts DESC NULLS FIRST, id DESC OFFSET 1
"""

ORDER_STATUS_TRANSITIONS = f"""{_CHANGE_LOG_CTE}
SELECT coalesce(before_status, '') AS status_from, coalesce(after_status, '') AS status_to, count(*) AS transitions,
    count(took) AS timed, avg(took) AS mean_seconds, max(took) AS max_seconds
FROM (SELECT *, if(after_ts >= before_ts, (after_ts::HUGEINT - before_ts) / 1e6, NULL) AS took FROM envelopes)
WHERE is_original AND (has_before OR has_after) GROUP BY 1, 2
"""

ORDER_STATUS_DAILY = f"""{_CHANGE_LOG_CTE},
changes AS (
    SELECT *, {from_millis("ts_ms")}::DATE AS changed_on FROM envelopes
    WHERE is_original AND id IS NOT NULL AND ts_ms > 0
),
days AS (
    SELECT unnest(generate_series(min(changed_on), max(changed_on), INTERVAL 1 DAY))::DATE AS as_of_date FROM changes
),
states AS (
    FROM days JOIN changes ON changed_on <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT as_of_date, coalesce(after_status, '') AS status, count(*) AS row_count FROM states WHERE has_after GROUP BY 1, 2
"""

ORDER_CDC_CHAIN_BREAKS = f"""{_CHANGE_LOG_CTE}
SELECT kafka_partition, kafka_offset, id,
    CASE WHEN row_number() OVER w = 1 THEN if(has_before, 'no_insert', NULL)
        WHEN {" OR ".join(f"before_{name} IS DISTINCT FROM lag(after_{name}) OVER w" for name in IMAGE_FIELDS)}
        THEN 'image_mismatch' END AS problem
FROM envelopes WHERE is_original AND id IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY kafka_offset, kafka_partition) QUALIFY problem IS NOT NULL
"""
