"""DuckDB reference queries for the database and API extract jobs."""

from weirhouse.functions.sql import strict_json

_INITIAL_LOAD_FILTER = "committed_at < '2024-08-01'"
_PARTITION_NAME = "coalesce(ts::DATE::VARCHAR, 'none') AS partition_name"


def _build_incremental_load_query(lake_table: str, run_start: str) -> str:
    return f"""
    FROM {lake_table} UNION ALL FROM app_installs WHERE committed_at < '{run_start}'
        AND (NOT EXISTS (FROM {lake_table}) OR ts > (SELECT coalesce(max(ts), '-infinity') FROM {lake_table}))"""


TABLE_FULL_REFRESH = "SELECT user_id, os, ts, committed_at FROM app_installs"

APP_INSTALLS_INCREMENTAL_LOAD = f"""
WITH first_run AS (FROM app_installs WHERE committed_at < '2024-07-25'),
second_run AS ({_build_incremental_load_query("first_run", "2024-08-01")}),
third_run AS ({_build_incremental_load_query("second_run", "2024-08-08")})
SELECT user_id, os, ts, ts::DATE AS event_date FROM ({_build_incremental_load_query("third_run", "infinity")})
"""

APP_INSTALLS_COMMIT_ORDER_LOAD = TABLE_FULL_REFRESH

INSTALLS_APPEND_WITH_KEYS = f"""
SELECT row_number() OVER (
    ORDER BY {_INITIAL_LOAD_FILTER} DESC, ts NULLS FIRST, user_id NULLS FIRST, os NULLS FIRST, committed_at
) AS sk, *
FROM app_installs
"""

DATABASE_APPEND_READBACK = f"""
SELECT user_id, os, ts, mark FROM app_installs, (SELECT max(ts) AS mark FROM app_installs WHERE {_INITIAL_LOAD_FILTER})
WHERE mark IS NULL OR ts > mark
"""

INSTALL_HOURLY_SERIES = """
WITH grid AS (
    SELECT id, unnest(['iOS', 'Android', 'other']) AS os, TIMESTAMP '2024-08-15' - to_hours(id) AS hour_start
    FROM range(1000) t(id)
),
installs AS (
    SELECT ts, CASE lower(trim(os, ' ')) WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' ELSE 'other' END AS system
    FROM app_installs
)
SELECT id, os, hour_start, hour_start::DATE AS dt, count(ts) AS installs
FROM grid LEFT JOIN installs ON system = os AND ts >= hour_start AND ts < hour_start + INTERVAL 1 HOUR GROUP BY ALL
"""

# The partition inventory columns that are independent of the file layout.
PARTITION_CONTENTS = f"""
SELECT {_PARTITION_NAME}, count(*) AS row_count, min(ts) AS min_ts, max(ts) AS max_ts FROM app_installs
GROUP BY partition_name
"""

API_PAYLOAD_LANDING = f"""
SELECT 'api/' || network || '/events_' || strftime(fetched_at, '%Y-%m-%d_%H:%M:%S') || '.json' AS landing_key,
    network, fetch_id, strlen(body) AS payload_bytes, md5(body) AS payload_md5
FROM quake_feed WHERE http_status < 400 AND {strict_json("body")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY landing_key ORDER BY fetch_id DESC) = 1
"""
