"""DuckDB SQL reference queries for the earthquake jobs."""

from weirhouse.functions.sql import (
    build_components_query,
    from_millis,
    strict_json,
    truncate_to_seconds,
)

_FEED_CTE = f"""
WITH answers AS MATERIALIZED (
    SELECT *, fetch_id = max(fetch_id) OVER (PARTITION BY network, feed_date) AS is_last,
        json_extract(document, '$.features[*]') AS features
    FROM (SELECT *, {strict_json("body")} AS document FROM quake_feed) WHERE http_status = 200 AND document IS NOT NULL
),
elements AS (
    SELECT fetch_id, feed_date, fetched_at, is_last, unnest(features) AS f,
        generate_subscripts(features, 1) AS place_in_array
    FROM answers
),
reports AS MATERIALIZED (
    SELECT * EXCLUDE (f), f->>'$.id' AS id, (f->>'$.properties.time')::BIGINT AS time_ms,
        (f->>'$.properties.updated')::BIGINT AS updated_ms, f->>'$.properties.place' AS place,
        (f->>'$.properties.mag')::DOUBLE AS magnitude, (f->>'$.properties.felt')::BIGINT AS felt,
        (f->>'$.properties.tsunami')::BIGINT AS tsunami, f->>'$.properties.url' AS url,
        (f->>'$.geometry.coordinates[0]')::DOUBLE AS longitude, (f->>'$.geometry.coordinates[1]')::DOUBLE AS latitude,
        (f->>'$.geometry.coordinates[2]')::DOUBLE AS depth
    FROM elements
),
described AS (
    SELECT *, {truncate_to_seconds(from_millis("time_ms"))} AS ts, ts::DATE AS load_date,
        md5(lower(trim(place, ' '))) AS place_hash, trim(string_split(place, ',')[2], ' ') AS named_region,
        (SELECT min(region) FROM place_regions l WHERE l.place_hash = md5(lower(trim(place, ' ')))) AS listed_region
    FROM reports
),
daily AS (FROM described WHERE is_last),
catalog AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS reports,
        count(DISTINCT magnitude) OVER (PARTITION BY id) > 1 AS revised
    FROM reports WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_ms DESC NULLS LAST, fetch_id DESC, place_in_array DESC
    ) = 1
),
located AS (FROM catalog WHERE time_ms IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL)"""

_MEASURE_COLUMNS = "magnitude, felt, tsunami, url, longitude, latitude, depth"
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, greatest(0, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))))"""

QUAKE_FEED_BACKFILL = f"""{_FEED_CTE},
days AS (
    SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE AS feed_date FROM quake_feed
),
outcomes AS (
    SELECT network, feed_date, fetch_id, len(features) AS features,
        bool_and(fetch_id IS NOT NULL) OVER (PARTITION BY network ORDER BY feed_date) AS unbroken
    FROM (SELECT DISTINCT network FROM quake_feed) CROSS JOIN days
    LEFT JOIN (FROM answers WHERE is_last) USING (network, feed_date)
)
SELECT network, count(fetch_id) AS days_landed, count(*) - count(fetch_id) AS days_failed,
    coalesce(sum(features), 0)::BIGINT AS features, max(feed_date) FILTER (unbroken) AS cursor_date
FROM outcomes GROUP BY network
"""

QUAKE_FETCH_OUTCOMES = f"""
SELECT network, count({strict_json("body")}) FILTER (http_status = 200) AS good,
    count(*) FILTER (http_status = 200) - good AS unreadable, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status NOT IN (200, 429)) AS refused, count(*) FILTER (http_status IS NULL) AS timed_out
FROM quake_feed GROUP BY network
"""

QUAKE_DAILY_LOAD = f"""{_FEED_CTE}
SELECT id, ts, load_date, {_MEASURE_COLUMNS}, place_hash, TIMESTAMPTZ '2024-08-15 12:15:00' AS updated_at FROM daily
"""

QUAKE_STRONG_COUNTS = f"""{_FEED_CTE}
SELECT coalesce(place_hash, 'other') AS place_hash, count(id) AS count FROM daily WHERE magnitude > 5 GROUP BY 1
HAVING count(id) > 0
"""

QUAKE_REGION_ENRICHMENT = f"""{_FEED_CTE},
first_run AS (FROM daily WHERE feed_date < '2024-08-01'),
second_run AS (
    FROM daily WHERE NOT EXISTS (FROM first_run) OR load_date > (SELECT coalesce(max(load_date), '-infinity')
        FROM first_run)
)
SELECT id, ts, trim(string_split(place, ',')[1], ' ') AS place, coalesce(listed_region, named_region) AS region,
    {_MEASURE_COLUMNS}, load_date
FROM (FROM first_run UNION ALL FROM second_run)
"""

QUAKE_STRONG_BY_REGION = f"""{_FEED_CTE}
SELECT CASE coalesce(named_region, '') WHEN '' THEN 'other' WHEN 'Velmorath Earthquake' THEN 'Velmorath'
    ELSE named_region END AS region,
    count(*) AS quakes, count(*) FILTER (tsunami = 1) AS tsunami_quakes, max(magnitude) AS max_magnitude
FROM daily WHERE id IS NOT NULL AND magnitude > 5 GROUP BY region
"""

QUAKE_UNRESOLVED_PLACES = f"""{_FEED_CTE}
SELECT lower(trim(place, ' ')) AS place_key, place_hash, count(*) AS quakes,
    min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM daily WHERE place_key <> '' AND listed_region IS NULL AND coalesce(named_region, '') = '' GROUP BY 1, 2
"""

QUAKE_LATEST_REVISIONS = f"""{_FEED_CTE}
SELECT id, {from_millis("time_ms")} AS ts, {from_millis("updated_ms")} AS updated_at, place, magnitude,
    longitude, latitude, depth, reports, revised
FROM catalog
"""

QUAKE_AFTERSHOCK_COUNTS = f"""{_FEED_CTE},
aftershocks AS (
    SELECT a.id, b.magnitude AS weaker FROM located a JOIN located b ON b.time_ms > a.time_ms
        AND b.time_ms <= a.time_ms + 72 * 3600000
    WHERE a.magnitude > 5 AND b.magnitude < a.magnitude AND {_HAVERSINE_KM} <= 50
)
SELECT id, magnitude, count(weaker) AS aftershocks, max(weaker) AS max_aftershock
FROM located LEFT JOIN aftershocks USING (id) WHERE magnitude > 5 GROUP BY id, magnitude
"""

QUAKE_SEQUENCES = f"""{_FEED_CTE},
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM located a JOIN located b ON b.time_ms BETWEEN a.time_ms - 86400000
        AND a.time_ms + 86400000
    WHERE {_HAVERSINE_KM} <= 25
)
SELECT node AS id, least_node AS sequence_id, members AS sequence_size
FROM ({build_components_query("(SELECT id AS node FROM located)", "links")})
"""

QUAKE_ALERTS = f"""{_FEED_CTE}
SELECT id, fetched_at AS alerted_at, magnitude, coalesce(listed_region, named_region) AS region
FROM described WHERE id IS NOT NULL AND magnitude > 5
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id, place_in_array) = 1
"""
