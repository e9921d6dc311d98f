"""DuckDB SQL fragments for the `sql` modules, which define one reference query per job.

The reference queries are intentionally not tuned for scale. They document each job's expected output, and the
tests compare the job against them. Like the jobs, they require the time zone to be UTC.
"""

UUID_PATTERN = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _if_matching(text: str, pattern: str, value: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN {value} END)"


def parse_date(text: str) -> str:
    return _if_matching(text, _DATE_PATTERN, f"TRY_CAST({text} AS DATE)")


def parse_wall_time(text: str) -> str:
    return _if_matching(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", f"TRY_CAST({text} AS TIMESTAMP)"
    )


def parse_iso_time(text: str) -> str:
    offset = f"rpad(replace(regexp_extract({text}[20:], '[+-].*'), ':', ''), 5, '0')"
    minutes = (
        f"(TRY_CAST({offset} AS INT) // 100 * 60 + TRY_CAST({offset} AS INT) % 100)"
    )
    pattern = f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}([.][0-9]+)?(Z|[+-]((0[0-9]|1[0-7])(:?[0-5][0-9])?|18(:?00)?))?"
    return _if_matching(
        text,
        pattern,
        f"(TRY_CAST({text}[:19] AS TIMESTAMP) - to_minutes({minutes}))::TIMESTAMPTZ",
    )


def from_micros(micros: str) -> str:
    return f"(CASE WHEN abs(({micros})::HUGEINT) <= 9223340414454000000 THEN make_timestamptz(({micros})::BIGINT) END)"


def from_millis(millis: str) -> str:
    return from_micros(f"({millis})::HUGEINT * 1000")


def truncate_to_seconds(timestamp: str) -> str:
    return f"date_trunc('second', {timestamp})"


def canonical_uuid(text: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({text}, {UUID_PATTERN}) THEN lower({text}) END)"
    )


def strict_json(text: str) -> str:
    """Build an expression that nulls out invalid JSON. DuckDB alone accepts trailing commas, NaN and Infinity."""
    masked_text = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({masked_text}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)"


def build_components_query(nodes: str, edges: str) -> str:
    """Build a connected components query that labels each `node` with its component's minimum, `least_node`.

    Edges (`a`, `b`) must be listed in both directions.
    """
    return f"""
    WITH RECURSIVE reached(node, other) AS (
        SELECT node, node FROM {nodes} UNION SELECT node, b FROM reached JOIN {edges} ON a = other
    )
    SELECT node, min(other) AS least_node, count(*) AS members FROM reached GROUP BY node"""
