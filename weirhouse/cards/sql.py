"""DuckDB reference queries for the expected output of the card jobs."""

from weirhouse.cards.feed import FILE_KINDS
from weirhouse.functions.sql import parse_date, parse_wall_time

MART_COLUMNS = "card_order_dt, card_num, cookie, url, transaction_level, status_flag"

FILE_DATE = "regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
ON_TIME = f"load_date = {FILE_DATE}"

_IS_ISSUED = "coalesce(status = 'выдана', false)"
_IS_HIGH = """coalesce(regexp_full_match(amount, '[0-9]+([.][0-9]+)?')
    AND TRY_CAST(amount AS DECIMAL(38,20)) > 300, false)"""
_AMOUNT = """(CASE WHEN regexp_full_match(amount, '-?[0-9]{1,10}([.][0-9]+)?')
    THEN regexp_extract(amount, '-?[0-9]+([.][0-9]{1,2})?')::DECIMAL(12,2) END)"""
_TRANSACTIONS = f"(SELECT *, {parse_wall_time('transaction_datetime')} AS transaction_ts FROM card_transactions)"
_STATUSES = (
    f"(SELECT *, {parse_wall_time('status_datetime')} AS status_ts FROM card_statuses)"
)


def build_mart_query(condition: str = "true") -> str:
    """Build the card mart query over the input rows that match `condition`."""
    return f"""
    SELECT load_date, card_num, nullif(status, '') AS status, nullif(card_order_dt, '') AS card_order_dt,
        nullif(url, '') AS url, nullif(cookie, '') AS cookie,
        bool_or({_IS_HIGH}) AS transaction_level, bool_or({_IS_ISSUED}) AS status_flag
    FROM (
        FROM {_TRANSACTIONS} WHERE {condition}
        QUALIFY transaction_ts = min(transaction_ts) OVER (PARTITION BY load_date, card_num)
    )
    JOIN (FROM card_statuses WHERE {condition}) USING (load_date, card_num)
    JOIN (FROM card_orders WHERE {condition}) USING (load_date, card_num_md5)
    WHERE card_num <> '' AND card_num_md5 <> '' AND {parse_date("load_date")} IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6"""


CARD_MART_BACKFILL = f"SELECT {MART_COLUMNS}, load_date AS partition_date, load_date FROM ({build_mart_query()})"

CARD_MART_PUBLISH = f"""
WITH early AS ({build_mart_query(f"{ON_TIME} AND load_date < '2024-08-01'")})
SELECT {MART_COLUMNS}, load_date FROM early
UNION ALL SELECT {MART_COLUMNS}, load_date FROM ({build_mart_query()}) ANTI JOIN early USING (load_date)
"""

CARD_MART_MONITORING = f"""
WITH days AS (SELECT DISTINCT {FILE_DATE} AS load_date FROM card_orders WHERE {parse_date(FILE_DATE)} IS NOT NULL),
entries AS (
    SELECT load_date, count(card_num) AS total_rows, '2024-08-15 12:00:00' AS created_at
    FROM days LEFT JOIN ({build_mart_query(ON_TIME)}) USING (load_date) GROUP BY load_date
    UNION ALL
    SELECT load_date, count(card_num), '2024-08-16 12:00:00' FROM days LEFT JOIN ({build_mart_query()}) USING (load_date)
    GROUP BY load_date
)
SELECT 'debit_cards' AS datamart_name, load_date, total_rows, max(created_at) AS created_at FROM entries GROUP BY 2, 3
"""

_INTEGER = "-?(0|[1-9][0-9]{0,17})"
_CELLS = " UNION ALL ".join(
    f"""SELECT '{kind.table}' AS table_name, file_name, '{name}' AS column_name, nullif({name}, '') AS cell
    FROM {kind.table}"""
    for kind in FILE_KINDS
    for name in kind.columns
)
CARD_CSV_TYPE_INFERENCE = f"""
SELECT table_name, file_name, column_name, count(cell) AS filled,
    CASE count(cell)
        WHEN 0 THEN 'text'
        WHEN count(*) FILTER (regexp_full_match(cell, '{_INTEGER}')) THEN 'integer'
        WHEN count(*) FILTER (regexp_full_match(cell, '{_INTEGER}([.][0-9]+)?')) THEN 'decimal'
        WHEN count({parse_date("cell")}) THEN 'date'
        WHEN count({parse_wall_time("cell")}) THEN 'timestamp'
        ELSE 'text'
    END AS inferred_type
FROM ({_CELLS}) GROUP BY 1, 2, 3
"""

CARD_TRANSACTIONS_TYPED_LOAD = f"""
SELECT *, CASE WHEN card_num IS NULL THEN 'card_num' WHEN amount IS NULL THEN 'amount'
    WHEN transaction_ts IS NULL THEN 'transaction_ts' WHEN load_date IS NULL THEN 'load_date' END AS rejected_for
FROM (
    SELECT if(regexp_full_match(card_num, '[0-9]{{16}}'), card_num, NULL) AS card_num, {_AMOUNT} AS amount,
        transaction_ts, {parse_date("load_date")} AS load_date, file_name
    FROM {_TRANSACTIONS}
)
"""

_FILE_ROWS = " UNION ALL ".join(
    f"""SELECT '{kind.table}' AS source, {parse_date(f"file_name[{len(kind.prefix) + 1}:-5]")} AS file_date
    FROM {kind.table} WHERE starts_with(file_name, '{kind.prefix}') AND ends_with(file_name, '.csv')"""
    for kind in FILE_KINDS
)
CARD_FILE_INVENTORY = f"""
WITH file_rows AS ({_FILE_ROWS}),
days AS (
    SELECT unnest(generate_series(
        coalesce(min(file_date) FILTER (source = 'card_orders'), DATE '2024-08-01'), max(file_date), INTERVAL 1 DAY
    ))::DATE AS file_date FROM file_rows
)
SELECT file_date, count(*) FILTER (source = 'card_orders') AS order_rows,
    count(*) FILTER (source = 'card_statuses') AS status_rows,
    count(*) FILTER (source = 'card_transactions') AS transaction_rows, count(DISTINCT source) = 3 AS complete
FROM days LEFT JOIN file_rows USING (file_date) GROUP BY file_date
"""

CARD_ACTIVATION_FUNNEL = f"""
SELECT coalesce(split_part(url, '?', 1), '') AS page, count(DISTINCT o.card_num_md5) AS ordered,
    count(DISTINCT s.card_num_md5) AS with_status, count(DISTINCT s.card_num_md5) FILTER ({_IS_ISSUED}) AS issued,
    count(DISTINCT s.card_num_md5)
        FILTER ({_IS_ISSUED} AND card_num IN (SELECT card_num FROM card_transactions)) AS used
FROM card_orders o LEFT JOIN card_statuses s ON s.card_num_md5 = o.card_num_md5 WHERE o.card_num_md5 IS NOT NULL
GROUP BY page
"""

CARD_FIRST_TRANSACTIONS = f"""
SELECT card_num, transaction_ts, {_AMOUNT} AS amount, count(*) OVER (PARTITION BY card_num, transaction_ts) AS tied_rows
FROM {_TRANSACTIONS} WHERE card_num IS NOT NULL
QUALIFY transaction_ts = min(transaction_ts) OVER (PARTITION BY card_num)
"""

CARD_STATUS_AT_TRANSACTION = f"""
SELECT t.card_num, transaction_ts, amount, status, status_ts, {_IS_ISSUED} AS was_issued
FROM {_TRANSACTIONS} t
ASOF LEFT JOIN (SELECT card_num, status_ts, max(status) AS status FROM {_STATUSES} WHERE status_ts IS NOT NULL
    GROUP BY ALL) s
    ON s.card_num = t.card_num AND status_ts <= transaction_ts
"""

CARD_QUICK_ACTIVATIONS = f"""
SELECT card_num, issued_at, transaction_ts, {_AMOUNT} AS amount
FROM (SELECT DISTINCT card_num, status_ts AS issued_at FROM {_STATUSES} WHERE {_IS_ISSUED})
JOIN {_TRANSACTIONS} USING (card_num)
WHERE transaction_ts BETWEEN issued_at AND issued_at + INTERVAL 30 MINUTE
"""

# The part of the high-spend model's output that can be compared exactly.
CARD_HIGH_SPEND_LABELS = f"""
SELECT card_num_md5, bool_or({_IS_HIGH}) AS label
FROM (
    SELECT card_num_md5, amount FROM card_statuses JOIN {_TRANSACTIONS} USING (card_num)
    QUALIFY transaction_ts = min(transaction_ts) OVER (PARTITION BY card_num_md5)
)
WHERE card_num_md5 IN (SELECT card_num_md5 FROM card_orders GROUP BY 1
    HAVING min({parse_date("load_date")}) >= '2024-08-08')
GROUP BY card_num_md5
"""
