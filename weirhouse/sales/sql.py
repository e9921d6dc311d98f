"""DuckDB reference queries that define the expected output of the sales jobs."""

from weirhouse.functions.sql import UUID_PATTERN, build_components_query, parse_iso_time
from weirhouse.operators.constraints import TableSpec
from weirhouse.sales.tables import CLIENTS, ORDER_ITEMS, PRODUCTS, SALES_TABLES

SERVICE_TIME = "'[0-9]{1,3} years?'"
SIGHTINGS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, sk, uploaded_at FROM raw_{spec.name}"
    for spec in SALES_TABLES
)

_MONEY = "DECIMAL(38,2)"
_GROSS = "price::DECIMAL(24,2) * amount"
_CLIENT_VALUES = list(CLIENTS.columns)[1:]
_VALID_ITEMS = """(
    SELECT * REPLACE (coalesce(discount, 0) AS discount) FROM raw_order_items
    WHERE amount > 0 AND price > 0 AND coalesce(discount, 0) >= 0
)"""


def _latest_rows_sql(spec: TableSpec, rows: str, partition_by: str = "sk") -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["uploaded_at", *spec.columns]
    )
    return f"FROM {rows} WHERE sk IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _states(spec: TableSpec) -> str:
    return _latest_rows_sql(spec, f"raw_{spec.name}", "sk, uploaded_at")


_CURRENT = "WITH RECURSIVE " + ", ".join(
    f"current_{spec.name} AS ({_latest_rows_sql(spec, _VALID_ITEMS if spec is ORDER_ITEMS else f'raw_{spec.name}')})"
    for spec in SALES_TABLES
)
_CURRENT += f""",
timed_orders AS (
    SELECT sk, bk, client, {parse_iso_time("created_at")} AS created_at, {parse_iso_time("closed_at")} AS closed_at
    FROM current_orders
),
valued_orders AS (
    SELECT *, (year(created_at) * 100 + month(created_at))::INT AS month_key,
        (SELECT sum({_GROSS}) FROM current_order_items WHERE order_id = o.sk) AS value
    FROM timed_orders o
)"""

_TOTALS = f"""coalesce(p.bk, '') AS id, sum(amount)::BIGINT AS ordered_amount, sum({_GROSS})::{_MONEY} AS earned_total,
    trunc(sum({_GROSS} * discount), 2)::{_MONEY} AS discount_total"""


def _catalog_rows_sql(layer: str, spec: TableSpec) -> str:
    type_categories = {"bigint": "integer", "int": "integer", "string": "text"}
    columns = {
        name: type_categories.get(data_type, "decimal")
        for name, data_type in spec.columns.items()
    } | {"uploaded_at": "timestamp"}
    if layer == "stg":
        columns = {
            name: "timestamp" if name.endswith("_at") else category
            for name, category in columns.items()
        }
        columns["hash"] = "integer"
    return f"""
    SELECT '{layer}' AS layer, '{spec.name}' AS table_name, unnest({list(columns)}) AS column_name,
        unnest(generate_series(1, {len(columns)}))::INT AS column_position, unnest({list(columns.values())}) AS kind,
        (SELECT count(*) FROM raw_{spec.name}
         WHERE {layer == "raw"} AND uploaded_at = (SELECT max(uploaded_at) FROM raw_{spec.name})) AS row_count"""


WAREHOUSE_LAYERS_SETUP = " UNION ALL ".join(
    _catalog_rows_sql(layer, spec) for layer in ("raw", "stg") for spec in SALES_TABLES
)

PRODUCT_SALES_TOTALS = f"""{_CURRENT}
SELECT {_TOTALS} FROM current_order_items i LEFT JOIN current_products p ON p.sk = i.product GROUP BY ALL
"""

_KNOWN_AT_LOAD = "(SELECT * FROM loads JOIN {} ON uploaded_at <= loaded_at)"
PRODUCT_SALES_INCREMENTAL = f"""
WITH loads AS (SELECT DISTINCT uploaded_at AS loaded_at FROM raw_order_items),
items AS ({_latest_rows_sql(ORDER_ITEMS, _KNOWN_AT_LOAD.format(_VALID_ITEMS), "loaded_at, sk")}),
products AS ({_latest_rows_sql(PRODUCTS, _KNOWN_AT_LOAD.format("raw_products"), "loaded_at, sk")})
SELECT i.loaded_at AS uploaded_at, {_TOTALS}
FROM items i LEFT JOIN products p ON p.sk = i.product AND p.loaded_at = i.loaded_at GROUP BY ALL
"""

PRODUCT_TOTALS_COMPACTION = f"""
WITH sums AS (
    SELECT uploaded_at, product, coalesce(sum(amount), 0) AS amount, coalesce(sum({_GROSS}), 0) AS earned
    FROM (SELECT DISTINCT uploaded_at FROM raw_order_items)
    CROSS JOIN (SELECT DISTINCT product FROM raw_order_items WHERE product IS NOT NULL)
    LEFT JOIN raw_order_items USING (uploaded_at, product) GROUP BY ALL
),
partials AS (
    SELECT product, amount - lag(amount) OVER w AS amount, earned - lag(earned) OVER w AS earned
    FROM sums WINDOW w AS (PARTITION BY product ORDER BY uploaded_at)
)
SELECT product, sum(amount)::BIGINT AS net_amount, sum(earned)::{_MONEY} AS net_earned, count(*) AS partial_rows
FROM partials WHERE amount <> 0 OR earned <> 0 GROUP BY product HAVING net_amount <> 0 OR net_earned <> 0
"""

CLIENT_CSV_EXPORT = f"""
SELECT sk, {", ".join(f"nullif({name}, '') AS {name}" for name in _CLIENT_VALUES)}, uploaded_at FROM raw_clients
"""

_DIFFERING = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in _CLIENT_VALUES
)
CLIENT_UPSERT = f"""
WITH newest AS (SELECT max(uploaded_at) FROM raw_clients),
source AS (
    SELECT * FROM raw_clients WHERE uploaded_at = (FROM newest) AND sk IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY sk) = 1
),
target AS ({_latest_rows_sql(CLIENTS, "(SELECT * FROM raw_clients WHERE uploaded_at < (FROM newest))")}),
compared AS (
    SELECT s.* EXCLUDE (uploaded_at),
        concat_ws(',', {_DIFFERING}) AS changed
    FROM source s JOIN target t USING (sk)
)
SELECT * EXCLUDE (changed), if(changed = '', 'unchanged', 'updated') AS action, changed AS changed_columns FROM compared
UNION ALL SELECT * EXCLUDE (uploaded_at), 'inserted', '' FROM source ANTI JOIN target USING (sk)
UNION ALL SELECT * EXCLUDE (uploaded_at), 'kept', '' FROM target ANTI JOIN source USING (sk)
"""

CLIENT_VERSION_HISTORY = f"""
WITH states AS ({_states(CLIENTS)}),
starts AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY sk ORDER BY uploaded_at)
    QUALIFY row_number() OVER w = 1
        OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in _CLIENT_VALUES)}
)
SELECT sk, uploaded_at AS valid_from, lead(uploaded_at) OVER (PARTITION BY sk ORDER BY uploaded_at) AS valid_to,
    {", ".join(_CLIENT_VALUES)}
FROM starts
"""

CLIENT_DUPLICATE_GROUPS = f"""{_CURRENT},
marks AS (
    SELECT sk AS node, unnest([1, 2, 3, 4]) AS kind,
        unnest([inn, ogrn, lower(trim(email, ' ')), regexp_replace(phone, '[^0-9]', '', 'g')]) AS mark
    FROM current_clients
),
links AS (
    SELECT DISTINCT x.node AS a, y.node AS b FROM marks x JOIN marks y USING (kind, mark)
    WHERE mark <> '' AND NOT (kind = 4 AND trim(mark, '0') = '')
)
SELECT node AS sk, least_node AS group_sk, members AS group_size FROM ({build_components_query("marks", "links")})
"""

SNAPSHOT_DELETED_KEYS = f"""
WITH seen AS (SELECT DISTINCT * FROM ({SIGHTINGS})),
steps AS (
    SELECT *, lead(uploaded_at) OVER (PARTITION BY table_name ORDER BY uploaded_at) AS missing_at
    FROM (SELECT DISTINCT table_name, uploaded_at FROM seen)
)
SELECT table_name, sk, missing_at, uploaded_at AS last_seen_at,
    (SELECT min(uploaded_at) FROM seen l WHERE l.table_name = s.table_name AND l.sk = s.sk
        AND l.uploaded_at > missing_at) AS returned_at
FROM seen s JOIN steps USING (table_name, uploaded_at)
WHERE sk IS NOT NULL AND missing_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM seen n WHERE n.table_name = s.table_name AND n.sk = s.sk
        AND n.uploaded_at = missing_at)
"""

SNAPSHOT_COLUMN_CHANGES = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, new.uploaded_at, count(*) AS known_keys, '{name}' AS column_name,
        count(*) FILTER (new.{name} IS DISTINCT FROM old.{name}) AS changed_keys
    FROM ({_states(spec)}) new ASOF JOIN ({_states(spec)}) old ON old.sk = new.sk AND old.uploaded_at < new.uploaded_at
    GROUP BY new.uploaded_at"""
    for spec in SALES_TABLES
    for name in list(spec.columns)[1:]
)

ORDER_ITEMS_LATEST_VERSION = _latest_rows_sql(
    ORDER_ITEMS,
    "(SELECT *, count(*) OVER (PARTITION BY sk) AS merged_rows FROM raw_order_items)",
)

ORDERS_CLUSTERED_WRITE = f"{_CURRENT} SELECT sk, bk, client, created_at, closed_at, month_key FROM valued_orders"

PRODUCT_SERVICE_TIME_RETYPE = f"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(service_time, {SERVICE_TIME})
        THEN split_part(service_time, ' ', 1)::INT * 12 END AS service_time
)
FROM raw_products
"""

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, uploaded_at, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS missing FROM raw_{spec.name} GROUP BY uploaded_at"""
    for spec in SALES_TABLES
    for name in spec.required
)

CHECK_ITEM_RULES = """
SELECT uploaded_at, sk, 'amount_positive' AS rule_name, amount, price, discount FROM raw_order_items WHERE amount <= 0
UNION ALL SELECT uploaded_at, sk, 'price_positive', amount, price, discount FROM raw_order_items WHERE price <= 0
UNION ALL SELECT uploaded_at, sk, 'discount_not_negative', amount, price, discount FROM raw_order_items
WHERE discount < 0
"""

CHECK_UNIQUE_KEYS = f"""
SELECT *, count(*) AS occurrences FROM (
    SELECT table_name, uploaded_at, 'sk' AS column_name, coalesce(sk::VARCHAR, '') AS key_value FROM ({SIGHTINGS})
    UNION ALL SELECT 'clients', uploaded_at, 'inn', inn FROM raw_clients WHERE inn <> ''
    UNION ALL SELECT 'clients', uploaded_at, 'ogrn', ogrn FROM raw_clients WHERE ogrn <> ''
    UNION ALL SELECT 'orders', uploaded_at, 'bk', lower(bk) FROM raw_orders WHERE bk <> ''
) GROUP BY ALL HAVING occurrences > 1 OR key_value = ''
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, uploaded_at, {name} AS missing_key,
    count(*) AS child_rows
    FROM raw_{spec.name} c WHERE {name} IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM raw_{parent} p WHERE p.sk = c.{name} AND p.uploaded_at = c.uploaded_at)
    GROUP BY uploaded_at, {name}"""
    for spec in SALES_TABLES
    for name, parent in spec.parents.items()
)

CHECK_VALUE_DOMAINS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, uploaded_at, sk, '{name}' AS column_name, {name}::VARCHAR AS bad_value
    FROM raw_{table} WHERE {name}::VARCHAR <> '' AND {is_invalid}"""
    for table, name, is_invalid in [
        ("clients", "inn", "length(inn) > 12"),
        ("clients", "ogrn", "length(ogrn) > 15"),
        (
            "products",
            "service_time",
            f"NOT regexp_full_match(service_time, {SERVICE_TIME})",
        ),
        ("orders", "bk", f"NOT regexp_full_match(bk, {UUID_PATTERN})"),
        ("orders", "created_at", f"{parse_iso_time('created_at')} IS NULL"),
        ("orders", "closed_at", f"{parse_iso_time('closed_at')} IS NULL"),
        ("order_items", "bk", f"NOT regexp_full_match(bk, {UUID_PATTERN})"),
        ("order_items", "discount", "(discount <= -1 OR discount >= 1)"),
    ]
)

ORDER_ITEMS_REPEATED_KEYS = """
SELECT *, dense_rank() OVER (ORDER BY sk, uploaded_at) AS group_rank FROM (
    SELECT *, count(*) OVER w AS copies, count(DISTINCT to_json(i)::VARCHAR) OVER w > 1 AS conflicting
    FROM raw_order_items i WHERE sk IS NOT NULL WINDOW w AS (PARTITION BY sk, uploaded_at)
) WHERE copies > 1
"""

CATEGORY_LEAVES = f"""{_CURRENT}
SELECT sk, bk, category AS parent FROM current_categories p
WHERE NOT EXISTS (SELECT 1 FROM current_categories WHERE category = p.sk)
"""

CATEGORY_PATHS = f"""{_CURRENT},
descent AS (
    SELECT sk, if(category IS NULL, 'rooted', 'orphan') AS state, sk AS root_sk, 0 AS depth, coalesce(bk, '') AS path
    FROM current_categories WHERE category IS NULL OR category NOT IN (SELECT sk FROM current_categories)
    UNION ALL
    SELECT c.sk, state, root_sk, depth + 1, path || '/' || coalesce(bk, '')
    FROM descent d JOIN current_categories c ON category = d.sk
)
SELECT sk, coalesce(d.state, 'cycle') AS state, r.root_sk, r.depth, r.path
FROM current_categories LEFT JOIN descent d USING (sk) LEFT JOIN (FROM descent WHERE state = 'rooted') r USING (sk)
"""

CATEGORY_SALES_ROLLUP = f"""{_CURRENT},
subtrees AS (
    SELECT sk, sk AS member FROM current_categories
    UNION SELECT s.sk, c.sk FROM subtrees s JOIN current_categories c ON category = member
),
sales AS (
    SELECT category AS member, sum(amount) AS amount, sum({_GROSS}) AS earned
    FROM current_order_items JOIN current_products p ON p.sk = product GROUP BY category
)
SELECT sk, count(*) AS subtree_size, coalesce(sum(earned) FILTER (member = sk), 0)::{_MONEY} AS own_earned,
    coalesce(sum(amount), 0)::BIGINT AS subtree_amount, coalesce(sum(earned), 0)::{_MONEY} AS subtree_earned
FROM subtrees LEFT JOIN sales USING (member) GROUP BY sk
"""

ORDER_ITEM_FACTS = f"""{_CURRENT}
SELECT i.sk, order_id, created_at, client, c.bk AS client_bk, p.bk AS product_bk, g.bk AS category_bk, amount,
    ({_GROSS})::DECIMAL(24,2) AS gross, ({_GROSS} * (1 - discount))::DECIMAL(30,4) AS net
FROM current_order_items i
LEFT JOIN timed_orders o ON o.sk = order_id LEFT JOIN current_clients c ON c.sk = client
LEFT JOIN current_products p ON p.sk = product LEFT JOIN current_categories g ON g.sk = p.category
"""

CLIENT_MONTHLY_REVENUE = f"""{_CURRENT}
SELECT *, sum(earned) OVER (PARTITION BY client ORDER BY month_key) AS earned_to_date FROM (
    SELECT client, month_key, count(*) AS order_count, coalesce(sum(value), 0)::{_MONEY} AS earned
    FROM valued_orders WHERE client IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{_CURRENT}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY earned DESC, product)::INT AS product_rank,
    product, bk, earned, earned::DOUBLE / sum(earned) OVER (PARTITION BY category) AS share
FROM (
    SELECT category, product, p.bk, sum({_GROSS})::{_MONEY} AS earned
    FROM current_order_items JOIN current_products p ON p.sk = product WHERE category IS NOT NULL GROUP BY ALL
) QUALIFY product_rank <= 3
"""

OPEN_ORDERS_DAILY = f"""{_CURRENT},
spans AS (
    SELECT created_at::DATE AS opened_on, closed_at::DATE AS closed_on FROM timed_orders
    WHERE created_at <= coalesce(closed_at, created_at)
),
days AS (
    SELECT unnest(generate_series(
        min(opened_on), greatest(max(opened_on), max(closed_on)), INTERVAL 1 DAY
    ))::DATE AS order_date
    FROM spans
)
SELECT order_date, count(*) FILTER (opened_on = order_date) AS opened,
    count(*) FILTER (closed_on = order_date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > order_date) AS open_at_end
FROM days JOIN spans ON opened_on <= order_date GROUP BY order_date
"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_CURRENT},
members AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS own_orders, count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, product FROM current_order_items WHERE order_id IS NOT NULL AND product IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
    count(*) * max(a.all_orders) / max(a.own_orders * b.own_orders) AS lift
FROM members a JOIN members b USING (order_id) WHERE a.product < b.product GROUP BY ALL HAVING orders_both >= 2
"""

# Exact intermediate results for the two jobs whose final output is approximate.
ORDER_VALUES = f"""{_CURRENT}
SELECT month_key, value FROM valued_orders WHERE created_at IS NOT NULL AND value IS NOT NULL
"""
CLIENT_PROFILES = f"""{_CURRENT}
SELECT client, count(*) AS order_count, coalesce(sum(value), 0)::{_MONEY} AS earned,
    (DATE '2024-08-15' - max(created_at)::DATE)::INT AS idle_days
FROM valued_orders WHERE client IS NOT NULL AND created_at IS NOT NULL GROUP BY client
"""

SALES_UPSERT_VIOLATIONS = f"""
SELECT uploaded_at, table_name, column_name, rule_name, sum(found)::BIGINT AS violating_rows FROM (
    SELECT uploaded_at, table_name, column_name, 'not_null' AS rule_name, missing AS found
    FROM ({CHECK_REQUIRED_COLUMNS}) WHERE missing > 0
    UNION ALL SELECT uploaded_at, table_name, column_name, 'unique', occurrences
    FROM ({CHECK_UNIQUE_KEYS}) WHERE key_value <> ''
    UNION ALL SELECT uploaded_at, table_name, column_name, 'foreign_key', child_rows FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL SELECT uploaded_at, table_name, column_name, 'domain', 1 FROM ({CHECK_VALUE_DOMAINS})
    UNION ALL SELECT uploaded_at, 'order_items', split_part(rule_name, '_', 1), 'check', 1 FROM ({CHECK_ITEM_RULES})
) GROUP BY ALL
"""
