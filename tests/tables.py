"""Write small test datasets with the same column types as the real input tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")


def _string_columns(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), _TEXT)


def _snapshot_schema(**columns: pa.DataType) -> dict[str, pa.DataType]:
    return {"sk": _LONG, "bk": _TEXT, **columns, "uploaded_at": _TIME}


SCHEMAS = {
    "raw_categories": _snapshot_schema(category=_LONG, description=_TEXT),
    "raw_clients": _snapshot_schema(**_string_columns("inn ogrn address email phone")),
    "raw_products": _snapshot_schema(
        category=_LONG, description=_TEXT, service_time=_TEXT
    ),
    "raw_orders": _snapshot_schema(client=_LONG, created_at=_TEXT, closed_at=_TEXT),
    "raw_order_items": _snapshot_schema(
        order_id=_LONG,
        product=_LONG,
        amount=_INT,
        price=pa.decimal128(12, 2),
        discount=pa.decimal128(4, 2),
    ),
    "app_installs": {"user_id": _LONG, "os": _TEXT, "ts": _TIME, "committed_at": _TIME},
    "topic_messages": {
        "kafka_topic": _TEXT,
        "kafka_partition": _INT,
        "kafka_offset": _LONG,
        "kafka_ts": _TIME,
        **_string_columns("msg_key msg_value"),
    },
    "quake_feed": {
        "fetch_id": _LONG,
        "network": _TEXT,
        "feed_date": pa.date32(),
        "fetched_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
    },
    "place_regions": _string_columns("place_pattern region place_hash"),
    "card_orders": _string_columns(
        "card_num_md5 card_order_dt url cookie load_date file_name"
    ),
    "card_statuses": _string_columns(
        "status status_datetime card_num card_num_md5 load_date file_name"
    ),
    "card_transactions": _string_columns(
        "card_num amount transaction_datetime load_date file_name"
    ),
    "events": {"event_id": _LONG, "props": _TEXT},
}


def log(
    topic: str,
    values: Iterable[dict | str],
    kafka_ts: datetime = datetime(2024, 8, 14, 23, 30),
) -> list[tuple]:
    """Build `topic_messages` rows for one partition, with offsets starting at 0. Dicts are serialized as JSON."""
    payloads = [
        value if isinstance(value, str) else json.dumps(value) for value in values
    ]
    return [
        (topic, 0, offset, kafka_ts, None, payload)
        for offset, payload in enumerate(payloads)
    ]


def add_rows(data_dir: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet file, simulating an incoming batch."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(SCHEMAS[table])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Streaming readers skip hidden files, so write to one and rename it to prevent partial reads.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(
    data_dir: Path | str, tables: Mapping[str, list[tuple]], files: int = 1
) -> str:
    """Write every table in `SCHEMAS` to `data_dir`. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        for index in range(files):
            add_rows(data_dir, table, tables.get(table, [])[index::files])
    return str(data_dir)
