"""Small cases with hand-computed results, so that no job is validated only against its reference SQL.

All companies, tax IDs and card numbers are synthetic.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.compare import assert_rows, to_sorted_rows
from tests.tables import SCHEMAS, log, write_tables
from weirhouse.cards.feed import ISSUED_STATUS
from weirhouse.jobs import JOBS

ANN, BOB, SONG, TUNE = (str(UUID(int=number)) for number in (10, 11, 12, 13))
FIRST, SECOND, THIRD, FOURTH = (datetime(2024, 8, day) for day in range(1, 5))


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. Rows may be tuples or dicts; columns omitted from a dict default to null."""

    def to_row_tuple(table: str, row: dict | tuple) -> tuple:
        return (
            row
            if isinstance(row, tuple)
            else tuple(map(({"uploaded_at": FIRST} | row).get, SCHEMAS[table]))
        )

    def run_job(job: str, **tables: list) -> DataFrame:
        rows_by_table = {
            table: [to_row_tuple(table, row) for row in rows]
            for table, rows in tables.items()
        }
        return JOBS[job](spark, write_tables(tmp_path / job, rows_by_table))

    return run_job


def millis(day: int, minute: int = 0) -> int:
    return int(datetime(2024, 8, day, tzinfo=UTC).timestamp()) * 1000 + minute * 60_000


def make_event(user_id: str, ts_ms: int, event_type_id: int = 1, **params: str) -> dict:
    return {
        "event_params": {"user_id": user_id, "event_type_id": event_type_id, **params},
        "event_timestamp_ms": {"ts_ms": ts_ms},
    }


def make_cdc_event(
    row_id: int, before: str | None, after: str | None, day: int = 1, ts: int = 0
) -> dict:
    before, after = (
        status and {"id": row_id, "order_id": 5, "status": status, "ts": ts}
        for status in (before, after)
    )
    return {"before": before, "after": after, "ts_ms": millis(day)}


def test_required_columns(run):
    required = {
        "categories": "sk bk",
        "clients": "sk bk",
        "products": "sk bk category service_time",
        "orders": "sk bk client created_at",
        "order_items": "sk bk order_id product amount price discount",
    }
    tables = {f"raw_{table}": [{"bk": ""}, {"bk": " "}] for table in required}
    expected = [
        (table, FIRST, name, 2, 2 - (name == "bk"))
        for table in required
        for name in required[table].split()
    ]
    assert_rows(run("check_required_columns", **tables), expected)


def test_item_rules(run):
    items = [
        {"sk": 1, "amount": 0, "price": 0, "discount": Decimal("-0.01")},
        {"sk": 2, "discount": 0},
    ]
    violations = run("check_item_rules", raw_order_items=items).select(
        "sk", "rule_name"
    )
    assert_rows(
        violations,
        [(1, "amount_positive"), (1, "price_positive"), (1, "discount_not_negative")],
    )


def test_unique_keys(run):
    result = run(
        "check_unique_keys",
        raw_categories=[{}],
        raw_products=[{"sk": 7, "bk": "x"}] * 3,
        raw_clients=[{"sk": sk, "inn": "01", "ogrn": ""} for sk in (1, 2)]
        + [{"sk": 3, "ogrn": "9"}] * 2,
        raw_orders=[
            {"sk": 1, "bk": "AB"},
            {"sk": 1, "bk": "ab"},
            {"sk": 1, "uploaded_at": SECOND},
        ],
        raw_order_items=[{"sk": 4}] * 2,
    )
    client_violations = [
        ("clients", "inn", "01", 2),
        ("clients", "ogrn", "9", 2),
        ("clients", "sk", "3", 2),
    ]
    order_violations = [
        ("orders", "sk", "1", 2),
        ("orders", "bk", "ab", 2),
        ("order_items", "sk", "4", 2),
    ]
    catalog_violations = [("categories", "sk", "", 1), ("products", "sk", "7", 3)]
    assert_rows(
        result.drop("uploaded_at"),
        catalog_violations + client_violations + order_violations,
    )


def test_foreign_keys(run):
    result = run(
        "check_foreign_keys",
        raw_categories=[{"sk": 1, "category": 2}, {"sk": 2, "uploaded_at": SECOND}],
        raw_products=[{"sk": 1, "category": 1}, {"category": 3}],
        raw_orders=[{"client": 4}],
        raw_order_items=[{"order_id": 5, "product": 6}, {"order_id": 5, "product": 1}],
    )
    parent_violations = [
        ("categories", "category", 2, 1),
        ("products", "category", 3, 1),
        ("orders", "client", 4, 1),
    ]
    item_violations = [
        ("order_items", "order_id", 5, 2),
        ("order_items", "product", 6, 1),
    ]
    assert_rows(result.drop("uploaded_at"), parent_violations + item_violations)


def test_value_domains(run):
    result = run(
        "check_value_domains",
        raw_clients=[
            {"inn": "0" * 13, "ogrn": "0" * 16},
            {"inn": "0" * 12, "ogrn": "0" * 15},
        ],
        raw_products=[{"service_time": "7 years "}, {"service_time": "1 year"}],
        raw_orders=[
            {"bk": "x", "created_at": "2024-02-30T00:00:00", "closed_at": "soon"},
            {"bk": ANN.upper()},
        ],
        raw_order_items=[
            {"bk": "y", "discount": 1},
            {"bk": "", "discount": Decimal("-0.99")},
        ],
    )
    dimension_violations = [
        ("inn", "0" * 13),
        ("ogrn", "0" * 16),
        ("service_time", "7 years "),
    ]
    order_violations = [
        ("bk", "x"),
        ("created_at", "2024-02-30T00:00:00"),
        ("closed_at", "soon"),
    ]
    order_violations += [("bk", "y"), ("discount", "1.00")]
    assert_rows(
        result.select("column_name", "bad_value"),
        dimension_violations + order_violations,
    )


def test_category_leaves(run):
    parents = {1: None, 2: 1, 3: None, 4: 4, 5: 99}
    leaves = run(
        "category_leaves",
        raw_categories=[
            {"sk": sk, "category": parent} for sk, parent in parents.items()
        ],
    )
    assert_rows(leaves.drop("bk"), [(2, 1), (3, None), (5, 99)])


def test_order_item_facts(run):
    facts = run(
        "order_item_facts",
        raw_categories=[{"sk": 1, "bk": "tools"}],
        raw_products=[{"sk": 2, "bk": "saw", "category": 1}],
        raw_clients=[
            {"sk": 3, "bk": "old name"},
            {"sk": 3, "bk": "firm", "uploaded_at": SECOND},
        ],
        raw_orders=[
            {"sk": 4, "client": 3, "created_at": "2024-08-01T03:00:00.9+03:00"}
        ],
        raw_order_items=[
            {
                "sk": 1,
                "order_id": 4,
                "product": 2,
                "amount": 3,
                "price": 10,
                "discount": Decimal("0.25"),
            },
            {"sk": 1, "amount": 0, "price": 10, "uploaded_at": SECOND},
            {"sk": 2, "order_id": 9, "amount": 1, "price": 5},
        ],
    )
    matched_row = (1, 4, FIRST, 3, "firm", "saw", "tools", 3, 30, Decimal("22.5"))
    assert_rows(facts, [matched_row, (2, 9, None, None, None, None, None, 1, 5, 5)])


def test_client_monthly_revenue(run):
    order_times = {
        1: "2024-02-01T01:00:00+03:00",
        2: "2024-02-10T00:00:00",
        3: "2024-04-01T00:00:00",
        4: "never",
    }
    revenue = run(
        "client_monthly_revenue",
        raw_orders=[
            {"sk": sk, "client": 7, "created_at": ts} for sk, ts in order_times.items()
        ],
        raw_order_items=[
            {"sk": sk, "order_id": sk, "amount": sk, "price": 10} for sk in (1, 3, 4)
        ],
    )
    assert_rows(
        revenue, [(7, 202401, 1, 10, 10), (7, 202402, 1, 0, 10), (7, 202404, 1, 30, 40)]
    )


def test_client_versions_and_column_changes(run):
    clients = [
        {"sk": 1, "bk": name, "uploaded_at": ts}
        for name, ts in zip("AABA", (FIRST, SECOND, THIRD, FOURTH))
    ]
    versions = run("client_version_history", raw_clients=clients).select(
        "valid_from", "valid_to", "bk"
    )
    assert_rows(
        versions, [(FIRST, THIRD, "A"), (THIRD, FOURTH, "B"), (FOURTH, None, "A")]
    )
    changes = run("snapshot_column_changes", raw_clients=clients).where(
        "changed_keys > 0"
    )
    assert_rows(
        changes, [("clients", THIRD, 1, "bk", 1), ("clients", FOURTH, 1, "bk", 1)]
    )


def test_deleted_keys(run):
    keys_by_snapshot = {FIRST: [1, 2], SECOND: [2], THIRD: [1, 1, 2], FOURTH: [2]}
    orders = [
        {"sk": sk, "uploaded_at": ts}
        for ts, keys in keys_by_snapshot.items()
        for sk in keys
    ]
    expected = [("orders", 1, SECOND, FIRST, THIRD), ("orders", 1, FOURTH, THIRD, None)]
    assert_rows(run("snapshot_deleted_keys", raw_orders=orders), expected)


def test_open_orders(run):
    intervals = [(FIRST, THIRD), (FIRST, ""), (SECOND, FIRST)]
    orders = [
        {"sk": sk, "created_at": str(start), "closed_at": str(end)}
        for sk, (start, end) in enumerate(intervals)
    ]
    expected = [
        (FIRST.date(), 2, 0, 2),
        (SECOND.date(), 0, 0, 2),
        (THIRD.date(), 0, 1, 1),
    ]
    assert_rows(run("open_orders_daily", raw_orders=orders), expected)


def test_order_statuses_by_day(run):
    changes = [
        make_cdc_event(1, None, "created"),
        make_cdc_event(2, None, "created"),
        make_cdc_event(1, "created", "shipped", 3),
    ]
    messages = log(
        "order_events", [*changes, changes[0], make_cdc_event(2, "created", None, 3)]
    )
    expected = [
        (FIRST.date(), "created", 2),
        (SECOND.date(), "created", 2),
        (THIRD.date(), "shipped", 1),
    ]
    assert_rows(run("order_status_daily", topic_messages=messages), expected)


def test_cdc_chain_breaks(run):
    changes = [
        make_cdc_event(1, None, "created"),
        make_cdc_event(1, "processing", "shipped"),
        make_cdc_event(2, "created", "shipped"),
    ]
    breaks = run(
        "order_cdc_chain_breaks",
        topic_messages=log("order_events", [*changes, changes[0]]),
    )
    assert_rows(breaks, [(0, 1, 1, "image_mismatch"), (0, 2, 2, "no_insert")])


def test_delete_newest_row_breaks_ties_by_id(run):
    changes = [
        make_cdc_event(row_id, None, "created", ts=ts)
        for row_id, ts in ((1, 9), (2, 9), (3, 4))
    ]
    remaining = run(
        "order_event_delete_newest", topic_messages=log("order_events", changes)
    )
    assert_rows(remaining.select("id"), [(1,), (3,)])


def test_point_in_time_restore_to_one_week_earlier(run):
    changes = [
        make_cdc_event(1, None, "created"),
        make_cdc_event(2, None, "created"),
        make_cdc_event(2, "created", None, 7),
    ]
    messages = log(
        "order_events",
        [
            *changes,
            make_cdc_event(1, "created", "shipped", 9),
            make_cdc_event(3, None, "created", 9),
        ],
    )
    assert_rows(
        run("order_events_as_of", topic_messages=messages).select("id", "status"),
        [(1, "created")],
    )


def test_offset_audit(run):
    records = [
        (0, 3, "a"),
        (0, 4, ""),
        (0, 63, ""),
        (0, 64, "b"),
        (0, 66, "a"),
        (1, 0, "b"),
    ]
    messages = [
        ("t", partition, offset, FIRST, None, value)
        for partition, offset, value in records
    ]
    expected = [("t", 0, 5, 3, 66, 59, 2, 1), ("t", 1, 1, 0, 0, 0, 0, 1)]
    assert_rows(run("topic_offset_audit", topic_messages=messages), expected)


def test_retention(run):
    events = [
        make_event(ANN.upper(), millis(3)),
        make_event(ANN, millis(1)),
        make_event(BOB, millis(1)),
        make_event("nobody", millis(1)),
    ]
    expected = [(FIRST.date(), 0, 2, 2, 1.0), (FIRST.date(), 2, 1, 2, 0.5)]
    assert_rows(
        run("listener_retention", topic_messages=log("listening", events)), expected
    )


def test_listening_time(run):
    events = [
        make_event(ANN, millis(1), 1, uuid_track=SONG),
        make_event(ANN, millis(1, 2), 2, uuid_track=SONG),
        make_event(ANN, millis(1, 5), 3, uuid_track=SONG),
        make_event(ANN, millis(1, 35), 4, uuid_track_current=TUNE),
        make_event(ANN, millis(1, 66), 1, uuid_track=SONG),
    ]
    expected = [(FIRST.date(), SONG, 3, 2, 32 * 60_000), (FIRST.date(), TUNE, 1, 0, 0)]
    assert_rows(
        run(
            "track_listening_time",
            topic_messages=log("listening", events[::-1] + events),
        ),
        expected,
    )


def test_events_with_microseconds_in_millisecond_field_are_not_dropped(run):
    def collect_as_strings(df: DataFrame, column: str) -> list[str]:
        return [
            text[:12]
            for (text,) in to_sorted_rows(df.select(col(column).cast("string")))
        ]

    timestamps = [1_722_470_400_000_000, 1_722_470_486_400_000]
    expected_dates = ["+56552-11-30", "+56552-12-01"]
    events = log(
        "listening", [make_event(ANN, ts, uuid_track=SONG) for ts in timestamps]
    )
    assert collect_as_strings(
        run("listener_retention", topic_messages=events), "day_offset"
    ) == ["0", "1"]
    assert (
        collect_as_strings(
            run("listening_sessions_stream", topic_messages=events), "session_start"
        )
        == expected_dates
    )
    assert (
        collect_as_strings(
            run("clickstream_hourly_stream", topic_messages=events), "hour_start"
        )
        == expected_dates
    )
    assert (
        collect_as_strings(
            run("clickstream_file_compaction", topic_messages=events), "event_date"
        )
        == expected_dates
    )
    changes = log(
        "order_events",
        [make_cdc_event(1, None, "created") | {"ts_ms": ts} for ts in timestamps],
    )
    assert (
        collect_as_strings(
            run("order_status_daily", topic_messages=changes), "as_of_date"
        )
        == expected_dates
    )


def test_json_injection_payloads_are_invalid_json(run):
    # Synthetic malicious messages that try to close any wrapper document a parser might embed them in.
    suffixes = [
        ',null],"closed":true} junk',
        ',{}],"x":[1',
        ',null],"text":[{}',
        ',null],"x":null}} junk',
        "]}}",
    ]
    messages = log(
        "order_events", ['{"after":{"id":7}}' + suffix for suffix in suffixes]
    )
    assert_rows(
        run("order_cdc_decode", topic_messages=messages).select("readable"),
        [(False,)] * 5,
    )
    assert_rows(
        run("recent_message_failures", topic_messages=messages).select("reason"),
        [("invalid_json",)] * 5,
    )


def test_field_inventory_counts_every_path_once_per_message(run):
    nested_message = {
        "a": {"b": {"c": 1}},
        "l": [{"x": 1}, {"x": '"y": {'}, 5, [{"z": None}]],
    }
    fields = run(
        "message_field_inventory",
        topic_messages=log("t", [nested_message, {"a": None, "é": []}, '{"cut": ']),
    )
    fields_seen_once = [
        (field, 1) for field in ("a.b", "a.b.c", "l", "l[].x", "l[][].z", "é")
    ]
    assert_rows(fields.select("field", "messages"), [("a", 2), *fields_seen_once])


def test_stalled_feed_is_flagged(run):
    def make_daily_messages(topic: str, last_day: int) -> list[tuple]:
        return [
            (topic, 0, day, datetime(2024, 8, day), None, "{}")
            for day in range(1, last_day + 1)
        ]

    changes = run(
        "daily_volume_changes",
        topic_messages=make_daily_messages("dead", 9)
        + make_daily_messages("alive", 14),
    )
    expected = [("dead", date(2024, 8, day), 0, 1, True) for day in range(10, 14)]
    assert_rows(changes.where("is_unusual"), expected)


def test_activation_funnel(run):
    funnel = run(
        "card_activation_funnel",
        card_orders=[
            {"card_num_md5": card, "url": f"/offer?id={card}"} for card in "aabcd"
        ]
        + [{"url": "/other"}],
        card_statuses=[
            {"card_num_md5": card, "card_num": card, "status": status}
            for card, status in zip(
                "abc", (ISSUED_STATUS, ISSUED_STATUS, ISSUED_STATUS.upper())
            )
        ],
        card_transactions=[{"card_num": card} for card in "aac"],
    )
    assert_rows(funnel, [("/offer", 4, 3, 2, 1)])


def test_file_inventory(run):
    def make_file_rows(*names: str) -> list[dict]:
        return [{"file_name": f"{name}.csv"} for name in names]

    inventory = run(
        "card_file_inventory",
        card_orders=make_file_rows(
            "cards_2024-08-02", "cards_2024-08-02", "cards_2024-02-30"
        ),
        card_statuses=make_file_rows(
            "cards_status_2024-08-01", "cards_status_2024-08-02"
        ),
        card_transactions=make_file_rows(
            "transactions_2024-08-02", "transactions_2024-08-04"
        ),
    )
    expected = [
        (SECOND.date(), 2, 1, 1, True),
        (THIRD.date(), 0, 0, 0, False),
        (FOURTH.date(), 0, 0, 1, False),
    ]
    assert_rows(inventory, expected)


def test_fetch_outcomes(run):
    responses = [
        (200, "{}"),
        (200, "{"),
        (429, "{}"),
        (500, None),
        (503, ""),
        (None, None),
    ]
    feed = [
        (index, "us", FIRST.date(), FIRST, *response)
        for index, response in enumerate(responses)
    ]
    assert_rows(run("quake_fetch_outcomes", quake_feed=feed), [("us", 1, 1, 1, 2, 1)])
