"""Generate test tables from small pools of edge-case values, so ties, nulls and duplicates are common.

All data is synthetic, including the card numbers, tax ids and addresses. The malformed JSON is
intentional.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    'say "hi"',
    "a,b;c",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "ёж",
    "😀",
    "ｚ",
    '"',
]
UUIDS = [f"{digit * 8}-aaaa-4bbb-8ccc-{digit * 12}" for digit in "12345abc"]
MIXED_UUIDS = [*UUIDS, UUIDS[5].upper(), UUIDS[0] + "\n", "not-a-uuid", "", None]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "oops",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    "{},{}",
]
EDGE_CASE_JSON = ["{}", " {} ", "[]", "[{}]", "7", "null", '"text"', '{"a":\n1}']
ORDER_TIMES = [
    *[
        "2024-04-01T01:12:46.7+03:00",
        "2024-03-31 22:12:46Z",
        "2024-02-29T23:59:59.999999999-04:00",
    ],
    *[
        "2024-03-05 10:00:00",
        "2024-01-15T10:00:00+0530",
        "2024-03-06T00:00:00-03",
        "2024-02-30T10:00:00",
    ],
    *[
        "2024-03-05T24:00:00",
        "2024-03-05",
        "2024-03-05T10:00",
        " 2024-03-05 10:00:00",
        "0000-00-00T00:00:00",
        "",
        None,
    ],
]
UPLOAD_TIMES = [
    datetime(2024, 5, 14, 23, 55),
    datetime(2024, 6, 14, 23, 55, 0, 123456),
    datetime(2024, 8, 14, 23, 55),
]
AUGUST_MS = 1_722_470_400_000
HOUR_MS = 3_600_000


def _decimals(*values: str) -> list[Decimal | None]:
    return [*map(Decimal, values), None]


def _generate_rows(rng: random.Random, count: int, *pools: list) -> list[tuple]:
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
    return rows + rng.sample(rows, count // 8)


def _generate_partial_object(rng: random.Random, **pools: list) -> dict:
    """Generate a JSON object with fields randomly omitted."""
    return {
        name: rng.choice(pool) for name, pool in pools.items() if rng.random() > 0.06
    }


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_keys(count: int) -> list[int | None]:
        return [*range(-1, count), None]

    tax_ids = [f"{number:012}" for number in range(90)] + [
        "",
        None,
        "0" * 13,
        "😀" * 12,
        "0" * 16,
    ] * 4
    emails = [f"firm{number}@shop.example" for number in range(60)] + [
        " FIRM1@shop.example ",
        "",
        " ",
        None,
    ] * 4
    phones = [f"+0 (555) {number:04}" for number in range(60)] + [
        "0-555-0001",
        "000",
        "n/a",
        None,
    ] * 4
    periods = [
        "7 years",
        "1 year",
        "007 years",
        "1000 years",
        "7 Years",
        " 7 years",
        "7 years\n",
        "",
        None,
    ]
    amounts = [1, 2, 3, 7, 99_999, 2**31 - 1, -(2**31), 0, None]
    prices = _decimals("0.99", "0.99", "10.00", "123.45", "9999999999.99", "0", "-1")
    discounts = _decimals("0", "0.15", "0.33", "0.99", "1", "12.5", "-0.01", "-1")
    return {
        "raw_categories": _generate_rows(
            rng,
            70,
            make_keys(30),
            TEXTS,
            make_keys(32) + [None] * 2,
            TEXTS,
            UPLOAD_TIMES[:2],
        ),
        "raw_clients": _generate_rows(
            rng,
            90,
            make_keys(45),
            TEXTS,
            tax_ids,
            tax_ids,
            TEXTS,
            emails,
            phones,
            UPLOAD_TIMES,
        )
        + _generate_rows(
            rng,
            40,
            list(range(100, 115)),
            ["firm"],
            [None],
            [None],
            ["", None],
            [None],
            [None],
            UPLOAD_TIMES,
        ),
        "raw_products": _generate_rows(
            rng,
            50,
            make_keys(14),
            TEXTS,
            make_keys(4),
            TEXTS,
            periods,
            UPLOAD_TIMES[1:],
        ),
        "raw_orders": _generate_rows(
            rng,
            90,
            make_keys(30),
            MIXED_UUIDS,
            make_keys(6),
            ORDER_TIMES,
            ORDER_TIMES,
            UPLOAD_TIMES,
        ),
        "raw_order_items": _generate_rows(
            rng,
            600,
            make_keys(250),
            MIXED_UUIDS,
            make_keys(32),
            make_keys(16),
            amounts,
            prices,
            discounts,
            UPLOAD_TIMES,
        ),
    }


def _generate_installs(rng: random.Random) -> list[tuple]:
    boundaries = [
        datetime(2024, 7, 4, 9),
        datetime(2024, 7, 25),
        datetime(2024, 8, 1),
        datetime(2024, 8, 15, 1),
    ]
    timestamps = [
        boundary + timedelta(microseconds=delta)
        for boundary in boundaries
        for delta in (-1, 0, 1)
    ]
    rows = _generate_rows(
        rng,
        120,
        [1, 2, 2**40, None],
        ["iOS", " ios ", "ANDROID", "Android\t", *TEXTS],
        timestamps,
        [0, 0, 0, 9],
    )
    return [
        (user, os, rng.choice([ts] * 9 + [None]), ts + timedelta(days=delay))
        for user, os, ts, delay in rows
    ]


def _generate_listening_event(rng: random.Random) -> dict:
    timestamps = [
        AUGUST_MS + day * 24 * HOUR_MS + step * HOUR_MS // 2
        for day in (0, 3, 4, 9)
        for step in range(5)
    ]
    params = _generate_partial_object(
        rng,
        event_type_id=[1] * 6 + [*range(10), 65_537, -1, None],
        event_type=["track_playback", "", None],
        user_id=MIXED_UUIDS[4:] + UUIDS[:2] * 4,
        platform_token=TEXTS,
        ipv4=[
            "10.0.0.1",
            "255.255.255.255",
            "0.0.0.0",
            "256.1.1.1",
            "01.2.3.4",
            "1.2.3",
            "1.2.3.4\n",
            None,
        ],
        country=["Ёж", "ёж", "", None],
        uuid_track=MIXED_UUIDS,
        uuid_track_prev=MIXED_UUIDS,
        uuid_track_current=MIXED_UUIDS,
        uuid_track_like_status=[0, 1, None],
        extra=[{"nested": [1, "]"]}],
    )
    return _generate_partial_object(
        rng,
        event_params=[params],
        event_timestamp_ms=[
            _generate_partial_object(
                rng, ts_ms=[*timestamps, timestamps[1] + 1, 0, -1, None]
            )
        ],
    )


def _generate_cdc_envelope(rng: random.Random) -> dict:
    statuses = ["created", "processing", "shipped", "delivered", "Created", "", None]
    timestamps = [1_704_153_599_999_999, 1_704_153_600_000_000, -1, None]
    row_id = rng.choice([*range(-5, 40), 2**40, None])

    def make_row_images() -> list[dict | None]:
        return [
            _generate_partial_object(
                rng, id=[row_id], order_id=[1], status=statuses, ts=timestamps
            )
        ] * 3 + [None]

    change_times = [
        AUGUST_MS + day * 24 * HOUR_MS - delta_ms
        for day in (0, 1, 5)
        for delta_ms in (0, 1)
    ]
    return _generate_partial_object(
        rng,
        before=make_row_images(),
        after=make_row_images(),
        op=["c", "u", "d", None],
        ts_ms=[*change_times, 0, None],
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    arrival_times = [
        datetime(2024, 8, 1, 1) + timedelta(microseconds=delta) for delta in (0, 1, 999)
    ]
    arrival_times += [
        datetime(2024, 8, 14, 23) + timedelta(seconds=delta)
        for delta in (-1, 0, 0, 5000)
    ]
    messages = []
    for topic, make_payload, count in (
        ("listening", _generate_listening_event, 500),
        ("order_events", _generate_cdc_envelope, 200),
        ("other", _generate_cdc_envelope, 9),
    ):
        values = [
            json.dumps(make_payload(rng), ensure_ascii=rng.random() < 0.5)
            for _ in range(count)
        ]
        values += [value[:-1] for value in values[:9]] + [
            f"{value}x" for value in values[:9]
        ]
        values += MALFORMED_JSON + EDGE_CASE_JSON
        values += rng.choices(values, k=count // 4)
        positions = rng.sample(
            [
                (partition, offset)
                for partition in range(3)
                for offset in range(len(values) * 2 // 5)
            ],
            len(values),
        )
        messages += [
            (topic, *position, rng.choice(arrival_times), None, value)
            for position, value in zip(positions, values)
        ]
    return messages


def _generate_quake_tables(rng: random.Random) -> dict[str, list[tuple]]:
    places = [
        "9 km N of Town, Nordia",
        "a, b, c",
        "Open Sea",
        " open sea ",
        "Deep Trough",
        "Lost Bank",
        "Cape, ",
        ", Nordia",
    ]
    places += [
        "x, Velmorath Earthquake",
        "x, velmorath earthquake",
        "x,Velmorath",
        "ÉTÉ Ridge",
        "",
        " ",
        None,
    ]
    cluster_centers = [
        (179.95, 10.0),
        (-179.95, 10.0),
        (0.0, 89.9),
        (170.0, 89.9),
        (20.0, 0.0),
    ]

    def make_feature() -> dict | None:
        longitude, latitude = rng.choice(cluster_centers)
        point = [longitude + rng.uniform(-0.3, 0.3), latitude - rng.uniform(0, 0.4), 5]
        properties = _generate_partial_object(
            rng,
            time=[
                AUGUST_MS + day * 24 * HOUR_MS + delta_ms
                for day in range(-3, 4)
                for delta_ms in (0, 1)
            ]
            + [None],
            updated=[1, 2, None],
            place=places,
            mag=[2, 4.9, 5, 5.0, 5.1, 6.5, 7, None],
            felt=[0, 12, None],
            tsunami=[0, 1, None],
            url=["https://quakes.example/event"],
        )
        geometries = [{"coordinates": point}] * 8 + [
            {"coordinates": point[:2]},
            {"coordinates": []},
            None,
        ]
        ids = [f"q{number}" for number in range(200)] + ["😀", "ｚ", "", None] * 3
        return (
            _generate_partial_object(
                rng, id=ids, properties=[properties], geometry=geometries
            )
            if rng.random() > 0.02
            else None
        )

    responses = []
    for fetch_id in rng.sample(range(1000), 70):
        day = date(2024, 7, 29) + timedelta(days=rng.choice([0, 1, 2, 3, 5]))
        payload = json.dumps(
            {"features": [make_feature() for _ in range(rng.randrange(20))]},
            indent=rng.choice([None, 1]),
        )
        body = rng.choice(
            [payload] * 8
            + [payload[:-1], rng.choice(MALFORMED_JSON), rng.choice(EDGE_CASE_JSON)]
        )
        network = rng.choice(["aa", "AA", "a/b=c", '"quoted}', ""])
        responses.append(
            (
                fetch_id,
                network,
                day,
                datetime(2024, 8, 9, 0, 0, 0, fetch_id),
                rng.choice([200] * 6 + [503, None]),
                body,
            )
        )

    def make_lookup_row(pattern: str, region: str | None) -> tuple:
        return (
            pattern,
            region,
            hashlib.md5(pattern.strip().lower().encode()).hexdigest(),
        )

    lookup_rows = [
        make_lookup_row("Open Sea", "West"),
        make_lookup_row("OPEN SEA", "East"),
        make_lookup_row("Lost Bank", None),
        make_lookup_row("été ridge", ""),
    ]
    return {
        "quake_feed": responses,
        "place_regions": [
            *lookup_rows,
            make_lookup_row("a, b, c", "Listed"),
            ("Deep Trough", "South", None),
        ],
    }


def _generate_card_tables(rng: random.Random) -> dict[str, list[tuple]]:
    card_numbers = [f"{number:016}" for number in range(5)] + ["1234", "", None]
    hashes = ["h0", "h1", "h2", "h3", "", None]
    dates = ["2024-07-30", "2024-07-31", "2024-08-09"]
    load_dates = dates * 4 + ["2024-02-30", "2024-8-1", "", None]
    timestamps = [
        f"2024-07-31 {time}"
        for time in (
            "09:59:59",
            "10:00:00",
            "10:00:00",
            "10:29:59",
            "10:30:00",
            "10:30:01",
        )
    ]
    timestamps += [
        "2024-07-31T09:00:00",
        "2024-07-31 25:00:00",
        "not recorded",
        "",
        None,
    ]
    amounts = [
        "95.0",
        "300",
        "300.00",
        "300.001",
        "410.55",
        "-58.697",
        "-0.001",
        "0999",
        "9999999999.999",
        "12345678901",
    ]
    amounts += ["412,50", "1e3", ".5", "400.", " 400", "n/a", "", None]
    urls = [
        "https://cards.example/a",
        "https://cards.example/a?x=1;y=2",
        "https://cards.example/b",
        "?q",
        "",
        None,
    ]
    statuses = ["выдана"] * 4 + ["не выдана", "Выдана", "выдана ", "", None]

    def make_filenames(prefix: str, file_dates: list[str]) -> list[str]:
        return [f"{prefix}{day}.csv" for day in file_dates * 5 + ["2024-13-01"]] + [
            "notes.txt"
        ]

    return {
        "card_orders": _generate_rows(
            rng,
            70,
            hashes,
            timestamps,
            urls,
            TEXTS,
            load_dates,
            make_filenames("cards_", dates),
        ),
        "card_statuses": _generate_rows(
            rng,
            110,
            statuses,
            timestamps,
            card_numbers,
            hashes,
            load_dates,
            make_filenames("cards_status_", dates),
        ),
        "card_transactions": _generate_rows(
            rng,
            220,
            card_numbers,
            amounts,
            timestamps,
            load_dates,
            make_filenames("transactions_", dates[1:]),
        )
        + [("17", "1.5", timestamps[0], dates[0], "transactions_2024-08-11.csv")],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    props = [
        '{"a": 1, "b": 2.5}',
        '{"a": null}',
        '{"a": -1e2, "b": null}',
        '{"a": "1"}',
        '{"a": "NaN"}',
        '{"a": true}',
    ]
    props += [
        '{"a": 1, "b": [2]}',
        '{"a": {"b": 1}}',
        '{"a": ""}',
        *MALFORMED_JSON,
        *EDGE_CASE_JSON,
    ]
    return {
        **_generate_sales_tables(rng),
        **_generate_quake_tables(rng),
        **_generate_card_tables(rng),
        "app_installs": _generate_installs(rng),
        "topic_messages": _generate_messages(rng),
        "events": [(index // 2, text) for index, text in enumerate(props)],
    }
