"""Test that incremental load cost scales with batch size rather than history, and that file counts stay bounded."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, to_sorted_rows
from tests.metrics import bytes_moved
from tests.tables import add_rows, write_tables
from weirhouse.cards.feed import ISSUED_STATUS, CardFeed, DropFolder
from weirhouse.cards.mart import CardMart
from weirhouse.extracts.payloads import PayloadStore
from weirhouse.jobs import JOBS
from weirhouse.listening.recommendations import track_recommendations
from weirhouse.operators.mutations import find_changed_rows
from weirhouse.plans.explain import PlanSummary
from weirhouse.quakes.feed import RESPONSE_SCHEMA
from weirhouse.quakes.landing import LandingZone
from weirhouse.quakes.loads import RegionalQuakes
from weirhouse.sales.segments import client_segments
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.compacting import CompactingTable
from weirhouse.storage.lake import LakeTable

NOW = datetime(2024, 8, 1)


def list_part_files(directory: Path, pattern: str = "**") -> set[Path]:
    return set(directory.glob(f"{pattern}/part-*"))


def make_api_response(fetch_id: int, network: str = "us", day: int = 1) -> tuple:
    feature = {
        "id": f"quake{fetch_id}",
        "properties": {"mag": 6, "time": fetch_id * 86_400_000},
    }
    return (
        fetch_id,
        network,
        date(2024, 8, day),
        NOW,
        200,
        json.dumps({"features": [feature]}),
    )


def make_stream_rows(row_id: int) -> dict[str, tuple]:
    """Return one synthetic row for each streaming source table."""
    return {
        "raw_order_items": (row_id, "x", 1, row_id, 1, 1, 0, NOW),
        "quake_feed": make_api_response(row_id),
        "card_statuses": (
            ISSUED_STATUS,
            "2024-08-01 10:00:00",
            str(row_id),
            None,
            None,
            "f",
        ),
        "card_transactions": (str(row_id), "1", "2024-08-01 10:01:00", None, "f"),
    }


@pytest.mark.parametrize(
    "job", ["product_sales_stream", "quake_alert_stream", "card_activation_stream"]
)
def test_small_batch_does_not_shuffle_or_rewrite_history(
    spark, settings, tmp_path, job
):
    settings(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    history = [make_stream_rows(row_id) for row_id in range(30_000)]
    tables = {table: [rows[table] for rows in history] for table in history[0]}
    products = [
        (product_id, str(product_id), None, None, None, NOW)
        for product_id in range(30_001)
    ]
    data_dir = write_tables(tmp_path / "data", tables | {"raw_products": products})
    JOBS[job](spark, data_dir, target=str(target := tmp_path / "target"))
    files_before = list_part_files(target)

    for table, row in make_stream_rows(30_000).items():
        add_rows(data_dir, table, [row])
    with bytes_moved(spark) as metrics:
        result_df = JOBS[job](spark, data_dir, target=str(target))
    assert 0 < metrics["shuffled"] < 10_000
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_part_files(target) - files_before
        )
        <= 3
    )
    assert result_df.count() == 30_001


@pytest.mark.parametrize("keys_first", [False, True])
def test_change_detection_is_independent_of_keys_first(spark, keys_first):
    schema = "content string, sk long, version long"
    staged_df = create_literal_df(
        spark, [("a", 1, 1), ("a", 2, 0), ("b", 2, 1), ("z", 3, 1), ("a", 4, 2)], schema
    )
    incoming = [
        ("a", 1, 2),
        ("a", 2, 2),
        ("y", 3, 2),
        ("z", 3, 2),
        ("b", 4, 2),
        ("a", 5, 2),
        ("b", 5, 2),
    ]
    changed_df = find_changed_rows(
        create_literal_df(spark, incoming, schema),
        staged_df,
        "sk",
        "version",
        "content",
        keys_first,
    )
    assert_rows(changed_df, [("a", 2, 2), ("b", 5, 2)])


def test_card_reader_splits_large_files_and_fails_on_malformed_records(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    header = "card_num;amount;transaction_datetime;load_date\r\n"
    (tmp_path / "transactions_2024-08-01.csv").write_text(
        header + '1;"2;5";x;2024-08-01\r\n' * 30_000
    )
    (tmp_path / "transactions_2024-08-02.csv").write_text(
        header + '1;"2\n5";x;2024-08-02\r\n'
    )
    valid_df, malformed_df = (
        DropFolder(spark, str(tmp_path)).read([date(2024, 8, day)]).transactions
        for day in (1, 2)
    )
    assert valid_df.rdd.getNumPartitions() > 8
    assert_rows(valid_df.groupBy("amount").count(), [("2;5", 30_000)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        malformed_df.select("card_num").collect()


def test_backfill_reads_and_overwrites_only_its_date_range(
    spark, tmp_path, monkeypatch
):
    def make_feed(name: str, days: list[int]) -> CardFeed:
        dates = [f"2024-08-0{day}" for day in days]
        tables = {
            "card_orders": [("m", "t", "u", name, day, "f") for day in dates],
            "card_statuses": [
                (ISSUED_STATUS, "t", "1", "m", day, "f") for day in dates
            ],
            "card_transactions": [
                ("1", "5", f"{day} 10:00:00", day, "f") for day in dates
            ],
        }
        return CardFeed.read(spark, write_tables(tmp_path / name, tables))

    def replace_partitions_spy(table: LakeTable, df, partition_values) -> None:
        pushed_filters.append(PlanSummary.of(df).scan_detail("PushedFilters"))
        original_replace(table, df, partition_values)

    mart = CardMart(spark, str(tmp_path / "mart"))
    pushed_filters = []
    original_replace = LakeTable.replace_partitions
    mart.backfill(make_feed("old", [1, 2, 3]), date.min, date.max)
    out_of_range_files = list_part_files(tmp_path, "mart/*=2024-08-01")
    monkeypatch.setattr(LakeTable, "replace_partitions", replace_partitions_spy)
    mart.backfill(make_feed("new", [1, 2]), date(2024, 8, 2), date(2024, 8, 3))
    assert pushed_filters[0].count("GreaterThanOrEqual(load_date,2024-08-02)") == 3
    assert list_part_files(tmp_path, "mart/*=2024-08-01") == out_of_range_files
    assert_rows(
        mart.table.read().select("load_date", "cookie"),
        [("2024-08-01", "old"), ("2024-08-02", "new")],
    )


def test_enrichment_reads_only_days_landed_since_last_run(spark, tmp_path):
    def land_responses(*responses: tuple) -> None:
        zone.land(
            create_literal_df(spark, responses, RESPONSE_SCHEMA), date.min, date.max
        )

    zone = LandingZone(spark, str(tmp_path / "zone"))
    quakes = RegionalQuakes(spark, str(tmp_path / "quakes"))
    lookup_dir = write_tables(tmp_path / "data", {})
    land_responses(make_api_response(1, day=1), make_api_response(2, day=2))
    assert quakes.load(zone, lookup_dir) == [date(2024, 8, 1), date(2024, 8, 2)]
    assert quakes.load(zone, lookup_dir) == []
    land_responses(make_api_response(3, day=1))
    assert quakes.load(zone, lookup_dir) == [date(2024, 8, 1)]
    assert_rows(quakes.read().select("id"), [("quake1",), ("quake2",), ("quake3",)])


def test_refetching_one_network_rewrites_one_shard(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    zone.land(
        create_literal_df(
            spark, [make_api_response(n, f"net{n}") for n in range(60)], RESPONSE_SCHEMA
        ),
        date.min,
        date.max,
    )
    files_before = list_part_files(tmp_path)
    zone.land(
        create_literal_df(spark, [make_api_response(60, "net0")], RESPONSE_SCHEMA),
        date.min,
        date.max,
    )
    assert (len(files_before), len(files_before - list_part_files(tmp_path))) == (
        zone.shards,
        1,
    )
    assert_rows(
        zone.features(zone.days(), []).select("id"),
        [(f"quake{n}",) for n in range(1, 61)],
    )


def test_compaction_writes_one_sorted_file_per_date_despite_interruption_and_replay(
    spark, tmp_path
):
    def append_batch(batch_id: int) -> None:
        day = date(2024, 8, 1 + batch_id // 25)
        table.append(
            create_literal_df(
                spark, [(-batch_id, day), (batch_id + 1, day)], "value int, day date"
            ),
            batch_id,
        )

    table = CompactingTable(
        spark, str(tmp_path), "value int, day date", "day", ["value"], compact_every=10
    )
    for batch_id in range(50):
        append_batch(batch_id)
    expected = [(value,) for value in range(-49, 51)]
    (tmp_path / "kind=compacted/number=49/_SUCCESS").unlink()
    assert_rows(table.read().select("value"), expected)
    append_batch(49)
    append_batch(49)
    assert_rows(table.read().select("value"), expected)

    files = sorted(
        Path(file.removeprefix("file:")) for file in table.read().inputFiles()
    )
    assert [file.parts[-3:-1] for file in files] == [
        ("number=29", "day=2024-08-01"),
        ("number=49", "day=2024-08-02"),
    ]
    for file in files:
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)
    assert len(table.superseded()) == 40 + 3


def test_reingesting_payload_overwrites_only_its_landing_key(spark, tmp_path):
    def land_responses(*responses: tuple) -> None:
        rows = [
            (fetch_id, network, None, NOW, status, body)
            for fetch_id, network, status, body in responses
        ]
        store.land(create_literal_df(spark, rows, RESPONSE_SCHEMA))

    store = PayloadStore(spark, str(tmp_path), prefix="raw")
    land_responses((5, "a", 200, "[1]"), (6, "b", 304, ' "text" '))
    land_responses(
        (1, "a", 200, "null"),
        (7, "b", 200, "{"),
        (8, "b", 500, "{}"),
        (9, "b", None, None),
    )
    expected_payloads = [
        ("raw/a/events_2024-08-01_00:00:00.json", "null"),
        ("raw/b/events_2024-08-01_00:00:00.json", ' "text" '),
    ]
    assert_rows(store.read().select("landing_key", "body"), expected_payloads)
    expected_failures = [(7, "invalid_json"), (8, "error_status"), (9, "no_answer")]
    assert_rows(store.failures.read().select("fetch_id", "reason"), expected_failures)


@pytest.mark.parametrize("job", [track_recommendations, client_segments])
def test_clustering_is_independent_of_partition_count(
    spark, settings, many_partitions, data_dirs, job
):
    results = []
    for num_partitions in (4, 8):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        results.append(to_sorted_rows(job(spark, data_dirs["medium"])))
    assert results[0] == results[1]
