"""Test sales loads across multiple runs, interruptions and reruns. All clients and tax IDs are synthetic."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward import UUIDS
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.tables import write_tables
from weirhouse.plans.explain import PlanSummary
from weirhouse.run_times import utc_now
from weirhouse.sales import layers, sql
from weirhouse.sales.clients import ClientTable, client_csv_export
from weirhouse.sales.inferred import load_with_inferred_schema
from weirhouse.sales.maintenance import (
    ItemIntake,
    orders_clustered_write,
    product_service_time_retype,
)
from weirhouse.sales.staging import StagingLoad
from weirhouse.sales.tables import (
    CATEGORIES,
    CLIENTS,
    ORDER_ITEMS,
    ORDERS,
    SALES_TABLES,
    SnapshotFiles,
)
from weirhouse.sales.totals import (
    ITEM_VERSIONS_SCHEMA,
    NetChanges,
    RunningTotals,
    StagedTotals,
)
from weirhouse.sales.validated import ValidatedTables, sales_upsert_violations
from weirhouse.sources.delimited import CsvFormat
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.catalog import Layer
from weirhouse.storage.state import StateTable

VALID_ROWS = {
    "categories": [(1, "tools", None, None)],
    "clients": [
        (1, "firm", "000000000042", None, None, None, None),
        (2, "other", None, None, None, None, None),
    ],
    "products": [(1, "saw", 1, None, "7 years")],
    "orders": [(1, UUIDS[5], 1, "2024-04-01T01:12:46.7+03:00", None)],
    "order_items": [(1, UUIDS[0], 1, 1, 2, "10.00", "0.15")],
}


def day(day_number: int) -> datetime:
    return datetime(2024, 8, day_number)


@pytest.fixture
def snapshot(tmp_path):
    """Return a factory that writes a valid snapshot with optional per-table row overrides."""

    def write_snapshot(day_number: int, **overrides: list[tuple]) -> SnapshotFiles:
        (snapshot_dir := tmp_path / f"snapshot{day_number}").mkdir(exist_ok=True)
        for spec in SALES_TABLES:
            with open(snapshot_dir / f"{spec.name}.csv", "w", newline="") as file:
                csv.writer(file).writerows(
                    [spec.columns, *(VALID_ROWS | overrides)[spec.name]]
                )
        return SnapshotFiles(str(snapshot_dir), day(day_number))

    return write_snapshot


@pytest.fixture
def staging(spark, tmp_path):
    return StagingLoad(
        Layer.private(spark, "raw"),
        Layer.private(spark, "stg"),
        str(tmp_path / "quarantine"),
    )


def inject_failure(
    monkeypatch, target_class: type, method_name: str, should_fail
) -> None:
    """Patch a method to raise InterruptedError on calls matching `should_fail`, simulating a killed job."""
    original = getattr(target_class, method_name)

    def wrapper(self, *args):
        if should_fail(self, *args):
            raise InterruptedError
        return original(self, *args)

    monkeypatch.setattr(target_class, method_name, wrapper)


def test_staging_records_each_change_once(staging, snapshot):
    snapshots = [
        snapshot(day_number, categories=[(1, name, None, None)])
        for day_number, name in enumerate("AABBA", start=1)
    ]
    for files in [*snapshots, snapshots[-1], snapshots[2]]:
        staging.load(files, [CATEGORIES])
    assert_rows(
        staging.staging.read("categories").select("bk", "uploaded_at"),
        [("A", day(1)), ("B", day(3)), ("A", day(5))],
    )
    assert_rows(staging.versions().select("version"), [(1,), (2,), (3,)])


def test_staging_backlog_loads_oldest_first_with_per_snapshot_tables(staging, snapshot):
    first, second, third = (
        snapshot(n, categories=[(1, name, None, None)])
        for n, name in enumerate("ABB", start=1)
    )
    staging.load_backlog(
        [(third, [CATEGORIES, ORDERS]), (first, [CATEGORIES]), (second, [CATEGORIES])]
    )
    expected = [
        ("categories", 1, day(1), 1),
        ("categories", 1, day(2), 2),
        ("orders", 1, day(3), 1),
    ]
    assert_rows(staging.versions(), expected)


def test_staging_compares_typed_values(staging, snapshot):
    equivalent_orders = [(1, UUIDS[5], 1, "2024-03-31 22:12:46Z", "")]
    staging.load(
        snapshot(1, order_items=[(1, "x", 1, 1, 2, "10", None)]), [ORDERS, ORDER_ITEMS]
    )
    staging.load(
        snapshot(
            2, orders=equivalent_orders, order_items=[(1, "x", 1, 1, 2, "10.00", "0")]
        ),
        [ORDERS, ORDER_ITEMS],
    )
    assert_rows(
        staging.versions(), [("orders", 1, day(1), 1), ("order_items", 1, day(1), 1)]
    )
    assert_rows(
        staging.raw.read("orders").select("created_at", "uploaded_at"),
        [("2024-03-31 22:12:46Z", day(2))],
    )


def test_rejected_rows_are_quarantined_until_file_is_corrected(staging, snapshot):
    invalid_rows = [
        (None, "x", 1, 1, 1, "1", "0"),
        (2, "x", 1, 1, 0, "1", "0"),
        (3, "x", 1, 1, 1, None, "0"),
    ]
    for _ in range(2):
        staging.load(snapshot(1, order_items=invalid_rows), [ORDER_ITEMS])
    expected_reasons = [
        (None, "sk_missing"),
        (2, "breaks_amount_positive"),
        (3, "price_missing"),
    ]
    assert_rows(
        staging.quarantine(ORDER_ITEMS).read().select("sk", "reason"), expected_reasons
    )
    staging.load(snapshot(1), [ORDER_ITEMS])
    assert_rows(staging.quarantine(ORDER_ITEMS).read(), [])


def test_staging_load_resumes_after_interruption_between_tables(
    staging, snapshot, monkeypatch
):
    inject_failure(
        monkeypatch, Layer, "insert", lambda layer, table, df: table == "orders"
    )
    with pytest.raises(InterruptedError):
        staging.load(snapshot(1))
    monkeypatch.undo()
    staging.load(snapshot(1))
    assert_rows(
        staging.versions(),
        [
            (table, row[0], day(1), 1)
            for table, rows in VALID_ROWS.items()
            for row in rows
        ],
    )


def test_dropped_layer_is_empty_when_recreated(staging, snapshot):
    staging.load(snapshot(1), [CATEGORIES])
    for _ in range(2):
        layers.drop_tables(staging.staging)
    layers.create_staging_tables(staging.staging)
    assert_rows(staging.versions(), [])


def test_upsert_inserts_updates_and_retains_rows(spark, snapshot, tmp_path):
    tables = ValidatedTables(spark, str(tmp_path / "tables"))
    tables.load(snapshot(1))
    clients = [
        (1, "renamed", None, None, None, None, None),
        (3, "new", None, None, None, None, None),
    ]
    second_snapshot = snapshot(
        3,
        clients=clients,
        orders=[(1, UUIDS[5].upper(), 1, "2024-03-31 22:12:46Z", "")],
    )
    for _ in range(2):
        changes_df = (
            tables.load(second_snapshot)
            .where("inserted + updated > 0")
            .select("table_name", "inserted", "updated", "target_rows")
        )
        assert_rows(changes_df, [("clients", 1, 1, 3)])
    assert_rows(
        tables.read(CLIENTS).select("bk", "inn"),
        [("renamed", None), ("other", None), ("new", None)],
    )
    with pytest.raises(ValueError, match="older"):
        tables.load(snapshot(2))
    assert tables.superseded() == []
    tables.load(snapshot(4))
    assert tables.superseded() == [f"{tmp_path}/tables/clients/v{snapshot(1).load_id}"]
    version_counts = {
        name: len(list((tmp_path / "tables" / name).iterdir())) for name in VALID_ROWS
    }
    assert version_counts == dict.fromkeys(VALID_ROWS, 1) | {"clients": 3}
    assert_rows(tables.read(CATEGORIES), VALID_ROWS["categories"])


def test_rejected_snapshot_reports_all_violations_and_leaves_tables_unchanged(
    spark, snapshot, tmp_path
):
    tables = ValidatedTables(spark, str(tmp_path / "tables"))
    invalid_snapshot = snapshot(
        1,
        clients=[
            (1, "a", "7", None, None, None, None),
            (2, None, "7", None, None, None, None),
        ],
        products=[(1, "saw", 9, None, "forever")],
        order_items=[
            (1, UUIDS[0], 1, 1, -2, "10.00", "0"),
            (2, UUIDS[0], 1, 1, 2, "10.00", "0", "surplus"),
        ],
    )
    assert_rows(
        tables.load(invalid_snapshot).selectExpr("table_name", "inline(violations)"),
        [
            *[("clients", "not_null bk", 1), ("clients", "unique inn", 2)],
            *[
                ("products", "domain service_time", 1),
                ("products", "foreign_key category", 1),
            ],
            *[
                ("order_items", "check amount", 1),
                ("order_items", "readable", 1),
                ("order_items", "row count", 1),
            ],
        ],
    )
    assert_rows(tables.read(CATEGORIES), [])
    tables.load(snapshot(1))
    assert_rows(tables.history().select("accepted"), [(True,)] * 5)


def test_interrupted_upsert_is_atomic_and_retryable(
    spark, snapshot, tmp_path, monkeypatch
):
    tables = ValidatedTables(spark, str(tmp_path / "tables"))
    inject_failure(
        monkeypatch,
        StateTable,
        "store",
        lambda table, *_: table.path.endswith("order_items"),
    )
    with pytest.raises(InterruptedError):
        tables.load(snapshot(1))
    monkeypatch.undo()
    assert_rows(tables.read(CLIENTS), [])
    assert_rows(
        tables.load(snapshot(1)).select("table_name", "inserted"),
        [(name, len(rows)) for name, rows in VALID_ROWS.items()],
    )


def test_uncommitted_versions_from_interrupted_backlog_are_never_read(
    spark, snapshot, tmp_path, monkeypatch
):
    tables = ValidatedTables(spark, str(tmp_path / "tables"))
    renamed_categories = [(1, "renamed", None, None)]
    updated_items = [(1, UUIDS[0], 1, 1, 3, "10.00", "0.15")]
    backlog = [
        snapshot(1),
        snapshot(2, categories=renamed_categories, order_items=updated_items),
        snapshot(3, categories=renamed_categories),
    ]
    failing_path = f"order_items/v{backlog[1].load_id}"
    inject_failure(
        monkeypatch,
        StateTable,
        "store",
        lambda table, df, version: table.folder(version).endswith(failing_path),
    )
    with pytest.raises(InterruptedError):
        tables.load(*backlog)
    monkeypatch.undo()
    assert_rows(tables.history().select("uploaded_at").distinct(), [(day(1),)])
    assert_rows(tables.load(snapshot(2)).where("inserted + updated > 0"), [])
    assert_rows(tables.read(CATEGORIES), VALID_ROWS["categories"])


def make_item(
    sk: int, product: int, amount: int, price: str, discount: str, day_number: int
) -> tuple:
    return (
        sk,
        "x",
        1,
        product,
        amount,
        Decimal(price),
        Decimal(discount),
        day(day_number),
    )


def test_running_totals_retract_superseded_values_and_resume_after_interruption(
    spark, tmp_path, monkeypatch
):
    totals = RunningTotals(spark, str(tmp_path))
    products_df = create_literal_df(
        spark, [(1, "saw"), (2, "nail")], "sk bigint, bk string"
    )
    first_df = create_literal_df(
        spark,
        [make_item(1, 1, 2, "10", "0", 1), make_item(2, 2, 1, "0.99", "0.15", 1)],
        ITEM_VERSIONS_SCHEMA,
    )
    second_df = create_literal_df(
        spark,
        [make_item(1, 7, 3, "10", "0", 2), make_item(3, 2, 1, "0.99", "0.15", 2)],
        ITEM_VERSIONS_SCHEMA,
    )
    totals.load(first_df, day(1))
    inject_failure(
        monkeypatch, StateTable, "store", lambda table, *_: "/sums/" in table.path
    )
    with pytest.raises(InterruptedError):
        totals.load(second_df, day(2))
    monkeypatch.undo()
    for batch_df, day_number in ((first_df, 1), (second_df, 2), (second_df, 2)):
        totals.load(batch_df, day(day_number))
    assert_rows(
        totals.read(products_df),
        [
            ("", 3, Decimal(30), Decimal(0)),
            ("nail", 2, Decimal("1.98"), Decimal("0.29")),
        ],
    )


def test_late_arriving_version_does_not_override_newer_unchanged_version(
    spark, tmp_path
):
    totals = RunningTotals(spark, str(tmp_path))
    for batch_id, (amount, day_number) in enumerate([(5, 1), (5, 3), (9, 2)]):
        totals.absorb(
            create_literal_df(
                spark,
                [make_item(1, 1, amount, "1", "0", day_number)],
                ITEM_VERSIONS_SCHEMA,
            ),
            batch_id,
        )
    assert_rows(
        totals.read(create_literal_df(spark, [], "sk bigint, bk string")).select(
            "ordered_amount"
        ),
        [(5,)],
    )


def test_client_merge_is_idempotent(spark, tmp_path):
    rows = [
        (sk, name, *[None] * 5)
        for sk, name in [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    ]
    table = ClientTable(spark, str(tmp_path))
    source_df = create_literal_df(spark, rows, CLIENTS.schema)
    assert_rows(table.merge(source_df), [(*rows[0], "inserted", "")])
    assert_rows(table.merge(source_df), [(*rows[0], "unchanged", "")])
    assert_rows(
        table.rejected.read().select("bk", "reason"),
        [("b", "sk_repeated"), ("c", "sk_repeated"), ("d", "sk_missing")],
    )


def test_both_client_exports_match_after_rerun(spark, data_dirs, tmp_path):
    for _ in range(2):
        exported_df = client_csv_export(
            spark, data_dirs["awkward"], target=str(tmp_path)
        )
    assert_rows(
        CsvFormat(header=False).read(
            spark, str(tmp_path / "appended"), exported_df.schema
        ),
        to_sorted_rows(exported_df),
    )


def test_service_time_type_migration_is_idempotent(spark, data_dirs, tmp_path):
    for _ in range(2):
        product_service_time_retype(spark, data_dirs["awkward"], target=str(tmp_path))
    assert_matches_sql(
        StateTable(spark, str(tmp_path)).read(),
        sql.PRODUCT_SERVICE_TIME_RETYPE,
        data_dirs["awkward"],
    )


def test_clustered_orders_are_partition_pruned_by_month_and_sorted(
    spark, data_dirs, tmp_path
):
    march_df = orders_clustered_write(
        spark, data_dirs["small"], target=str(tmp_path)
    ).where("month_key = 202403")
    assert "202403" in PlanSummary.of(march_df).scan_detail("PartitionFilters")
    for file in Path(tmp_path).glob("month_key=202403/part-*"):
        timestamps = [
            order.created_at for order in spark.read.parquet(str(file)).collect()
        ]
        assert len(timestamps) > 1 and timestamps == sorted(timestamps)


@pytest.mark.parametrize("compact_each_time", [False, True])
def test_net_changes_are_independent_of_compaction_timing(
    spark, tmp_path, compact_each_time
):
    versions = [
        make_item(1, 1, amount, "1", "0", day_number)
        for day_number, amount in enumerate([1, 6, 1, 1, 8], 1)
    ]
    snapshots_df = create_literal_df(spark, versions, ITEM_VERSIONS_SCHEMA)
    changes = NetChanges(spark, str(tmp_path))
    for day_number in range(1, 5):
        changes.append(snapshots_df, day(day_number), day(day_number + 1))
        if compact_each_time:
            changes.table.compact()
    assert_rows(changes.read(), [(1, 7, Decimal(7), 3)])


def test_staged_totals_count_each_load_once_after_interruptions_and_reruns(
    staging, snapshot, tmp_path
):
    def make_sales_snapshot(day_number: int, amount: int) -> SnapshotFiles:
        return snapshot(
            day_number, order_items=[(1, UUIDS[0], 1, 1, amount, "10.00", "0.15")]
        )

    totals = StagedTotals(staging, str(tmp_path / "totals"))
    totals.load(make_sales_snapshot(1, 2))
    staging.load(make_sales_snapshot(2, 5), [ORDER_ITEMS])
    totals.load(make_sales_snapshot(3, 4))
    totals.load(make_sales_snapshot(3, 4))
    assert_rows(
        totals.changes(),
        [
            (day(1), "saw", 1, 0, 2, Decimal(20), Decimal(3)),
            (day(2), "saw", 1, 1, 3, Decimal(30), Decimal("4.5")),
            (day(3), "saw", 1, 1, -1, Decimal(-10), Decimal("-1.5")),
        ],
    )
    assert_rows(totals.read(), [("saw", 4, Decimal(40), Decimal(6))])


def test_inferred_schema_load_maps_columns_by_header_and_records_current_time(
    spark, tmp_path
):
    (tmp_path / "categories.csv").write_text(
        'bk,sk,description,category\n" a ""b""\nc",1,,\nd,2,,1.0\n'
    )
    raw = Layer.private(spark, "raw")
    started_at = utc_now()
    report_df = load_with_inferred_schema(str(tmp_path), raw, tables=[CATEGORIES])
    expected_profile = [("sk", "integer", 2, 3), ("category", "fractional", 1, 1)]
    expected_profile += [("bk", "text", 2, 9), ("description", "text", 0, 0)]
    assert_rows(
        report_df.select("column_name", "inferred_kind", "filled", "total"),
        expected_profile,
    )
    assert_rows(
        raw.read("categories").drop("uploaded_at"),
        [(1, ' a "b"\nc', None, None), (2, "d", 1, None)],
    )
    assert started_at <= raw.read("categories").first().uploaded_at <= utc_now()


def test_corrected_run_clears_only_its_own_violations(spark, tmp_path):
    invalid_rows = [
        (1, "a", None, None, day(1)),
        (1, "", 9, None, day(1)),
        (None, "b", None, None, day(2)),
    ]
    target = str(tmp_path / "report")
    day2_violation = (day(2), "categories", "sk", "not_null", 1)
    report_df = sales_upsert_violations(
        spark,
        write_tables(tmp_path / "broken", {"raw_categories": invalid_rows}),
        target,
    )
    day1_violations = [
        ("sk", "unique", 2),
        ("bk", "not_null", 1),
        ("category", "foreign_key", 1),
    ]
    assert_rows(
        report_df,
        [
            day2_violation,
            *[(day(1), "categories", *violation) for violation in day1_violations],
        ],
    )
    corrected_dir = write_tables(
        tmp_path / "mended", {"raw_categories": invalid_rows[:1]}
    )
    assert_rows(sales_upsert_violations(spark, corrected_dir, target), [day2_violation])


def test_item_intake_widens_types_and_fills_in_defaults(spark):
    intake = ItemIntake(Layer.private(spark, "intake"), day(9))
    input_schema = "a int, b string, c int, d int, e int, f int"
    intake.insert(create_literal_df(spark, [(1, "x", 2, 3, 4, 5)], input_schema))
    rows_with_discount = [(2, "y", 2, 3, None, 5, None), (3, "z", 2, 3, 4, 5, 1)]
    intake.insert(
        create_literal_df(spark, rows_with_discount, f"{input_schema}, g int")
    )
    expected_items = [
        (1, "x", 2, 3, 4, 5, 0),
        (2, "y", 2, 3, None, 5, 0),
        (3, "z", 2, 3, 4, 5, 1),
    ]
    assert_rows(intake.read(), [(*values, day(9), "") for values in expected_items])
    assert (
        dict(intake.read().dtypes).items()
        >= {"amount": "bigint", "price": "decimal(18,2)"}.items()
    )
