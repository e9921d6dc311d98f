import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.test_card_mart import FIRST, write_daily_files
from tests.test_quake_loads import make_geojson
from weirhouse.cli import main
from weirhouse.extracts.sql import TABLE_FULL_REFRESH
from weirhouse.order_events.sql import ORDER_CDC_TO_LAKE
from weirhouse.sales.sql import PRODUCT_SALES_TOTALS
from weirhouse.sales.tables import SALES_TABLES


@pytest.fixture
def command(spark):
    return lambda line: main(line.split(), spark)


def test_run_command(spark, command, data_dirs, tmp_path, capsys):
    data_dir = data_dirs["small"]
    assert (
        command(
            f"run product_sales_totals --data-dir {data_dir} --output {tmp_path}/out"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), PRODUCT_SALES_TOTALS, data_dir
    )
    command(
        f"run recent_message_failures --data-dir {data_dir} --now 2024-08-02T03:30+03:00 --explain"
    )
    assert "GreaterThanOrEqual(kafka_ts,2024-08-01T23:30)" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --target"):
        command(f"run check_item_rules --data-dir {data_dir} --target {tmp_path}")


def test_report_defaults_to_current_time(spark, command, data_dirs, tmp_path):
    command(
        f"run table_freshness --data-dir {data_dirs['small']} --output {tmp_path}/out"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("recent_rows").distinct(), [(0,)]
    )


def test_ad_hoc_sql(spark, data_dirs, capsys):
    main(
        [
            "sql",
            "SELECT count(*) + 4711 FROM raw_orders",
            "--data-dir",
            data_dirs["empty"],
        ],
        spark,
    )
    assert "|4711 " in capsys.readouterr().out


def test_copy_table_command(spark, command, data_dirs, tmp_path):
    for name, options in (("whole", ""), ("dated", "--time-column ts --repair")):
        command(
            f"copy-table --data-dir {data_dirs['awkward']} --table app_installs --target {tmp_path}/{name} {options}"
        )
        copied_df = spark.read.parquet(f"{tmp_path}/{name}").drop("event_date")
        assert_matches_sql(copied_df, TABLE_FULL_REFRESH, data_dirs["awkward"])


def test_stream_command_drains_topic(spark, command, data_dirs, tmp_path):
    source = (
        f"--archive {data_dirs['awkward']}/topic_messages.parquet --topic order_events"
    )
    command(
        f"stream order-versions {source} --target {tmp_path}/lake --checkpoint {tmp_path}/progress --until-drained"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lake"), ORDER_CDC_TO_LAKE, data_dirs["awkward"]
    )


def test_sales_commands(spark, command, tmp_path):
    lines = {
        "categories": "1,orphan,99,",
        "products": "1,saw,1,,7 years",
        "order_items": "1,x,1,1,2,10.00,0.15",
    }
    for spec in SALES_TABLES:
        (tmp_path / f"{spec.name}.csv").write_text(
            f"{','.join(spec.columns)}\n{lines.get(spec.name, '')}"
        )
    assert command(f"upsert-sales --source {tmp_path} --target {tmp_path}/tables") == 1
    assert (
        command(
            f"stage-sales --source {tmp_path} --quarantine {tmp_path}/refused --totals {tmp_path}/totals"
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/totals/by_product"), [("saw", 2, 20, 3)]
    )
    assert_rows(spark.sql("SELECT bk FROM stg.categories"), [("orphan",)])
    command("reset-sales")
    assert_rows(spark.table("stg.categories"), [])


def test_card_command(spark, command, tmp_path):
    write_daily_files(tmp_path / "drop", FIRST, {"001": ["1"]})
    command(f"build-cards --source {tmp_path}/drop --target {tmp_path} --first {FIRST}")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/warehouse").select("card_num"), [("001",)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/monitoring").select("total_rows"), [(1,)]
    )


def test_quake_commands(spark, command, data_dirs, tmp_path):
    (tmp_path / "events_2024-08-01.json").write_text(make_geojson("a"))
    template = f"{tmp_path.as_uri()}/events_{{start}}.json"
    command(
        f"fetch-quakes --url-template {template} --networks all --first 2024-08-01 --target {tmp_path}/feed"
    )
    command(
        f"load-quakes --source {tmp_path}/feed --target {tmp_path} --first 2024-08-01 --lookup-dir {data_dirs['small']}"
    )
    for table in ("details", "regional"):
        assert_rows(spark.read.parquet(f"{tmp_path}/{table}").select("id"), [("a",)])
