import csv
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import assert_rows, to_sorted_rows
from weirhouse.operators.collapse import summed_rows
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage import folders
from weirhouse.storage.catalog import Layer
from weirhouse.storage.cursors import LoadWatermarkTable
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.load_log import LoadLog
from weirhouse.storage.state import MergeOnReadTable, StateTable

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def failing(rows):
    return rows.withColumn(
        "value",
        when(col("value") > 0, raise_error(lit("stopped"))).otherwise(col("value")),
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    with folders.scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(
            checkpoint_dir or spark.sparkContext.getCheckpointDir()
        )
        assert folders.exists(spark, scratch_dir)
    assert not folders.exists(spark, scratch_dir)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_checkpoint_path(cluster_session, "work")


def test_checkpointed_anti_join_is_unchanged_after_append(spark, pairs, tmp_path):
    table = LakeTable(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)))
    new_rows = checkpoint_to_parquet(
        pairs(("a", 1), ("b", 2)).join(table.read(), "key", "left_anti")
    )
    table.append(new_rows)
    assert_rows(new_rows, [("b", 2)])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, pairs, tmp_path
):
    table = LakeTable(
        spark,
        str(tmp_path / "t"),
        KEY_VALUE_SCHEMA,
        partition_by=["key"],
        sort_by=["value"],
    )
    assert_rows(table.read(), [])
    table.append(pairs(("kept", 1), ("a/b: c", 2), ("emptied", 3), (None, 4)))
    assert (
        table.replace_partitions(
            pairs(("a/b: c", 5), (None, 6)), ["a/b: c", "emptied", "absent", None]
        ).rows
        == 2
    )
    assert_rows(table.read(), [("kept", 1), ("a/b: c", 5), (None, 6)])
    assert_rows(
        table.read_partitions(["a/b: c", None, "absent"]), [("a/b: c", 5), (None, 6)]
    )
    assert table.replace_partitions(table.read().where("value > 99"), [None]) == (
        0,
        set(),
    )
    assert_rows(table.read(), [("kept", 1), ("a/b: c", 5)])


def test_replace_ignores_session_partition_overwrite_mode(
    spark, settings, pairs, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = LakeTable(
        spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, partition_by=["key"]
    )
    table.replace(pairs(("old", 1)))
    table.replace(pairs(("new", 2)))
    assert_rows(table.read(), [("new", 2)])


def test_replace_rejects_directory_with_unrelated_files(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        LakeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(pairs(("a", 1)))
    assert (tmp_path / "notes.txt").exists()


def test_disjoint_files_are_sorted_and_do_not_overlap(spark, many_partitions, tmp_path):
    df = spark.range(4000).selectExpr("string(id % 2) AS key", "xxhash64(id) AS value")
    LakeTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], ["value"], disjoint_files=True
    ).replace(df)
    values_per_file = sorted(
        pq.read_table(file, partitioning=None)["value"].to_pylist()
        for file in tmp_path.glob("key=1/part-*")
    )
    values = [value for file_values in values_per_file for value in file_values]
    assert len(values_per_file) > 2
    assert values == sorted(values)


def test_failed_rewrite_preserves_previous_state(spark, pairs, tmp_path):
    table = StateTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.store(pairs(("a", 0), ("b", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.rewrite(failing)
    assert_rows(table.read(), [("a", 0), ("b", 1)])
    assert_rows(table.rewrite(lambda rows: rows.where("value > 0")), [("b", 1)])
    assert_rows(table.read(before=1), [("a", 0), ("b", 1)])


def test_merge_on_read_table_is_consistent_across_replays_and_compactions(
    spark, pairs, tmp_path
):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        partial(summed_rows, keys=["key"]),
        fan_in=2,
    )
    table.compact()
    assert_rows(table.read(), [])
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6, 7, 7, 8):
        table.merge(pairs(("a", 1), ("a", 1), ("b", 10)), batch_id)
        assert_rows(
            table.read(), [("a", 2 * (batch_id + 1)), ("b", 10 * (batch_id + 1))]
        )
        assert (
            len({Path(file).parent for file in table.read_unmerged().inputFiles()})
            == (batch_id + 1).bit_count()
        )
    assert_rows(
        table.read_unmerged(before=7).where("key = 'b'"),
        [("b", 40), ("b", 20), ("b", 10)],
    )
    active_paths = set(map(str, tmp_path.glob("*/v*"))) - set(table.superseded())
    assert active_paths == {f"{tmp_path}/whole/v7", f"{tmp_path}/tier0/v8"}
    table.compact()
    assert_rows(table.read_unmerged(), [("a", 18), ("b", 90)])


def test_catalog_table_lifecycle(spark, tmp_path):
    layer = Layer(spark, "life_cycle", str(tmp_path / "it's here"))
    schemas = {
        "t": {
            "id": "bigint",
            "price": "decimal(18,2) DEFAULT 9",
            "note": "string",
            "topic": "string DEFAULT ''",
        }
    }
    layer.create(schemas)
    layer.insert(
        "t",
        create_literal_df(spark, [(1, None), (2, 5)], "x int, y int"),
        omit_if_null=["price"],
    )
    layer.insert("t", create_literal_df(spark, [(3, None)], "x int, y int"))
    layer.create(schemas)
    assert_rows(
        layer.read("t"),
        [(1, Decimal(9), None, ""), (2, Decimal(5), None, ""), (3, None, None, "")],
    )
    assert "DEFAULT 9" in layer.definition("t")
    layer.truncate("t")
    assert (layer.read("t").columns, to_sorted_rows(layer.read("t"))) == (
        list(schemas["t"]),
        [],
    )
    layer.drop("t", "never_created")
    assert layer.tables() == []


def test_create_recovers_existing_files_missing_from_catalog(spark, tmp_path):
    old_layer, new_layer = (
        Layer(spark, name, str(tmp_path / "a layer"))
        for name in ("earlier_session", "later_session")
    )
    schemas = {"t": {"id": "bigint"}}
    for layer in (old_layer, new_layer):
        layer.create(schemas)
        layer.insert("t", spark.range(1))
    assert_rows(new_layer.read("t"), [(0,), (0,)])
    new_layer.drop("t")
    new_layer.create(schemas)
    assert_rows(new_layer.read("t"), [])


def test_load_watermarks_never_move_backwards(spark, tmp_path):
    watermarks = LoadWatermarkTable(spark, str(tmp_path))
    now = datetime(2024, 8, 15)
    for watermark in (date(2024, 8, 5), date(2024, 8, 2), None):
        watermarks.advance(
            create_literal_df(
                spark, [("known", watermark)], "dataset string, cursor_date date"
            ),
            now,
        )
    start_dates = watermarks.start_dates(
        create_literal_df(spark, [("known",), ("new",)], "dataset string"),
        date(2024, 1, 1),
    )
    assert_rows(start_dates, [("known", date(2024, 8, 5)), ("new", date(2024, 1, 1))])


def test_monitoring_keeps_latest_entry_per_row_count(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path / "log"))
    for hour, row_count in ((1, 5), (2, 5), (3, 6)):
        counts = create_literal_df(
            spark, [("2024-08-01", row_count)], "load_date string, total_rows bigint"
        )
        log.record("cards", counts, datetime(2024, 8, 2, hour))
    log_rows = [
        row
        for file in Path(tmp_path / "log").glob("part-*")
        for row in csv.reader(file.read_text().splitlines())
    ]
    assert (
        min(log_rows) == ["cards", "2024-08-01", "5", "2024-08-02 01:00:00"]
        and len(log_rows) == 3
    )
    assert_rows(
        log.rebuild_monitoring(str(tmp_path / "monitoring")),
        [
            ("cards", "2024-08-01", 5, "2024-08-02 02:00:00"),
            ("cards", "2024-08-01", 6, "2024-08-02 03:00:00"),
        ],
    )
    assert (tmp_path / "monitoring" / "datamart_name=cards").is_dir()


def test_checkpoint_rotation_retains_only_last_two_paths(spark):
    checkpoint_paths = folders.rotate_checkpoint_paths(spark, "pass")
    written_paths = []
    for _ in range(4):
        written_paths.append(next(checkpoint_paths))
        spark.range(1).write.parquet(written_paths[-1])
    assert [folders.exists(spark, path) for path in written_paths] == [
        False,
        False,
        True,
        True,
    ]
