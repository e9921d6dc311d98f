"""Test high-cardinality aggregation, lowering ROWS_PER_TASK so small inputs exercise the large-table code path."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, size, udf

from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows
from weirhouse.jobs import JOBS
from weirhouse.operators import grouping
from weirhouse.operators.constraints import TableSpec, foreign_key_violations
from weirhouse.sales import sql
from weirhouse.sources.tables import create_literal_df


@pytest.fixture
def rows_per_task(monkeypatch):
    return lambda row_count: monkeypatch.setattr(grouping, "ROWS_PER_TASK", row_count)


@pytest.mark.parametrize(
    "key", ["id", "0L", "id % 2 * id", "IF(id % 3 = 0, NULL, id % 1000)"]
)
def test_high_cardinality_aggregation_matches_group_by(spark, rows_per_task, key):
    rows_per_task(500)
    df = spark.range(6_000).selectExpr(
        f"{key} AS key", "IF(id % 7 = 0, NULL, 'a') AS scope", "id"
    )
    keys = ["key", "scope"]
    aggregates = [count("*"), F.sum("id")]
    assert_rows(
        grouping.aggregate_high_cardinality(df, keys, *aggregates),
        to_sorted_rows(df.groupBy(*keys).agg(*aggregates)),
    )


def test_hot_key_is_aggregated_across_multiple_tasks(spark, rows_per_task):
    rows_per_task(500)
    df = spark.range(4_000, numPartitions=4).selectExpr("id % 2 * id AS key")
    partition_id = udf(lambda _: TaskContext.get().partitionId(), "int")("key")
    result_df = grouping.aggregate_high_cardinality(
        df, ["key"], count("*"), size(collect_set(partition_id))
    )
    assert to_sorted_rows(result_df)[0] == (0, 2_000, 4)


@pytest.mark.parametrize("data", ["small", "awkward"])
@pytest.mark.parametrize(
    "job", ["check_unique_keys", "check_foreign_keys", "sales_upsert_violations"]
)
def test_key_checks_across_many_tasks_match_reference_sql(
    spark, data_dirs, rows_per_task, job, data
):
    rows_per_task(200)
    assert_matches_sql(
        JOBS[job](spark, data_dirs[data]), getattr(sql, job.upper()), data_dirs[data]
    )


@pytest.mark.parametrize("task_size", [2, 100])
def test_foreign_keys_to_same_parent_are_counted_separately(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    columns = dict.fromkeys(("day", "sk", "lhs", "rhs"), "bigint")
    spec = TableSpec(
        "nodes", columns, key="sk", parents={"lhs": "nodes", "rhs": "nodes"}
    )
    rows = [
        (1, 1, 9, 9),
        (1, 1, 9, 1),
        (1, None, None, 1),
        (2, 9, 9, 1),
        (None, 5, 5, None),
    ]
    violations_df = foreign_key_violations(
        {spec: create_literal_df(spark, rows, spec.schema)}, ["day"]
    )
    assert_rows(
        violations_df.drop("table_name"),
        [("lhs", 1, 9, 2), ("rhs", 1, 9, 1), ("rhs", 2, 1, 1), ("lhs", None, 5, 1)],
    )
