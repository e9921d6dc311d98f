"""Scalability tests for large, skewed data: balanced tasks, no quadratic joins, column pruning and filter pushdown."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_rows, to_sorted_rows
from weirhouse.jobs import JOBS
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.constraints import (
    TableSpec,
    foreign_key_violations,
    key_violations,
)
from weirhouse.operators.cooccurrence import find_cooccurring_pairs
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import as_of_join, sort_globally
from weirhouse.operators.proximity import (
    SearchRange,
    cluster_nearby_events,
    count_weaker_subsequent_events,
)
from weirhouse.operators.ranking import top_k_per_group
from weirhouse.plans.explain import PlanSummary
from weirhouse.sales.tables import ORDER_ITEMS, PRODUCTS, read_current
from weirhouse.sales.totals import compute_product_totals
from weirhouse.storage.lake import save_table

ROWS = 120_000


@pytest.fixture
def skewed(spark, settings) -> DataFrame:
    """Return a DataFrame where half the rows have key 0, and scale Spark's size thresholds down to match."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "id % 2 * id AS key", "xxhash64(id) AS value"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / ROWS


def test_skew_join_splits_hot_key_when_joining_own_aggregate(skewed):
    key_counts = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(key_counts, "key")) >= 0.5
    assert largest_task_share(skew_join(skewed, key_counts, ["key"])) < 0.15


def test_global_sort_splits_identical_rows(skewed):
    assert largest_task_share(sort_globally(skewed.select("key"), ["key"])) < 0.15


def test_as_of_join_splits_hot_key(skewed):
    states = skewed.selectExpr("key", "value AS since")
    assert (
        largest_task_share(
            as_of_join(
                skewed.selectExpr("key", "0L AS at"), states, ["key"], "at", "since"
            )
        )
        < 0.25
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    save_table(
        skewed.withColumn("day", col("key") % 40), str(tmp_path), partition_by=["day"]
    )
    assert len(list(tmp_path.glob("day=0/part-*"))) >= 4


def test_groups_are_reduced_before_shuffle(skewed):
    assert (
        "partial_max"
        in PlanSummary.of(get_latest_rows(skewed, ["key"], ["value"])).text
    )
    assert (
        PlanSummary.of(
            top_k_per_group(skewed, ["key"], ["value"], 10, "rank")
        ).operators["WindowGroupLimit"]
        == 2
    )


@pytest.mark.parametrize("check", [key_violations, foreign_key_violations])
def test_key_checks_scale_partitions_with_row_count(spark, settings, check):
    """Every key is both duplicated and orphaned, so each task outputs all the keys in its partition."""
    settings({"spark.sql.shuffle.partitions": 1})
    parents = TableSpec("parents", {"sk": "bigint"}, key="sk")
    children = TableSpec(
        "children", {"sk": "bigint"}, key="sk", parents={"sk": "parents"}
    )
    tables = {
        parents: spark.range(-1, 0).toDF("sk"),
        children: spark.range(1_200_000).selectExpr("id div 2 AS sk"),
    }
    keys_per_task = [
        count
        for _, count in to_sorted_rows(
            check(tables).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(keys_per_task) == 600_000
    assert max(keys_per_task) < 250_000


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Generating all pairs for the large basket would produce 45 billion rows."""
    large_basket = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets = spark.range(300_000).selectExpr("id div 2 AS basket", "id AS item")
    assert_rows(
        find_cooccurring_pairs(large_basket.union(small_baskets))
        .groupBy("baskets_both")
        .count(),
        [(2, 150_000)],
    )


def test_dense_event_cluster_avoids_pairwise_comparison(spark):
    """Comparing these events pairwise would produce five billion rows."""
    events = spark.range(100_000).selectExpr(
        "string(id) AS id",
        "sin(id) / 20 AS longitude",
        "cos(3 * id) / 20 AS latitude",
        "id AS time_ms",
        "IF(id < 20000, 6D, 3D) AS mag",
    )
    follower_counts = count_weaker_subsequent_events(
        events, "mag", 5, SearchRange(50, 1, 3_600_000)
    )
    assert_rows(follower_counts.groupBy("followers").count(), [(80_000, 20_000)])
    assert [
        size
        for _, size in to_sorted_rows(
            cluster_nearby_events(events, 25, 3_600_000).groupBy("component").count()
        )
    ] == [100_000]


def test_product_totals_prune_description_column(spark, data_dirs):
    items = read_current(spark, data_dirs["small"], ORDER_ITEMS)
    plan = PlanSummary.of(
        compute_product_totals(
            items, read_current(spark, data_dirs["small"], PRODUCTS, through="bk")
        )
    )
    assert "description" not in plan.scan_detail("ReadSchema")
    assert "GreaterThan(amount,0)" in plan.scan_detail("PushedFilters")
    assert plan.shuffles <= 4


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("check_item_rules", "LessThanOrEqual(amount,0)"),
        ("recent_message_failures", "GreaterThanOrEqual(kafka_ts"),
        ("track_engagement", "EqualTo(kafka_topic,listening)"),
        ("order_cdc_decode", "EqualTo(kafka_topic,order_events)"),
        ("quake_strong_by_region", "EqualTo(http_status,200)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dirs, job, pushed):
    plan = PlanSummary.of(JOBS[job](spark, data_dirs["small"]))
    assert pushed in plan.scan_detail("PushedFilters")
    assert plan.hazards == []
