"""Data quality reports on the sales snapshots. Each snapshot is validated independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from weirhouse.operators import constraints
from weirhouse.operators.joins import skew_join
from weirhouse.operators.ordered import sort_globally, number_rows
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sales.tables import ORDER_ITEMS, read_all_snapshots, read_snapshots

_SNAPSHOT_KEY = ["uploaded_at"]


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and empty values in every required column."""
    return constraints.count_missing(read_all_snapshots(spark, data_dir), _SNAPSHOT_KEY)


def check_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List amount, price and discount rule violations, one row per order item and violated rule."""
    violations = constraints.find_rule_violations(
        ORDER_ITEMS, read_snapshots(spark, data_dir, ORDER_ITEMS)
    )
    return violations.select(
        "uploaded_at", "sk", "rule_name", "amount", "price", "discount"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null primary keys, and duplicate primary keys, tax ids and order numbers."""
    return constraints.key_violations(
        read_all_snapshots(spark, data_dir), _SNAPSHOT_KEY
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that are missing from the same snapshot of the parent table."""
    return constraints.foreign_key_violations(
        read_all_snapshots(spark, data_dir), _SNAPSHOT_KEY
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overlong tax ids, out-of-range discounts, and malformed UUIDs, times and service periods."""
    return constraints.find_domain_violations(
        read_all_snapshots(spark, data_dir), keep=[*_SNAPSHOT_KEY, "sk"]
    )


def order_items_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order items with duplicate keys in key order, distinguishing exact duplicates from conflicting rows."""
    items = read_snapshots(spark, data_dir, ORDER_ITEMS)
    keys = ["sk", *_SNAPSHOT_KEY]
    duplicates = checkpoint_to_parquet(constraints.find_duplicate_rows(items, keys))
    row_struct = struct(*items.columns)
    groups = duplicates.groupBy(*keys).agg(
        (F.min(row_struct) != F.max(row_struct)).alias("conflicting")
    )
    ranked = skew_join(duplicates, number_rows(groups, keys, "group_rank"), keys)
    return sort_globally(
        ranked.select(*items.columns, "copies", "conflicting", "group_rank"),
        ["group_rank"],
    )
