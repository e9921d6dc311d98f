"""The product category tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirhouse.functions.numbers import MONEY_TYPE, zero_if_null
from weirhouse.functions.text import null_as_empty
from weirhouse.operators import hierarchy
from weirhouse.operators.collapse import summed_rows
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sales.tables import (
    CATEGORIES,
    ORDER_ITEMS,
    PRODUCTS,
    gross_revenue,
    read_current,
)


def _read_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_current(spark, data_dir, CATEGORIES, through="category")
    return categories.select(
        col("sk").alias("node"), "bk", col("category").alias("parent")
    )


def category_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf categories, to which products should be assigned."""
    return hierarchy.find_leaves(_read_tree(spark, data_dir)).withColumnRenamed(
        "node", "sk"
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each category's root, depth and name path, flagging broken parent references and cycles."""
    paths = hierarchy.resolve_paths(
        _read_tree(spark, data_dir).withColumn("label", null_as_empty(col("bk")))
    )
    return paths.withColumnsRenamed({"node": "sk", "root": "root_sk"})


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's direct revenue and roll up the size and sales of its subtree."""
    items = read_current(spark, data_dir, ORDER_ITEMS, through="price")
    product_sales = summed_rows(
        items.select(
            col("product").alias("sk"), "amount", gross_revenue().alias("earned")
        ),
        ["sk"],
    )
    sales_with_category = product_sales.join(
        read_current(spark, data_dir, PRODUCTS, through="category"), "sk"
    )
    category_sales = summed_rows(
        sales_with_category.select(col("category").alias("node"), "amount", "earned"),
        ["node"],
    )
    measures = {
        "subtree_size": lit(1).cast("bigint"),
        "subtree_amount": zero_if_null("amount"),
        "subtree_earned": zero_if_null("earned").cast(MONEY_TYPE),
    }
    tree = checkpoint_to_parquet(
        _read_tree(spark, data_dir)
        .join(category_sales, "node", "left")
        .withColumns(measures)
        .select("node", "parent", *measures)
    )
    return (
        hierarchy.sum_subtrees(tree, list(measures))
        .join(tree.select("node", col("subtree_earned").alias("own_earned")), "node")
        .select(
            col("node").alias("sk"),
            "subtree_size",
            "own_earned",
            "subtree_amount",
            "subtree_earned",
        )
    )
