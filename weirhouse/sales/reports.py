"""Data marts and reports built from the current sales rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, posexplode, to_date

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.numbers import MONEY_TYPE, zero_if_null
from weirhouse.functions.times import month_key
from weirhouse.operators.calendar import fill_missing_days
from weirhouse.operators.cooccurrence import find_cooccurring_pairs
from weirhouse.operators.joins import skew_join
from weirhouse.operators.quantiles import estimate_quantiles
from weirhouse.operators.ranking import top_k_per_group
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sales.tables import (
    CATEGORIES,
    CLIENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    gross_revenue,
    read_current,
)
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import save_table


def _sum_revenue_by(spark: SparkSession, data_dir: str, foreign_key: str) -> DataFrame:
    """Sum the gross revenue of current items per order or product, aliasing `foreign_key` to the join key `sk`."""
    items = read_current(spark, data_dir, ORDER_ITEMS, through="price")
    return items.groupBy(col(foreign_key).alias("sk")).agg(
        F.sum(gross_revenue()).cast(MONEY_TYPE).alias("earned")
    )


def read_orders_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current orders with a valid `created_at`, adding gross revenue as `earned` (null if there are no items)."""
    orders = read_current(spark, data_dir, ORDERS, through="created_at").where(
        "created_at IS NOT NULL"
    )
    return orders.join(_sum_revenue_by(spark, data_dir, "order_id"), "sk", "left")


def order_item_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a denormalized fact table for dashboards, with one row per current item, partitioned by order month."""
    clients = read_current(spark, data_dir, CLIENTS, "bk").selectExpr(
        "sk AS client", "bk AS client_bk"
    )
    orders = read_current(spark, data_dir, ORDERS, "created_at").selectExpr(
        "sk AS order_id", "created_at", "client"
    )
    categories = read_current(spark, data_dir, CATEGORIES, "bk").selectExpr(
        "sk AS category", "bk AS category_bk"
    )
    products = read_current(spark, data_dir, PRODUCTS, "category").selectExpr(
        "sk AS product", "bk AS product_bk", "category"
    )

    # Join the smaller tables first, so the large items table goes through only two joins.
    facts = read_current(spark, data_dir, ORDER_ITEMS)
    facts = skew_join(
        facts, skew_join(orders, clients, ["client"], "left"), ["order_id"], "left"
    )
    facts = skew_join(
        facts,
        skew_join(products, categories, ["category"], "left"),
        ["product"],
        "left",
    )
    facts = facts.select(
        "sk",
        "order_id",
        "created_at",
        "client",
        "client_bk",
        "product_bk",
        "category_bk",
        "amount",
        gross_revenue().cast("decimal(24,2)").alias("gross"),
        (gross_revenue() * (1 - col("discount"))).cast("decimal(30,4)").alias("net"),
        month_key(col("created_at")).alias("month_key"),
    )
    return save_table(
        facts,
        target or new_checkpoint_path(spark, "item_facts"),
        partition_by=["month_key"],
    ).drop("month_key")


def client_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and cumulative revenue per client and month."""
    orders = read_orders_with_revenue(spark, data_dir).where("client IS NOT NULL")
    monthly_totals = orders.groupBy(
        "client", month_key(col("created_at")).alias("month_key")
    ).agg(
        count("*").alias("order_count"), zero_if_null(F.sum("earned")).alias("earned")
    )
    return monthly_totals.withColumn(
        "earned_to_date",
        F.sum("earned").over(Window.partitionBy("client").orderBy("month_key")),
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top `k` products by revenue in each category, with their share of the category's revenue."""
    products = read_current(spark, data_dir, PRODUCTS, through="category").where(
        "category IS NOT NULL"
    )
    product_revenue = checkpoint_to_parquet(
        products.join(_sum_revenue_by(spark, data_dir, "product"), "sk").drop(
            "uploaded_at"
        )
    )
    top_products = top_k_per_group(
        product_revenue, ["category"], [desc("earned"), "sk"], k, "product_rank"
    )
    category_totals = product_revenue.groupBy("category").agg(
        F.sum("earned").alias("category_earned")
    )
    share = col("earned").cast("double") / col("category_earned").cast("double")
    return top_products.join(category_totals, "category").select(
        "category",
        "product_rank",
        col("sk").alias("product"),
        "bk",
        "earned",
        share.alias("share"),
    )


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders opened, closed and still open each day, excluding any that closed before they were created."""
    orders = read_current(spark, data_dir, ORDERS)
    valid_orders = orders.where(
        col("created_at").isNotNull()
        & ~null_as_false(col("closed_at") < col("created_at"))
    )
    events = valid_orders.select(
        posexplode(array("created_at", "closed_at")).alias("is_closing", "moved_at")
    )
    daily_counts = (
        events.where("moved_at IS NOT NULL")
        .groupBy(to_date("moved_at").alias("order_date"))
        .agg(
            count_if(col("is_closing") == 0).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    # The unpartitioned window is safe because there is at most one row per calendar day.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("order_date"))
    return fill_missing_days(
        daily_counts.withColumn("open_at_end", backlog),
        [],
        "order_date",
        zeroed=["opened", "closed"],
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A `lift` above 1 means more often than by chance."""
    items = read_current(spark, data_dir, ORDER_ITEMS, through="product")
    basket_items = checkpoint_to_parquet(
        items.selectExpr("order_id AS basket", "product AS item").dropna().distinct()
    )
    order_count = basket_items.select("basket").distinct().count()
    lift = (
        col("baskets_both")
        * float(order_count)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    pairs = find_cooccurring_pairs(basket_items).select(
        "item_a", "item_b", "baskets_both", lift
    )
    return pairs.toDF("product_a", "product_b", "orders_both", "lift")


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month, excluding orders without items."""
    orders = read_orders_with_revenue(spark, data_dir).where("earned IS NOT NULL")
    quantiles = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    orders_with_month = orders.withColumn("month_key", month_key(col("created_at")))
    estimates = estimate_quantiles(
        orders_with_month,
        ["month_key"],
        "earned",
        quantiles,
        count("*").alias("order_count"),
    )
    return estimates.select("month_key", "order_count", *quantiles)
