"""Sales table maintenance: data layout, inserts, column type migrations and previews."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from weirhouse.functions.times import month_key, parse_years_as_months
from weirhouse.sales.tables import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    read_current,
    read_snapshots,
)
from weirhouse.storage.catalog import Layer
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import save_table
from weirhouse.storage.state import StateTable


class ItemIntake:
    """A catalog table that accepts order items from any query, widening their types and applying column defaults."""

    def __init__(self, layer: Layer, now: datetime, table: str = "item_intake"):
        self.layer = layer
        self.table = table
        columns = {
            **ORDER_ITEMS.columns,
            "amount": "bigint",
            "price": "decimal(18,2)",
            "discount": "decimal(18,2) DEFAULT 0",
            "loaded_at": f"timestamp_ntz DEFAULT TIMESTAMP_NTZ '{now}'",
            "source_topic": "string DEFAULT ''",
        }
        layer.create({table: columns})

    def insert(self, items: DataFrame) -> None:
        """Append rows, matching the table's leading columns by position. A null discount gets the column default."""
        self.layer.insert(self.table, items, omit_if_null=["discount"])

    def read(self) -> DataFrame:
        return self.layer.read(self.table)


def retype_service_time(products: StateTable) -> DataFrame:
    """Migrate `service_time` from strings such as `7 years` to a number of months, unless already migrated."""
    df = products.read()
    if df.schema["service_time"].dataType != StringType():
        return df
    return products.store(
        df.withColumn("service_time", parse_years_as_months(col("service_time")))
    )


def product_service_time_retype(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the product snapshots as a table and migrate its `service_time` column to a number of months."""
    products = StateTable(spark, target or new_checkpoint_path(spark, "products"))
    if products.latest() is None:
        products.store(read_snapshots(spark, data_dir, PRODUCTS))
    return retype_service_time(products)


def orders_clustered_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the current orders partitioned by month and sorted by time, so date range queries can skip files."""
    orders = read_current(spark, data_dir, ORDERS).drop("uploaded_at")
    return save_table(
        orders.withColumn("month_key", month_key(col("created_at"))),
        target or new_checkpoint_path(spark, "orders"),
        partition_by=["month_key"],
        sort_by=["created_at", "client", "sk"],
        disjoint_files=True,
    )


def order_items_preview(
    spark: SparkSession, data_dir: str, rows: int = 50
) -> DataFrame:
    """Return up to `rows` arbitrary order items. The scan stops once the limit is reached."""
    return read_snapshots(spark, data_dir, ORDER_ITEMS).limit(rows)
