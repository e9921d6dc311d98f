"""Schemas, constraints and readers for the five sales tables.

`sk` is a row's surrogate key and `bk` its business key. A `raw_` table in a data directory contains all
snapshots of one table, each identified by `uploaded_at`.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from weirhouse.functions.text import is_uuid
from weirhouse.functions.times import parse_iso_time, parse_years_as_months
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.operators.constraints import TableSpec
from weirhouse.operators.joins import union_all
from weirhouse.sources.delimited import CsvFormat
from weirhouse.sources.tables import read_table
from weirhouse.storage.state import version_at

ORDER_TIME_COLUMNS = ("created_at", "closed_at")

CATEGORIES = TableSpec(
    "categories",
    {"sk": "bigint", "bk": "string", "category": "bigint", "description": "string"},
    key="sk",
    required=("sk", "bk"),
    parents={"category": "categories"},
)
CLIENTS = TableSpec(
    "clients",
    {
        "sk": "bigint",
        **dict.fromkeys(("bk", "inn", "ogrn", "address", "email", "phone"), "string"),
    },
    key="sk",
    required=("sk", "bk"),
    unique={"inn": "inn", "ogrn": "ogrn"},
    domains={
        "inn": lambda tax_id: length(tax_id) <= 12,
        "ogrn": lambda tax_id: length(tax_id) <= 15,
    },
)
PRODUCTS = TableSpec(
    "products",
    {
        "sk": "bigint",
        "bk": "string",
        "category": "bigint",
        "description": "string",
        "service_time": "string",
    },
    key="sk",
    required=("sk", "bk", "category", "service_time"),
    parents={"category": "categories"},
    domains={"service_time": lambda text: parse_years_as_months(text).isNotNull()},
)
ORDERS = TableSpec(
    "orders",
    {
        "sk": "bigint",
        "bk": "string",
        "client": "bigint",
        "created_at": "string",
        "closed_at": "string",
    },
    key="sk",
    required=("sk", "bk", "client", "created_at"),
    unique={"bk": "lower(bk)"},
    parents={"client": "clients"},
    domains={
        "bk": is_uuid,
        **dict.fromkeys(
            ORDER_TIME_COLUMNS, lambda text: parse_iso_time(text).isNotNull()
        ),
    },
)
ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "sk": "bigint",
        "bk": "string",
        "order_id": "bigint",
        "product": "bigint",
        "amount": "int",
        "price": "decimal(12,2)",
        "discount": "decimal(4,2)",
    },
    key="sk",
    required=("sk", "bk", "order_id", "product", "amount", "price", "discount"),
    parents={"order_id": "orders", "product": "products"},
    domains={"bk": is_uuid, "discount": lambda fraction: F.abs(fraction) < 1},
    rules={
        "amount_positive": "amount > 0",
        "price_positive": "price > 0",
        "discount_not_negative": "discount >= 0",
    },
)

# In dependency order: each table follows the other tables that its foreign keys reference.
SALES_TABLES = (CATEGORIES, CLIENTS, PRODUCTS, ORDERS, ORDER_ITEMS)


@dataclass(frozen=True)
class SnapshotFiles:
    """One export of the five tables. `name` is the path template for a table's file or directory within `folder`.

    Only the tables in `free_text` may have multiline fields. The other tables' files can be split across tasks.
    """

    folder: str
    uploaded_at: datetime
    name: str = "{table}.csv"
    csv: CsvFormat = CsvFormat(line_end=None)
    free_text: Collection[TableSpec] = (CATEGORIES, CLIENTS, PRODUCTS)

    @property
    def load_id(self) -> int:
        return version_at(self.uploaded_at)

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{self.name.format(table=spec.name)}"

    def dialect(self, spec: TableSpec) -> CsvFormat:
        return replace(self.csv, line_breaks=spec in self.free_text)


def snapshot_schema(spec: TableSpec) -> str:
    return f"{spec.schema}, uploaded_at timestamp_ntz"


def read_snapshots(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_table(spark, data_dir, f"raw_{spec.name}", snapshot_schema(spec))


def read_all_snapshots(
    spark: SparkSession, data_dir: str
) -> dict[TableSpec, DataFrame]:
    return {spec: read_snapshots(spark, data_dir, spec) for spec in SALES_TABLES}


def collect_upload_times(tables: Iterable[DataFrame]) -> list[datetime]:
    """Collect the distinct `uploaded_at` values across the tables in ascending order, one per load."""
    upload_times = union_all(
        snapshots.select("uploaded_at") for snapshots in tables
    ).distinct()
    return sorted(row.uploaded_at for row in upload_times.collect())


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            name: parse_iso_time(col(name))
            for name in ORDER_TIME_COLUMNS
            if name in orders.columns
        }
    )


def with_default_discount(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "discount", coalesce("discount", lit(0).cast(ORDER_ITEMS.columns["discount"]))
    )


def gross_revenue() -> Column:
    """Return an order item's revenue before discount."""
    return col("price") * col("amount")


def current_rows(snapshots: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest row for each non-null `sk`, including keys missing from later snapshots.

    Ties are broken by the highest values in the remaining columns, compared left to right. Columns after
    `through` cannot affect the values selected for earlier columns, so they are pruned from the scan.
    """
    columns = [name for name in snapshots.columns if name != "uploaded_at"]
    selected_columns = (
        columns if through is None else columns[: columns.index(through) + 1]
    )
    return get_latest_rows(
        snapshots.select(*selected_columns, "uploaded_at").where("sk IS NOT NULL"),
        ["sk"],
        ["uploaded_at"],
    )


def get_current_items(snapshots: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest version of each order item, ignoring versions that fail the validation rules."""
    return current_rows(
        with_default_discount(snapshots).where(
            " AND ".join(ORDER_ITEMS.rules.values())
        ),
        through,
    )


def read_current(
    spark: SparkSession, data_dir: str, spec: TableSpec, through: str | None = None
) -> DataFrame:
    """Read a table's current rows for the data marts, dropping invalid items and parsing order timestamps."""
    snapshots = read_snapshots(spark, data_dir, spec)
    if spec is ORDER_ITEMS:
        return get_current_items(snapshots, through)
    current_df = current_rows(snapshots, through)
    return parse_order_timestamps(current_df) if spec is ORDERS else current_df
