"""The raw and staging layers of the sales warehouse."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.constraints import TableSpec
from weirhouse.operators.joins import union_all
from weirhouse.plans.concurrency import run_concurrently, map_concurrently
from weirhouse.sales.tables import (
    ORDER_TIME_COLUMNS,
    SALES_TABLES,
    read_all_snapshots,
    collect_upload_times,
)
from weirhouse.storage.catalog import Layer

_TYPE_CATEGORIES = {
    "integer": "integer",
    "long": "integer",
    "string": "text",
    "timestamp_ntz": "timestamp",
}


def raw_columns(spec: TableSpec) -> dict[str, str]:
    """Return the column types of a raw table, which holds the latest snapshot unmodified."""
    return {**spec.columns, "uploaded_at": "timestamp_ntz"}


def staged_columns(spec: TableSpec) -> dict[str, str]:
    """Return the column types of a staging table, which holds all row versions with parsed timestamps and a row hash."""
    columns = {
        name: "timestamp" if name in ORDER_TIME_COLUMNS else data_type
        for name, data_type in raw_columns(spec).items()
    }
    return {**columns, "hash": "bigint"}


def create_raw_tables(layer: Layer) -> None:
    layer.create({spec.name: raw_columns(spec) for spec in SALES_TABLES})


def create_staging_tables(layer: Layer) -> None:
    layer.create({spec.name: staged_columns(spec) for spec in SALES_TABLES})


def drop_tables(layer: Layer) -> None:
    layer.drop(*[spec.name for spec in SALES_TABLES])


def rebuild_layers(raw: Layer, staging: Layer) -> None:
    """Drop and recreate the tables in both layers, then truncate them to remove any orphaned files."""

    def rebuild_layer(layer: Layer, create_tables: Callable[[Layer], None]) -> None:
        drop_tables(layer)
        create_tables(layer)
        map_concurrently(
            layer.spark, layer.truncate, [spec.name for spec in SALES_TABLES]
        )

    run_concurrently(
        raw.spark,
        lambda: rebuild_layer(raw, create_raw_tables),
        lambda: rebuild_layer(staging, create_staging_tables),
    )


def describe_layers(layers: Mapping[str, Layer]) -> DataFrame:
    """Return one row per column of every table in `layers`, with its type category and the table's row count."""

    def describe_table(layer_name: str, table: str, df: DataFrame) -> DataFrame:
        columns = [
            struct(
                lit(field.name),
                lit(position),
                lit(
                    _TYPE_CATEGORIES.get(
                        type_name := field.dataType.typeName(), type_name
                    )
                ),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(count("*").alias("row_count")).select(
            lit(layer_name).alias("layer"),
            lit(table).alias("table_name"),
            inline(array(*columns)).alias("column_name", "column_position", "kind"),
            "row_count",
        )

    return union_all(
        describe_table(layer_name, table, layer.read(table))
        for layer_name, layer in layers.items()
        for table in layer.tables()
    )


def warehouse_layers_setup(
    spark: SparkSession,
    data_dir: str,
    raw: Layer | None = None,
    staging: Layer | None = None,
) -> DataFrame:
    """Rebuild both layers, load each snapshot into the raw layer in order, and return the catalog metadata."""
    snapshots = read_all_snapshots(spark, data_dir)
    raw, staging = raw or Layer.private(spark, "raw"), staging or Layer.private(
        spark, "stg"
    )
    rebuild_layers(raw, staging)

    def replay_snapshots(spec: TableSpec) -> None:
        for uploaded_at in collect_upload_times([snapshots[spec]]):
            raw.replace(
                spec.name,
                snapshots[spec].where(
                    col("uploaded_at") == timestamp_ntz_literal(uploaded_at)
                ),
            )

    map_concurrently(spark, replay_snapshots, SALES_TABLES)
    return describe_layers({"raw": raw, "stg": staging})
