"""Read named input tables from a data directory and create small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from weirhouse.session import configure

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Configure the session and read `<data_dir>/<name>.parquet`, which may be a file or a directory.

    Passing a schema avoids the extra Spark job needed for schema inference.
    """
    return configure(spark).read.load(table_path(data_dir, name), "parquet", schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = as_struct(schema)
    columns = [pa.array(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, struct)
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)
