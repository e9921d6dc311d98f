"""Load CSV files into the typed raw tables using schema inference."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from weirhouse.functions.numbers import MONEY_TYPE, zero_if_null
from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.constraints import TableSpec
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.run_times import utc_now
from weirhouse.sales.layers import raw_columns
from weirhouse.sales.tables import CATEGORIES, ORDER_ITEMS, SnapshotFiles
from weirhouse.sources.tables import create_literal_df
from weirhouse.storage.catalog import Layer

INFERENCE_REPORT_SCHEMA = (
    "table_name string, uploaded_at timestamp_ntz, column_name string, inferred_kind string, "
    f"row_count bigint, filled bigint, total {MONEY_TYPE}"
)


def _classify_type(data_type: DataType) -> str:
    if (
        isinstance(data_type, IntegralType)
        or isinstance(data_type, DecimalType)
        and data_type.scale == 0
    ):
        return "integer"
    return "fractional" if isinstance(data_type, NumericType) else "text"


def _load_table(files: SnapshotFiles, spec: TableSpec, raw: Layer) -> list[tuple]:
    source_df = files.dialect(spec).read_undeclared(
        raw.spark, files.path(spec), infer_types=True
    )
    cast_columns = [
        col(name).cast(data_type) for name, data_type in spec.columns.items()
    ]
    raw.replace(
        spec.name,
        source_df.select(*cast_columns, timestamp_ntz_literal(files.uploaded_at)),
    )

    measures = [
        length(name) if data_type == "string" else col(name)
        for name, data_type in spec.columns.items()
    ]
    totals = array(
        *[zero_if_null(F.sum(measure.cast(MONEY_TYPE))) for measure in measures]
    )
    row_count, *stats = (
        raw.read(spec.name)
        .agg(count("*"), array(*map(count, spec.columns)), totals)
        .first()
    )
    return [
        (
            spec.name,
            files.uploaded_at,
            name,
            _classify_type(source_df.schema[name].dataType),
            row_count,
            non_null_count,
            total,
        )
        for name, non_null_count, total in zip(spec.columns, *stats)
    ]


def load_with_inferred_schema(
    folder: str,
    raw: Layer,
    uploaded_at: datetime | None = None,
    tables: Sequence[TableSpec] = (CATEGORIES, ORDER_ITEMS),
    **file_options,
) -> DataFrame:
    """Overwrite the raw tables with a CSV snapshot, taking column names from the headers and inferring types.

    Rows are stamped with `uploaded_at`, which defaults to the current UTC time. Returns a report with one row per
    column, giving its inferred type category and load statistics: `total` sums numeric values or string lengths.
    `file_options` are passed to `SnapshotFiles`.
    """
    files = SnapshotFiles(folder, uploaded_at or utc_now(), **file_options)
    raw.create({spec.name: raw_columns(spec) for spec in tables})
    reports = map_concurrently(
        raw.spark, lambda spec: _load_table(files, spec, raw), tables
    )
    return create_literal_df(
        raw.spark,
        [row for report in reports for row in report],
        INFERENCE_REPORT_SCHEMA,
    )
