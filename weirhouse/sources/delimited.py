"""Read and write delimited files, preserving quotes, backslashes, line breaks and surrounding whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.sources.tables import Schema, as_struct
from weirhouse.storage.lake import LakeTable

CORRUPT_RECORD_COLUMN = "unreadable_record"

# Spark's default formats only have millisecond precision.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

Paths = str | Sequence[str]


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect that escapes quotes in quoted fields by doubling them. Empty strings are read as null.

    With `line_breaks`, quoted fields may span lines, so files are not splittable. Without it, large files
    are split across tasks and multiline records are treated as malformed. With `line_end=None`, the
    reader detects the line separator automatically.
    """

    separator: str = ","
    header: bool = True
    line_end: str | None = "\n"
    line_breaks: bool = True

    @property
    def options(self) -> dict[str, str]:
        """The dialect as options for Spark's CSV reader and writer."""
        options = {
            "sep": self.separator,
            "header": str(self.header).lower(),
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "multiLine": str(self.line_breaks).lower(),
            # With column pruning enabled, the parser cannot detect records with too few fields.
            "columnPruning": "false",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST",
        }
        return (
            options if self.line_end is None else {**options, "lineSep": self.line_end}
        )

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ) -> LakeTable:
        """Return a lake table that reads and writes CSV in this dialect."""
        return LakeTable(
            spark,
            path,
            schema,
            partition_by,
            file_format="csv",
            options=self.options | _TIMESTAMP_FORMAT_OPTIONS,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(**self.options)

    def read(self, spark: SparkSession, paths: Paths, schema: Schema) -> DataFrame:
        """Read CSV, mapping fields to the schema by position. A malformed value fails the job that reads it."""
        return self._reader(spark).csv(paths, schema=schema)

    def read_leniently(
        self, spark: SparkSession, paths: Paths, schema: Schema
    ) -> DataFrame:
        """Read fields by position in permissive mode, keeping raw malformed records in `CORRUPT_RECORD_COLUMN`."""
        read_schema = StructType(
            [*as_struct(schema), StructField(CORRUPT_RECORD_COLUMN, StringType())]
        )
        return self._reader(spark).csv(
            paths,
            schema=read_schema,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )

    def read_by_header(
        self, spark: SparkSession, paths: Paths, schema: Schema
    ) -> DataFrame:
        """Like `read`, but also fail if a file's header does not match the schema."""
        return self._reader(spark).csv(paths, schema=schema, enforceSchema=False)

    def read_undeclared(
        self, spark: SparkSession, paths: Paths, infer_types: bool = False
    ) -> DataFrame:
        """Read the columns named in the header as strings, or infer their types at the cost of an extra pass."""
        return self._reader(spark).csv(paths, inferSchema=infer_types)
