"""An append-only audit log of the row counts produced by each data mart run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, lit

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.sources.delimited import CsvFormat
from weirhouse.storage.lake import save_table

_LOAD_LOG_SCHEMA = (
    "datamart_name string, load_date string, total_rows bigint, created_at string"
)


class LoadLog:
    """A load log stored as headerless CSV files and shared by any number of data marts."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = CsvFormat(header=False).table(spark, path, _LOAD_LOG_SCHEMA)

    def record(self, mart_name: str, counts_df: DataFrame, now: datetime) -> None:
        """Append one entry for each (`load_date`, `total_rows`) row in `counts_df`."""
        created_at = date_format(timestamp_ntz_literal(now), "yyyy-MM-dd HH:mm:ss")
        self._entries.append(
            counts_df.withColumns(
                {"datamart_name": lit(mart_name), "created_at": created_at}
            )
        )

    def read(self) -> DataFrame:
        return self._entries.read()

    def rebuild_monitoring(self, path: str) -> DataFrame:
        """Overwrite the monitoring table with the latest entry for each mart, load date and row count.

        If a rerun produced a different count, the date keeps one row per count so the discrepancy is visible.
        """
        grouped = self.read().groupBy("datamart_name", "load_date", "total_rows")
        return save_table(
            grouped.agg(F.max("created_at").alias("created_at")),
            path,
            partition_by=["datamart_name"],
        )
