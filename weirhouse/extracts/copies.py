"""Copy database tables to the lake by full refresh, or by incremental load with repair of late-arriving rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, greatest, lit, to_date, when

from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.marks import NOTHING_LOADED, HighWaterMark
from weirhouse.plans.lineage import checkpoint_with_metrics
from weirhouse.sources.database import Connection
from weirhouse.storage.lake import NULL_PARTITION_NAME, LakeTable, save_table


@dataclass(frozen=True)
class PointInTimeSource:
    """A point-in-time view of a database that returns only rows committed before `moment`."""

    connection: Connection
    moment: datetime
    commit_column: str = "committed_at"

    def read(self, table: str, after: HighWaterMark = NOTHING_LOADED) -> DataFrame:
        return self.connection.read(table, after).where(
            col(self.commit_column) < timestamp_ntz_literal(self.moment)
        )


def full_refresh(source: Connection, table: str, target: str) -> DataFrame:
    """Overwrite the lake copy with the full source table, using the source schema, and read it back."""
    return save_table(source.read(table), target)


class DatePartitionedCopy:
    """An incremental lake copy of a table, partitioned by `event_date`, the date of its `time_column`."""

    def __init__(
        self, source: Connection, table: str, target: str, time_column: str = "ts"
    ):
        self.source = source
        self.table = table
        self.time_column = time_column
        self._source_rows = self._read(NOTHING_LOADED)
        self.lake = LakeTable(
            self._source_rows.sparkSession,
            target,
            self._source_rows.schema,
            ["event_date"],
        )

    def load_new(self) -> None:
        """Append source rows newer than the lake table's high-water mark, or all rows if it is empty."""
        self.load_after(HighWaterMark.of(self.lake, self.time_column))

    def load_after(self, high_water_mark: HighWaterMark) -> None:
        self.lake.append(self._read(high_water_mark))

    def repair(self) -> DataFrame:
        """Reload date partitions that have fewer rows in the lake than in the source, to recover late-arriving rows.

        Dates that the source has since purged stay in the lake. Returns one row per source date, with the
        row counts from before the repair.
        """

        def count_by_partition(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy(self.lake.partition_name()).agg(count("*").alias(alias))

        report_df = (
            count_by_partition(self._source_rows, "source_rows")
            .join(
                count_by_partition(self.lake.read(), "lake_rows"),
                "partition_name",
                "left",
            )
            .fillna({"lake_rows": 0})
            .withColumn(
                "restored_rows", greatest(col("source_rows") - col("lake_rows"), lit(0))
            )
        )
        incomplete_partitions = collect_list(
            when(col("restored_rows") > 0, col("partition_name"))
        )
        report_df, metrics = checkpoint_with_metrics(
            report_df, incomplete=incomplete_partitions
        )
        if dates := [
            None if name == NULL_PARTITION_NAME else name
            for name in metrics["incomplete"]
        ]:
            self.lake.replace_partitions(self._source_rows.where(self._falls_on(dates)))
        return report_df

    def _read(self, after: HighWaterMark) -> DataFrame:
        return self.source.read(self.table, after).withColumn(
            "event_date", to_date(self.time_column)
        )

    def _falls_on(self, dates: list[str | None]) -> Column:
        """Build an `event_date` filter, with a lower bound on the time column that can be pushed down to the source."""
        event_time = col(self.time_column)
        non_null_dates = sorted(filter(None, dates))
        null_filter = event_time.isNull() if None in dates else lit(False)
        if not non_null_dates:
            return null_filter
        start = lit(non_null_dates[0]).cast(
            self._source_rows.schema[self.time_column].dataType
        )
        return (null_filter | (event_time >= start)) & (
            null_filter | col("event_date").cast("string").isin(non_null_dates)
        )
