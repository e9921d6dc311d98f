"""A control table that tracks the load watermark (last loaded date) of each dataset."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from weirhouse.functions.times import date_literal, timestamp_ntz_literal
from weirhouse.storage.state import StateTable


class LoadWatermarkTable:
    """One row per `dataset`, with its watermark `cursor_date` (null until a day is loaded) and `updated_at`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StateTable(
            spark, path, "dataset string, cursor_date date, updated_at timestamp_ntz"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def earliest(self) -> date | None:
        """Return the minimum watermark across datasets, or None if none is set."""
        return (
            None
            if self._table.latest() is None
            else self.read().agg(F.min("cursor_date")).first()[0]
        )

    def start_dates(self, datasets: DataFrame, initial_date: date) -> DataFrame:
        """Return a `start_date` for each `dataset`: its watermark, or `initial_date` if it has none."""
        joined = datasets.join(self.read(), "dataset", "left")
        return joined.select(
            "dataset",
            coalesce("cursor_date", date_literal(initial_date)).alias("start_date"),
        )

    def advance(self, new_watermarks: DataFrame, now: datetime) -> DataFrame:
        """Advance each `dataset` to its new `cursor_date`, never moving backward, and return all watermarks."""
        updates = new_watermarks.select(
            "dataset", "cursor_date", timestamp_ntz_literal(now).alias("updated_at")
        )
        max_exprs = [F.max(name).alias(name) for name in ("cursor_date", "updated_at")]
        return self._table.rewrite(
            lambda existing: existing.unionByName(updates)
            .groupBy("dataset")
            .agg(*max_exprs)
        )
