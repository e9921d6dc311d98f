"""Warehouse layers: namespaces of Parquet tables in Spark's catalog, which SQL users can query by name."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from weirhouse.sources.tables import create_empty_df
from weirhouse.storage import folders


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Layer:
    """A catalog namespace stored at `location`, or in the session's warehouse directory by default."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def private(cls, spark: SparkSession, prefix: str) -> "Layer":
        """Return a layer with a unique name and location, isolated from other runs."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex}",
            folders.new_checkpoint_path(spark, prefix),
        )

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def create(self, tables: Mapping[str, Mapping[str, str]]) -> None:
        """Create the database and its tables if they do not exist.

        Each table maps column names to SQL types, which may end in a `DEFAULT` clause. Without a metastore, table
        metadata is lost when the session ends, so existing data directories are re-registered as external tables.
        """
        location_clause = (
            f"LOCATION {_quote_string_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} {location_clause}"
        )
        database_dir = unquote(
            self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri
        )
        for table, columns in tables.items():
            definitions = ", ".join(
                f"{_quote_identifier(name)} {definition}"
                for name, definition in columns.items()
            )
            statement = f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({definitions}) USING parquet"
            if folders.exists(self.spark, table_dir := f"{database_dir}/{table}"):
                statement += f" LOCATION {_quote_string_literal(table_dir)}"
            self.spark.sql(statement)

    def drop(self, *tables: str) -> None:
        """Drop the tables and delete their data, even for external tables. Missing tables are ignored."""
        for table in tables:
            if self.spark.catalog.tableExists(self._qualified(table)):
                self.truncate(table)
                self.spark.sql(f"DROP TABLE {self._qualified(table)}")

    def truncate(self, table: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        self.replace(table, create_empty_df(self.spark, self.read(table).schema))

    def tables(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def definition(self, table: str) -> str:
        """Return the table's `CREATE TABLE` statement."""
        return self.spark.sql(f"SHOW CREATE TABLE {self._qualified(table)}").first()[0]

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, matching columns by position."""
        df.write.insertInto(self._qualified(table), overwrite=True)

    def insert(
        self, table: str, df: DataFrame, omit_if_null: Sequence[str] = ()
    ) -> None:
        """Append rows, matching columns by position and casting them to the table's types.

        Missing trailing columns and nulls in the `omit_if_null` columns are filled with the column defaults.
        """
        schema = self.read(table).schema
        renamed = df.toDF(*schema.names[: len(df.columns)])
        defaults = {
            column.name: expr(column.metadata.get("CURRENT_DEFAULT", "NULL"))
            for column in schema
        }
        filled = renamed.withColumns(
            {
                name: default
                for name, default in defaults.items()
                if name not in renamed.columns
            }
        )
        filled = filled.withColumns(
            {name: coalesce(name, defaults[name]) for name in omit_if_null}
        )
        filled.write.insertInto(self._qualified(table))
