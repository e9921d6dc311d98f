"""Database-style constraints for files, which enforce none: declared once, checked as queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from weirhouse.functions.logic import null_as_false
from weirhouse.functions.text import null_as_empty
from weirhouse.operators.grouping import aggregate_high_cardinality
from weirhouse.operators.joins import skew_join, union_all
from weirhouse.plans.lineage import checkpoint_to_parquet

ColumnFunction = Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns and what its rows must satisfy. Empty text counts as null throughout.

    - `columns`: SQL type by column name, in file order.
    - `key`: the primary key, unique and never null.
    - `required`: columns that must have a value.
    - `unique`: columns whose values must not repeat, each with the SQL expression that is compared.
    - `parents`: for each foreign key column, the table whose key it must name.
    - `domains`: for each column, a test of whether a value is of the right kind.
    - `rules`: named SQL conditions on a row, each beginning with a column of its own.

    Nulls pass all but `key` and `required`.
    """

    name: str
    columns: Mapping[str, str]
    key: str
    required: Sequence[str] = ()
    unique: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, ColumnFunction] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in self.columns.items())

    def _is_missing(self, name: str) -> Column:
        return (
            ~null_as_false(col(name) != "")
            if self.columns[name] == "string"
            else isnull(name)
        )

    def missing_values(self) -> dict[str, Column]:
        """For each required column, whether a row lacks it."""
        return {name: self._is_missing(name) for name in self.required}

    def domain_faults(self) -> dict[str, Column]:
        """For each column with a domain, whether a row's value lies outside it."""
        return {
            name: ~self._is_missing(name) & ~null_as_false(fits(col(name)))
            for name, fits in self.domains.items()
        }

    def broken_rules(self) -> dict[str, Column]:
        """For each rule, whether a row breaks it."""
        return {name: ~expr(rule) for name, rule in self.rules.items()}

    def row_faults(self) -> dict[tuple[str, str], Column]:
        """By column and kind, whether a row breaks each constraint that needs no other row."""
        return {
            **{
                (name, "not_null"): fault
                for name, fault in self.missing_values().items()
            },
            **{(name, "domain"): fault for name, fault in self.domain_faults().items()},
            **{(rule.split()[0], "check"): ~expr(rule) for rule in self.rules.values()},
        }


Tables = Mapping[TableSpec, DataFrame]


def _explode_named_values(values: Mapping[str, Column], value_name: str) -> Column:
    """A generator of one row per entry, with its name in `column_name`."""
    entries = [
        struct(lit(name).alias("column_name"), value.alias(value_name))
        for name, value in values.items()
    ]
    return inline(array(*entries))


def _table_name(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def count_missing(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """One row per table, value of the `scope` columns and required column, with `row_count` and `missing`."""

    def counted(spec: TableSpec, rows: DataFrame) -> DataFrame:
        counts = struct(
            *[
                count_if(lacks).alias(name)
                for name, lacks in spec.missing_values().items()
            ]
        )
        totals = rows.groupBy(*scope).agg(
            count("*").alias("row_count"), counts.alias("counts")
        )
        per_column = _explode_named_values(
            {name: col("counts")[name] for name in spec.required}, "missing"
        )
        return totals.select(_table_name(spec), *scope, "row_count", per_column)

    counts = union_all(
        counted(spec, rows) for spec, rows in tables.items() if spec.required
    )
    return counts.select("table_name", *scope, "column_name", "row_count", "missing")


def find_rule_violations(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Each row once for every rule that it breaks, with the `rule_name`."""
    # One plain condition lets Parquet skip the row groups whose statistics show no violation.
    breaks_any = expr(" OR ".join(f"NOT ({rule})" for rule in spec.rules.values()))
    names = array(
        *[when(broken, lit(name)) for name, broken in spec.broken_rules().items()]
    )
    return (
        rows.where(breaks_any)
        .withColumn("rule_name", explode(names))
        .dropna(subset="rule_name")
    )


def find_domain_violations(tables: Tables, keep: Sequence[str]) -> DataFrame:
    """One row per value outside its domain: the row's `keep` columns, `column_name` and `bad_value`."""

    def listed(spec: TableSpec, rows: DataFrame) -> DataFrame:
        bad = {
            name: when(fault, col(name).cast("string"))
            for name, fault in spec.domain_faults().items()
        }
        return rows.select(
            _table_name(spec), *keep, _explode_named_values(bad, "bad_value")
        )

    return union_all(
        listed(spec, rows) for spec, rows in tables.items() if spec.domains
    ).dropna(subset="bad_value")


def key_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """One row per `key_value` that repeats within the scope, with its `occurrences`.

    A null primary key is reported as empty text, even if there is just one.
    """
    keys = [
        (spec, name, value)
        for spec in tables
        for name, value in {spec.key: spec.key, **spec.unique}.items()
    ]

    def listed(spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Keys travel in their own type, beside a number. They are spelled out only if they repeat."""
        entries = [
            (
                f"{number}, NULL, nullif({value}, '')"
                if spec.columns[name] == "string"
                else f"{number}, {value}, NULL"
            )
            for number, (owner, name, value) in enumerate(keys)
            if owner is spec
        ]
        return rows.selectExpr(
            *scope,
            f"stack({len(entries)}, {', '.join(entries)}) AS (key, number, text)",
        )

    labels = array(*[array(lit(spec.name), lit(name)) for spec, name, _ in keys])[
        col("key")
    ]
    is_primary = col("key").isin(
        [number for number, (spec, name, _) in enumerate(keys) if name == spec.key]
    )
    is_null = isnull("number") & isnull("text")
    values = union_all(listed(spec, rows) for spec, rows in tables.items()).where(
        is_primary | ~is_null
    )
    return (
        aggregate_high_cardinality(values, values.columns, count("*").alias("count"))
        .where((col("count") > 1) | is_null)
        .select(
            labels[0].alias("table_name"),
            *scope,
            labels[1].alias("column_name"),
            null_as_empty(coalesce("text", col("number").cast("string"))).alias(
                "key_value"
            ),
            col("count").alias("occurrences"),
        )
    )


def foreign_key_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """One row per `missing_key` that a column names but its parent table lacks, with its `child_rows`.

    All foreign keys are checked in one aggregate, in which a parent's key meets the values that name it.
    """
    links = [
        (spec, column, parent)
        for spec in tables
        for column, parent in spec.parents.items()
    ]
    parent_names = sorted({parent for _, _, parent in links})

    def listed(
        spec: TableSpec, column: str, parent: str, link: int | None
    ) -> DataFrame:
        """Values travel beside the numbers of their parent table and their link. A parent's own key has no link."""
        numbers = [
            lit(parent_names.index(parent)).alias("parent"),
            lit(link).cast("int").alias("link"),
        ]
        return (
            tables[spec]
            .dropna(subset=column)
            .select(*numbers, *scope, col(column).alias("missing_key"))
        )

    def counted(number: int, spec: TableSpec, column: str) -> Column:
        child_rows = count_if(col("link") == number).alias("child_rows")
        return struct(_table_name(spec), lit(column).alias("column_name"), child_rows)

    keys = ["parent", *scope, "missing_key"]
    children = [listed(*link, number) for number, link in enumerate(links)]
    parents = [
        listed(spec, spec.key, spec.name, None).dropna(subset=keys)
        for spec in tables
        if spec.name in parent_names
    ]
    counts = array(
        *[
            counted(number, spec, column)
            for number, (spec, column, _) in enumerate(links)
        ]
    )
    is_missing = every(isnotnull("link")).alias("is_missing")
    return (
        aggregate_high_cardinality(
            union_all([*children, *parents]), keys, is_missing, counts.alias("counts")
        )
        .where("is_missing")
        .select(*scope, "missing_key", inline("counts"))
        .where("child_rows > 0")
        .select("table_name", "column_name", *scope, "missing_key", "child_rows")
    )


def count_row_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """The `violating_rows` of each broken constraint on single rows, by table, scope, column and `rule_name`."""

    def counted(spec: TableSpec, rows: DataFrame) -> DataFrame:
        counts = [
            struct(lit(column), lit(rule), count_if(fault))
            for (column, rule), fault in spec.row_faults().items()
        ]
        totals = rows.groupBy(*scope).agg(array(*counts).alias("counts"))
        faults = inline("counts").alias("column_name", "rule_name", "violating_rows")
        return totals.select(_table_name(spec), *scope, faults)

    return union_all(counted(spec, rows) for spec, rows in tables.items()).where(
        "violating_rows > 0"
    )


def count_key_violations(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Like `count_row_faults` for unique and foreign keys. All rows that share a value count."""
    repeated = key_violations(tables, scope).where("key_value != ''")
    place = ["table_name", *scope, "column_name"]
    faults = repeated.select(
        *place, lit("unique").alias("rule_name"), "occurrences"
    ).union(
        foreign_key_violations(tables, scope).select(
            *place, lit("foreign_key"), "child_rows"
        )
    )
    return faults.groupBy(*faults.columns[:-1]).agg(
        F.sum("occurrences").alias("violating_rows")
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose non-null keys occur more than once, with the number of `copies` of those keys."""
    repeated = (
        rows.groupBy(*keys).agg(count("*").alias("copies")).where(col("copies") > 1)
    )
    # Frozen, the repeated keys have a known size. If they are few, the rows need not be shuffled to meet them.
    return skew_join(rows, checkpoint_to_parquet(repeated), keys).select(
        *rows.columns, "copies"
    )
