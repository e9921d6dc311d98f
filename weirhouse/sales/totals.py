"""The main data mart: ordered quantity, revenue and discounts per product, built in full or incrementally."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.numbers import MONEY_TYPE, truncate_decimal, zero_if_null
from weirhouse.functions.text import null_as_empty
from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.collapse import summed_rows
from weirhouse.operators.constraints import TableSpec
from weirhouse.operators.joins import prefilter_by_keys, prefilter_by_key_ranges
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sales.staging import StagingLoad
from weirhouse.sales.tables import (
    ORDER_ITEMS,
    PRODUCTS,
    SnapshotFiles,
    get_current_items,
    current_rows,
    gross_revenue,
    read_current,
    read_snapshots,
    snapshot_schema,
    collect_upload_times,
)
from weirhouse.sources.tables import table_path
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import save_table
from weirhouse.storage.state import (
    MergeOnReadTable,
    StateTable,
    version_to_datetime,
    version_at,
)
from weirhouse.streaming.logs import stream_files
from weirhouse.streaming.runs import StreamRun, await_queries

ITEM_VERSIONS_SCHEMA = snapshot_schema(ORDER_ITEMS)

_TOTALS_SCHEMA = f"id string, ordered_amount bigint, earned_total {MONEY_TYPE}, discount_total {MONEY_TYPE}"
_SUMS_SCHEMA = f"product bigint, items bigint, amount bigint, earned {MONEY_TYPE}, discounted decimal(38,4)"
_ITEM_VALUE_COLUMNS = [name for name in ORDER_ITEMS.columns if name != "sk"]
_IS_CHANGE = "net_amount != 0 OR net_earned != 0"


def _compute_contributions(items: DataFrame, sign: int = 1) -> DataFrame:
    """Return each item's contribution to its product's sums, or its retraction if `sign` is negative."""
    measures = {
        "items": lit(1),
        "amount": col("amount"),
        "earned": gross_revenue(),
        "discounted": gross_revenue() * col("discount"),
    }
    return items.select(
        "product",
        *[(expr if sign > 0 else -expr).alias(name) for name, expr in measures.items()],
    )


def _sum_by_product(terms: DataFrame) -> DataFrame:
    return summed_rows(terms, ["product"])


def _join_business_keys(sums: DataFrame, products: DataFrame) -> DataFrame:
    business_keys = products.select(col("sk").alias("product"), "bk")
    return sums.join(business_keys, "product", "left").withColumn(
        "id", null_as_empty(col("bk"))
    )


def _sum_by_business_key(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up exact sums by business key. Keys are joined last so a product keeps its total if its key changes."""
    return (
        _join_business_keys(sums, products)
        .groupBy("id")
        .agg(
            F.sum("amount").alias("ordered_amount"),
            F.sum("earned").cast(MONEY_TYPE).alias("earned_total"),
            truncate_decimal(F.sum("discounted"), 2)
            .cast(MONEY_TYPE)
            .alias("discount_total"),
        )
    )


def compute_product_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate current items by product business key, grouping unknown products under an empty string.

    Items are aggregated before the join to avoid skew from best-selling products.
    """
    return _sum_by_business_key(
        _sum_by_product(_compute_contributions(items)), products
    )


class RunningTotals:
    """Product totals maintained incrementally from inserted and updated items.

    Each batch first stages the accepted item versions, along with the versions they replace, and then appends
    the resulting deltas to the sums. Writing the deltas commits the batch: replaying a committed batch is a
    no-op, and an uncommitted one is reprocessed. Do not mix snapshot loads and micro-batches in one directory.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        staged_schema = (
            f"{ITEM_VERSIONS_SCHEMA}, replaced struct<{ITEM_VERSIONS_SCHEMA}>"
        )
        self._items = MergeOnReadTable(
            spark,
            f"{base_path}/items",
            staged_schema,
            combine=current_rows,
            cluster_by="sk",
        )
        self._sums = MergeOnReadTable(
            spark, f"{base_path}/sums", _SUMS_SCHEMA, combine=_sum_by_product
        )

    def load(self, snapshot: DataFrame, uploaded_at: datetime) -> None:
        """Apply an item snapshot, which must be newer than all previous ones. Unchanged items are skipped."""
        batch_id = version_at(uploaded_at)
        if not self._is_finished(batch_id):
            is_changed = struct(*_ITEM_VALUE_COLUMNS) != self._replaced(
                *_ITEM_VALUE_COLUMNS
            )
            self._apply(
                snapshot,
                self._items.read_unmerged(before=batch_id),
                is_changed,
                batch_id,
            )

    def absorb(self, versions: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of item versions that may arrive out of order.

        A newer version is staged even if unchanged, so a late-arriving intermediate version cannot overwrite it.
        Only staged files in the batch's key ranges are read, and only items with matching keys are shuffled.
        """
        if not self._is_finished(batch_id):
            staged = self._items.read_unmerged(before=batch_id)
            if self._sums.last_part() is not None:
                versions = checkpoint_to_parquet(versions)
                staged = prefilter_by_key_ranges(staged, versions, "sk")
            is_newer = struct("uploaded_at", *_ITEM_VALUE_COLUMNS) > self._replaced(
                "uploaded_at", *_ITEM_VALUE_COLUMNS
            )
            self._apply(versions, staged, is_newer, batch_id)

    def follow(self, versions: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that updates the totals from a stream of item versions."""
        return run.each_batch(versions, self.absorb, self._items.path)

    def read(self, products: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Return the current totals, or those as of a given load, grouped by the business keys in `products`."""
        sums = self._sums.read(before=as_of and version_at(as_of) + 1)
        return _sum_by_business_key(sums.where(col("items") > 0), products)

    def superseded(self) -> list[str]:
        """List the directories needed only for point-in-time reads of earlier loads."""
        return self._items.superseded() + self._sums.superseded()

    def _is_finished(self, batch_id: int) -> bool:
        last_committed = self._sums.last_part()
        return last_committed is not None and last_committed >= batch_id

    @staticmethod
    def _replaced(*columns: str) -> Column:
        return struct(*[f"replaced.{name}" for name in columns])

    def _apply(
        self,
        versions: DataFrame,
        staged: DataFrame,
        should_update: Column,
        batch_id: int,
    ) -> None:
        existing = current_rows(staged.drop("replaced")).select(
            "sk", struct("*").alias("replaced")
        )
        changes = (
            get_current_items(versions)
            .join(existing, "sk", "left")
            .where(isnull("replaced") | should_update)
        )
        changes = self._items.merge(changes, batch_id)
        retractions = _compute_contributions(
            changes.where("replaced IS NOT NULL").select("replaced.*"), sign=-1
        )
        self._sums.merge(_compute_contributions(changes).union(retractions), batch_id)


class StagedTotals:
    """Product totals maintained from the order items staging table, without a separate item history.

    Each load's per-product delta is stored once, computed from its staged rows and the versions they replace.
    """

    def __init__(self, staging: StagingLoad, path: str):
        self.job = staging
        self._changes = StateTable(
            staging.raw.spark,
            path,
            f"{_SUMS_SCHEMA}, added bigint, uploaded_at timestamp_ntz",
        )

    def load(
        self,
        files: SnapshotFiles,
        tables: Sequence[TableSpec] = (PRODUCTS, ORDER_ITEMS),
    ) -> None:
        """Stage a snapshot and apply the staged rows to the totals."""
        self.job.load(files, tables)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all loads staged since the last applied one, as an earlier run may have failed after staging."""
        staged = self.job.staging.read(ORDER_ITEMS.name)
        watermark = self._changes.latest()
        pending = (
            staged
            if watermark is None
            else staged.where(
                col("uploaded_at")
                > timestamp_ntz_literal(version_to_datetime(watermark))
            )
        )
        for uploaded_at, count in sorted(
            pending.groupBy("uploaded_at").count().collect()
        ):
            upload_ts = timestamp_ntz_literal(uploaded_at)
            added = staged.where(col("uploaded_at") == upload_ts)
            previous = prefilter_by_keys(
                staged.where(col("uploaded_at") < upload_ts),
                added,
                ["sk"],
                at_most=count,
            )
            replaced = current_rows(previous).join(added, "sk", "left_semi")
            deltas = _compute_contributions(added).union(
                _compute_contributions(replaced, sign=-1)
            )
            sums = _sum_by_product(
                deltas.withColumn("added", (col("items") > 0).cast("int"))
            )
            self._changes.store(
                sums.withColumn("uploaded_at", upload_ts), version_at(uploaded_at)
            )

    def read(self) -> DataFrame:
        """Return the totals of the latest staged items, grouped by the latest staged product business keys."""
        sums = _sum_by_product(self._stored().drop("added", "uploaded_at"))
        return _sum_by_business_key(sums.where(col("items") > 0), self._products())

    def changes(self) -> DataFrame:
        """Return the additions, retractions and net changes per load and product business key."""
        return (
            _join_business_keys(self._stored(), self._products())
            .groupBy("uploaded_at", "id")
            .agg(
                F.sum("added").alias("added"),
                F.sum(col("added") - col("items")).alias("taken_back"),
                F.sum("amount").alias("amount_change"),
                F.sum("earned").alias("earned_change"),
                F.sum("discounted").alias("discount_change"),
            )
        )

    def _products(self) -> DataFrame:
        return current_rows(self.job.staging.read(PRODUCTS.name), through="bk")

    def _stored(self) -> DataFrame:
        return self._changes.read_versions(*self._changes.versions())


class NetChanges:
    """Per-product deltas, appended as partial aggregates. Compaction can run at any time without changing results."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"product bigint, net_amount bigint, net_earned {MONEY_TYPE}, partial_rows bigint"
        self.table = MergeOnReadTable(
            spark, path, schema, combine=_sum_by_product, fan_in=None
        )

    def append(self, snapshots: DataFrame, earlier: datetime, later: datetime) -> None:
        """Append a partial aggregate for each product whose sums differ between two snapshots."""
        self.table.merge(
            _compute_net_change(snapshots, earlier, later).where(_IS_CHANGE),
            version_at(later),
        )

    def read(self) -> DataFrame:
        """Return each product's nonzero net change. Zero-net rows stay in storage to preserve `partial_rows`."""
        return self.table.read().where(_IS_CHANGE)


def _compute_net_change(
    snapshots: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Return one partial aggregate per product: its sums in the later snapshot minus those in the earlier one."""
    is_later = col("uploaded_at") == timestamp_ntz_literal(later)
    measures = {
        "net_amount": col("amount").cast("bigint"),
        "net_earned": gross_revenue(),
    }
    items = snapshots.where(
        col("product").isNotNull()
        & (is_later | (col("uploaded_at") == timestamp_ntz_literal(earlier)))
    )
    delta_exprs = [
        F.sum(zero_if_null(when(is_later, expr).otherwise(-expr))).alias(name)
        for name, expr in measures.items()
    ]
    return items.groupBy("product").agg(*delta_exprs).withColumn("partial_rows", lit(1))


def product_sales_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product totals mart from the current items and products."""
    products = read_current(spark, data_dir, PRODUCTS, through="bk")
    totals = compute_product_totals(
        read_current(spark, data_dir, ORDER_ITEMS), products
    )
    return save_table(totals, target or new_checkpoint_path(spark, "product_totals"))


def product_sales_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all pending loads to the target and return the totals as of each load."""
    items, products = (
        read_snapshots(spark, data_dir, spec) for spec in (ORDER_ITEMS, PRODUCTS)
    )
    base_path = target or new_checkpoint_path(spark, "running_totals")
    totals = RunningTotals(spark, base_path)
    reports = StateTable(
        spark, f"{base_path}/reports", f"uploaded_at timestamp_ntz, {_TOTALS_SCHEMA}"
    )
    reported = set(reports.versions())
    pending = [
        uploaded_at
        for uploaded_at in collect_upload_times([items])
        if version_at(uploaded_at) not in reported
    ]

    def write_report(uploaded_at: datetime) -> None:
        upload_ts = timestamp_ntz_literal(uploaded_at)
        products_as_of = current_rows(
            products.where(col("uploaded_at") <= upload_ts), through="bk"
        )
        report_df = totals.read(products_as_of, as_of=uploaded_at).withColumn(
            "uploaded_at", upload_ts
        )
        reports.store(report_df, version_at(uploaded_at))

    for uploaded_at in pending:
        totals.load(
            items.where(col("uploaded_at") == timestamp_ntz_literal(uploaded_at)),
            uploaded_at,
        )
    map_concurrently(spark, write_report, pending)
    return reports.read_versions(*reports.versions())


def product_sales_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream all available item versions into the running totals and return the result."""
    base_path = target or new_checkpoint_path(spark, "streamed_totals")
    totals = RunningTotals(spark, base_path)
    versions = stream_files(
        spark, table_path(data_dir, "raw_order_items"), ITEM_VERSIONS_SCHEMA
    )
    await_queries(
        totals.follow(versions, StreamRun.catch_up(f"{base_path}/checkpoint"))
    )
    return totals.read(read_current(spark, data_dir, PRODUCTS, through="bk"))


def product_totals_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each snapshot's per-product deltas to a table, then compact them into net changes."""
    items = read_snapshots(spark, data_dir, ORDER_ITEMS)
    changes = NetChanges(spark, target or new_checkpoint_path(spark, "net_changes"))
    map_concurrently(
        spark,
        lambda interval: changes.append(items, *interval),
        pairwise(collect_upload_times([items])),
    )
    changes.table.compact()
    return changes.read()
