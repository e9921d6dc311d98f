"""Card activation jobs that track cards from order to issuance to first use across their full history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    substring_index,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.cards.feed import (
    STATUSES,
    TRANSACTIONS,
    CardFeed,
    is_issued,
    parse_status_time,
    parse_transaction_time,
    parse_amount,
)
from weirhouse.functions.text import null_as_empty
from weirhouse.functions.times import MINUTE_MS, epoch_millis
from weirhouse.operators.collapse import get_earliest_rows
from weirhouse.operators.joins import prefilter_by_keys, skew_join
from weirhouse.operators.ordered import as_of_join
from weirhouse.sources.tables import table_path
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.streaming.logs import stream_files
from weirhouse.streaming.runs import StreamRun, await_queries


def offer_page() -> Column:
    """Return the page a card was ordered from: its `url` without the query string."""
    return null_as_empty(substring_index("url", "?", 1))


class QuickActivationJoin:
    """Streaming interval join that finds transactions within `window_ms` after a card is issued.

    Both bounds are inclusive, and `window_ms` must not exceed one day.

    Either side can arrive arbitrarily late, so rows can never be evicted. A stream-stream join would keep
    them all in state, with each key on a single task. Instead, rows are stored in a table partitioned by day.
    Each micro-batch reads its own and adjacent days, keeps only the rows for its cards and time buckets,
    and uses a skew join so that a hot card can be split across tasks.
    """

    def __init__(
        self, spark: SparkSession, target_dir: str, window_ms: int = 30 * MINUTE_MS
    ):
        event_schema = "card_num string, at timestamp_ntz, amount decimal(12,2), is_issue boolean, day date"
        match_schema = "card_num string, issued_at timestamp_ntz, transaction_ts timestamp_ntz, amount decimal(12,2)"
        self._seen = LakeTable(
            spark,
            f"{target_dir}/seen",
            f"{event_schema}, batch_id bigint",
            ["day", "batch_id"],
        )
        self._matches = LakeTable(
            spark,
            f"{target_dir}/matches",
            f"{match_schema}, batch_id bigint",
            ["batch_id"],
        )
        self.window_ms = window_ms

    def follow(
        self, statuses: DataFrame, transactions: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        issue_events = statuses.where(is_issued()).withColumns(
            {"at": parse_status_time(), "is_issue": lit(True)}
        )
        transaction_events = transactions.withColumns(
            {
                "at": parse_transaction_time(),
                "amount": parse_amount(),
                "is_issue": lit(False),
            }
        )
        events = transaction_events.unionByName(
            issue_events, allowMissingColumns=True
        ).select("card_num", "at", "amount", "is_issue")
        return run.each_batch(events, self._absorb, self._seen.path)

    def read(self) -> DataFrame:
        return self._matches.read().drop("batch_id")

    def _absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write the micro-batch, then the new matches it produces. Replaying the batch overwrites both."""
        write_result = self._seen.replace_batch(
            batch.withColumn("day", to_date("at")), batch_id
        )
        batch_days = {
            date.fromisoformat(day).toordinal()
            for day in write_result.partitions
            if day
        }
        candidate_days = {day + offset for day in batch_days for offset in (-1, 0, 1)}
        partitions = [
            day
            for day in self._seen.partitions()
            if day and date.fromisoformat(day).toordinal() in candidate_days
        ]
        events = self._seen.read_partitions(partitions).withColumn(
            "slot", self._slot("at")
        )
        new_events = events.where(col("batch_id") == batch_id)
        prior_events = events.where(col("batch_id") < batch_id)
        lookup_keys = new_events.withColumn(
            "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
        )
        candidates = new_events.union(
            prefilter_by_keys(
                prior_events,
                lookup_keys,
                ["card_num", "slot"],
                at_most=3 * write_result.rows,
            )
        )

        issues = (
            candidates.where("is_issue")
            .groupBy("card_num", "at")
            .agg(F.min("batch_id").alias("batch_id"))
        )
        is_new = col("batch_id") == batch_id
        new_issue_matches = self._pair_up(
            issues.where(is_new), candidates.where("NOT is_issue")
        )
        new_transaction_matches = self._pair_up(
            issues.where(~is_new), new_events.where("NOT is_issue")
        )
        self._matches.replace_batch(
            new_issue_matches.union(new_transaction_matches), batch_id
        )

    def _slot(self, time_col: str) -> Column:
        return floor(epoch_millis(col(time_col)) / self.window_ms)

    def _pair_up(self, issues: DataFrame, transactions: DataFrame) -> DataFrame:
        """Join on card and window-sized time bucket to avoid comparing each row with its card's full history."""
        time_buckets = explode(array(self._slot("at"), self._slot("at") + 1))
        issues = issues.select(
            "card_num", col("at").alias("issued_at"), time_buckets.alias("slot")
        )
        transactions = transactions.select(
            "card_num", col("at").alias("transaction_ts"), "amount", "slot"
        )
        delay_ms = epoch_millis(col("transaction_ts")) - epoch_millis(col("issued_at"))
        return skew_join(transactions, issues, ["card_num", "slot"]).where(
            delay_ms.between(0, self.window_ms)
        )


def card_activation_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the status and transaction streams to detect cards used within 30 minutes of issuance."""
    statuses, transactions = (
        stream_files(spark, table_path(data_dir, source.table), source.schema)
        for source in (STATUSES, TRANSACTIONS)
    )
    target_dir = target or new_checkpoint_path(spark, "activations")
    activations = QuickActivationJoin(spark, target_dir)
    await_queries(
        activations.follow(
            statuses, transactions, StreamRun.catch_up(f"{target_dir}/checkpoint")
        )
    )
    return activations.read()


def card_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards per offer page that were ordered, received a status, were issued and were used."""
    feed = CardFeed.read(spark, data_dir)
    used_cards = feed.transactions.select(
        "card_num", lit(True).alias("has_spent")
    ).distinct()
    funnel_flags = (
        skew_join(feed.statuses, used_cards, ["card_num"], "left")
        .groupBy("card_num_md5")
        .agg(
            bool_or(is_issued()).alias("is_issued"),
            bool_or(is_issued() & col("has_spent")).alias("is_used"),
        )
    )
    cards = (
        feed.orders.where("card_num_md5 IS NOT NULL")
        .select(offer_page().alias("page"), "card_num_md5")
        .distinct()
    )
    return (
        skew_join(cards, funnel_flags, ["card_num_md5"], "left")
        .groupBy("page")
        .agg(
            count("*").alias("ordered"),
            count("is_issued").alias("with_status"),
            count_if("is_issued").alias("issued"),
            count_if("is_used").alias("used"),
        )
    )


def card_first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions at each card's earliest timestamp, with the number of tied rows."""
    keys = ["card_num", "transaction_ts"]
    transactions = TRANSACTIONS.read(spark, data_dir).withColumn(
        "transaction_ts", parse_transaction_time()
    )
    timestamp_counts = (
        transactions.groupBy(*keys)
        .agg(count("*").alias("tied_rows"))
        .where("transaction_ts IS NOT NULL")
    )
    earliest_timestamps = get_earliest_rows(
        timestamp_counts, ["card_num"], ["transaction_ts"]
    )
    return skew_join(transactions, earliest_timestamps, keys).select(
        *keys, parse_amount().alias("amount"), "tied_rows"
    )


def card_status_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its card's status as of that time, to detect spending on unissued cards."""
    transactions = TRANSACTIONS.read(spark, data_dir).select(
        "card_num", parse_transaction_time().alias("transaction_ts"), "amount"
    )
    statuses = STATUSES.read(spark, data_dir).select(
        "card_num", parse_status_time().alias("status_ts"), "status"
    )
    joined = as_of_join(
        transactions, statuses, ["card_num"], "transaction_ts", "status_ts"
    )
    return joined.select(
        *transactions.columns, "status", "status_ts", is_issued().alias("was_issued")
    )
