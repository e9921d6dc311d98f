"""Maintain, export and deduplicate the client table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from weirhouse.functions.text import normalize_text
from weirhouse.functions.times import timestamp_ntz_literal
from weirhouse.operators.components import connected_components
from weirhouse.operators.constraints import find_duplicate_rows
from weirhouse.operators.joins import skew_join
from weirhouse.operators.marks import HighWaterMark
from weirhouse.operators.mutations import upsert
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sales.tables import CLIENTS, current_rows, read_current, read_snapshots
from weirhouse.sources.delimited import CsvFormat
from weirhouse.storage.folders import new_checkpoint_path
from weirhouse.storage.lake import LakeTable
from weirhouse.storage.state import StateTable


class ClientTable:
    """Stores clients keyed by `sk`, each tagged with its action in the last merge, and that merge's `rejected` rows."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.clients = StateTable(
            spark,
            f"{base_path}/clients",
            f"{CLIENTS.schema}, action string, changed_columns string",
        )
        self.rejected = LakeTable(
            spark, f"{base_path}/rejected", f"{CLIENTS.schema}, reason string"
        )

    def merge(self, snapshot: DataFrame) -> DataFrame:
        """Upsert a snapshot, rejecting rows with null or duplicate keys, and return the updated table."""
        incoming = snapshot.select(*CLIENTS.columns)
        null_key_rows = incoming.where("sk IS NULL").withColumn(
            "reason", lit("sk_missing")
        )
        duplicates = (
            find_duplicate_rows(incoming, ["sk"])
            .drop("copies")
            .withColumn("reason", lit("sk_repeated"))
        )
        source = skew_join(
            incoming.where("sk IS NOT NULL"),
            duplicates.select("sk").distinct(),
            ["sk"],
            "left_anti",
        )
        self.rejected.replace(null_key_rows.unionByName(duplicates))
        return self.clients.rewrite(lambda target: upsert(target, source, ["sk"]))


def find_duplicate_groups(clients: DataFrame) -> DataFrame:
    """Group clients that are transitively connected by shared tax ids, email addresses or phone numbers.

    Clients sharing an identifier are linked to the one with the minimum key rather than pairwise, so even a
    very common identifier produces only one edge per client.
    """
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    identifiers = array(
        "inn",
        "ogrn",
        normalize_text(col("email")),
        when(phone_digits.rlike("[1-9]"), phone_digits),
    )
    clients = checkpoint_to_parquet(
        clients.select("sk", identifiers.alias("identifiers"))
    )
    client_identifiers = clients.select(
        "sk", posexplode("identifiers").alias("kind", "value")
    ).where(col("value") != "")
    identifier_groups = client_identifiers.groupBy("kind", "value").agg(
        F.min("sk").alias("hub"), count("*").alias("holders")
    )
    edges = skew_join(
        client_identifiers, identifier_groups.where("holders > 1"), ["kind", "value"]
    ).select("sk", "hub")
    members = connected_components(clients.select("sk"), "sk", edges).toDF(
        "sk", "group_sk"
    )
    group_sizes = members.groupBy("group_sk").agg(count("*").alias("group_size"))
    return skew_join(members, group_sizes, ["group_sk"]).select(
        "sk", "group_sk", "group_size"
    )


def client_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the client table, initializing the table from earlier snapshots if needed."""
    snapshots = read_snapshots(spark, data_dir, CLIENTS)
    latest_upload_ts = timestamp_ntz_literal(
        snapshots.agg(F.max("uploaded_at")).first()[0]
    )
    table = ClientTable(spark, target or new_checkpoint_path(spark, "client_table"))
    if table.clients.latest() is None:
        table.clients.store(
            current_rows(snapshots.where(col("uploaded_at") < latest_upload_ts)).drop(
                "uploaded_at"
            )
        )
    return table.merge(snapshots.where(col("uploaded_at") == latest_upload_ts))


def client_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the client snapshots as CSV, then read back and return the full export.

    `<target>/full` has a header and is overwritten. `<target>/appended` has no header and is loaded
    incrementally with snapshots newer than its high-water mark.
    """
    snapshots = read_snapshots(spark, data_dir, CLIENTS)
    base_path = target or new_checkpoint_path(spark, "client_export")
    full_export = CsvFormat().table(spark, f"{base_path}/full", snapshots.schema)
    incremental_export = CsvFormat(header=False).table(
        spark, f"{base_path}/appended", snapshots.schema
    )
    watermark = HighWaterMark.at(
        "uploaded_at", incremental_export.read().agg(F.max("uploaded_at")).first()[0]
    )
    run_concurrently(
        spark,
        lambda: full_export.replace(snapshots),
        lambda: incremental_export.append(watermark.new_rows(snapshots)),
    )
    return full_export.read()


def client_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each current client with the minimum key and size of its duplicate group (records of the same company)."""
    return find_duplicate_groups(read_current(spark, data_dir, CLIENTS))
