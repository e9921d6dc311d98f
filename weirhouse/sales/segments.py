"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, floor, lit, log, log1p

from weirhouse.functions.numbers import zero_if_null
from weirhouse.operators.clustering import assign_clusters
from weirhouse.plans.lineage import checkpoint_with_metrics
from weirhouse.run_times import DEFAULT_NOW
from weirhouse.sales.reports import read_orders_with_revenue


def segment_clients(orders: DataFrame, today: date, num_segments: int = 5) -> DataFrame:
    """Cluster clients on RFM features computed from orders with revenue.

    Order counts and revenue span orders of magnitude, so they are log-transformed. All three features
    are scaled to the same variance so that they carry equal weight.
    """
    profiles = (
        orders.where("client IS NOT NULL")
        .groupBy("client")
        .agg(
            count("*").alias("order_count"),
            zero_if_null(F.sum("earned")).alias("earned"),
            datediff(lit(today), F.max("created_at")).alias("idle_days"),
        )
    )
    # Fixed-point values (thousandths) keep the features and their moments exact regardless of partitioning.
    features = [
        floor(1000 * value)
        for value in (log("order_count"), log1p("earned"), col("idle_days") * 1.0)
    ]
    decimal_features = [feature.cast("decimal(18,0)") for feature in features]
    profiles, moments = checkpoint_with_metrics(
        profiles,
        size=count("*"),
        sums=array(*map(F.sum, decimal_features)),
        squares=array(*[F.sum(x * x) for x in decimal_features]),
    )

    def scale_feature(
        feature: Column, total: Decimal | None, sum_of_squares: Decimal | None
    ) -> Column:
        n_times_stddev = math.sqrt(
            int(sum_of_squares or 0) * moments["size"] - int(total or 0) ** 2
        )
        return floor(
            feature
            * (1000 * moments["size"] / n_times_stddev if n_times_stddev else 0.0)
        )

    scaled_features = map(scale_feature, features, moments["sums"], moments["squares"])
    features_df = profiles.withColumn("features", array(*scaled_features))
    return assign_clusters(features_df, "client", "features", num_segments, "segment")


def client_segments(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_NOW.date()
) -> DataFrame:
    """Assign each client with at least one order to one of five RFM segments."""
    return segment_clients(read_orders_with_revenue(spark, data_dir), today)
