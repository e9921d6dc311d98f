"""Predict whether a card's first spend will be high, using only features of its order."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log1p, struct, when

from weirhouse.cards.activation import offer_page
from weirhouse.cards.feed import CardFeed, aggregate_first_spend, parse_load_date
from weirhouse.functions.logic import null_as_false
from weirhouse.functions.times import parse_wall_time
from weirhouse.operators.collapse import get_earliest_rows
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_with_metrics
from weirhouse.run_times import DEFAULT_TRAINING_END
from weirhouse.storage.folders import new_checkpoint_path


def build_labelled_examples(feed: CardFeed) -> DataFrame:
    """Build one row per ordered card with a transaction: its first order's features and `day`, and the `label`."""
    first_spend_df = aggregate_first_spend(feed.transactions, ["card_num"])
    card_spend_df = skew_join(
        feed.statuses.select("card_num", "card_num_md5"), first_spend_df, ["card_num"]
    )
    earliest_and_highest = F.max(struct(-col("first_ms"), "was_high"))
    labels_df = card_spend_df.groupBy("card_num_md5").agg(
        earliest_and_highest["was_high"].alias("label")
    )

    orders_df = feed.orders.select(
        "card_num_md5",
        parse_load_date().alias("day"),
        offer_page().alias("page"),
        "card_order_dt",
    )
    first_orders_df = get_earliest_rows(
        orders_df.where("day IS NOT NULL"), ["card_num_md5"], ["day"]
    )
    wait_days = datediff("day", parse_wall_time(col("card_order_dt")))
    wait_is_known = null_as_false(wait_days >= 0)
    return first_orders_df.join(labels_df, "card_num_md5").select(
        "card_num_md5",
        "day",
        "page",
        # The log transform keeps outliers, such as an incorrect date years in the past, from distorting the fit.
        when(wait_is_known, log1p(wait_days)).otherwise(0).alias("log_wait"),
        wait_is_known.alias("wait_is_known"),
        "label",
    )


def _with_features(orders_df: DataFrame) -> DataFrame:
    """Add a fixed-size hashed `features` vector, so model size does not depend on the number of distinct pages."""
    hasher = FeatureHasher(
        inputCols=["page", "log_wait", "wait_is_known"],
        outputCol="features",
        numFeatures=2**12,
    )
    return hasher.transform(orders_df)


def train(examples_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to `model_path`, which must not already exist."""
    estimator = LogisticRegression(
        labelCol="target", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        _with_features(examples_df).withColumn("target", col("label").cast("double"))
    )
    model.save(model_path)


def score(orders_df: DataFrame, model_path: str) -> DataFrame:
    """Add the high-spend `probability` predicted by a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_features(orders_df)
    )
    return scored_df.select(
        *orders_df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def card_high_spend_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on the cards before `training_end`, and return the label and predicted probability for the rest.

    If the training set has fewer than two classes, no model is fitted and all cards get the same smoothed probability.
    """
    is_training = col("day") < lit(training_end)
    examples_df, train_counts = checkpoint_with_metrics(
        build_labelled_examples(CardFeed.read(spark, data_dir)),
        all=count_if(is_training),
        high=count_if(is_training & col("label")),
    )
    holdout_df = examples_df.where(~is_training)
    if train_counts["high"] in (0, train_counts["all"]):
        scored_df = holdout_df.withColumn(
            "probability", lit((train_counts["high"] + 1) / (train_counts["all"] + 2))
        )
    else:
        model_path = f"{target or new_checkpoint_path(spark, 'high_spend')}/model"
        train(examples_df.where(is_training), model_path)
        scored_df = score(holdout_df, model_path)
    return scored_df.select("card_num_md5", "label", "probability")
