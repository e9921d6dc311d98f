"""Corpus jobs over a data directory. Each applies one operator to a full table and returns a result per row.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding). Jobs that train a model select a holdout set by id hash
and flag it as `held_out`, so that accuracy can be evaluated on the output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    size,
    sort_array,
)

from weirhouse.llm.columns import split_on_whitespace
from weirhouse.llm.embedding_duplicates import find_embedding_duplicate_groups
from weirhouse.llm.language_id import fit_language_identifier, identify_language
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.line_quality import fit_line_quality, score_quality
from weirhouse.llm.mixing import Mixture, cyclic_weights, plan_mixture
from weirhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from weirhouse.llm.pieces import PieceModel, encode_pieces
from weirhouse.llm.quality_rules import apply_quality_rules
from weirhouse.llm.style_tree import extract_main_text
from weirhouse.llm.toxicity import fit_toxicity, score_toxicity
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sources.tables import read_table

DECISION_THRESHOLD = 0.3
MIXTURE = Mixture(cyclic_weights([5, 2, 1]), scale=1.5, max_rate=2.0)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at `path`, defaulting to `PIECE_MODEL_FILE` under `$TOKENIZER_DIR`."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = _read_documents(spark, data_dir, "lang")
    held_out = _is_held_out(3, 1)
    predictions = identify_language(
        documents, fit_language_identifier(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_line_quality(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = apply_quality_rules(_read_documents(spark, data_dir, "source"))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether decoding the token ids reproduces its text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir), load_piece_model(model_path)
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions or quotes. `score` is its maximum coverage of any license template."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "spans.label")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 75% of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a 1.5x mixture, with source weights cycling through 5, 2 and 1."""
    word_count = size(split_on_whitespace("text")).cast("long")
    sizes = checkpoint_to_parquet(
        _read_documents(spark, data_dir, "source").select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    sampled_size = col("size") * col("copies")
    plan_df = plan_mixture(sizes, MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_size.alias("taken"), "copies"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir),
        resemblance=SimilarityConfig(shingle_words=4, percent=80),
    )
