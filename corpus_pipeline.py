"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the
last preserves its input schema.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from weirhouse.llm.columns import split_on_whitespace
from weirhouse.llm.language_id import fit_language_identifier, identify_language
from weirhouse.llm.mixing import mix_sources
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.pieces import encode_pieces
from weirhouse.llm.quality_rules import apply_quality_rules
from weirhouse.llm.queries import MIXTURE, load_piece_model
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _run_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with extra columns temporarily renamed, so its output columns cannot overwrite them."""
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus and drop documents that match none of its languages."""
    identifier = fit_language_identifier(docs)
    return _run_preserving_columns(
        docs, lambda df: identify_language(df, identifier).where(~col("rejected"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines, then drop boilerplate-heavy, short or repetitive documents."""
    cleaned_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("long"),
    }
    return _run_preserving_columns(
        docs,
        lambda df: apply_quality_rules(df).where("kept").withColumns(cleaned_columns),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the lowest id in each connected group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    word_count = size(split_on_whitespace("text"))
    return _run_preserving_columns(
        docs, lambda df: mix_sources(df.withColumn("size", word_count), MIXTURE)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode back to the original text."""
    encoded_df = encode_pieces(docs, load_piece_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
