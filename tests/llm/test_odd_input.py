"""Column-adding operators preserve all rows and other columns on edge-case input, and accept an empty DataFrame."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tests.compare import to_sorted_rows
from tests.llm.corpus import make_edge_case_documents
from weirhouse.llm.language_id import fit_language_identifier, identify_language
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.line_quality import fit_line_quality, score_quality
from weirhouse.llm.mixing import plan_mixture
from weirhouse.llm.pieces import decode_pieces, encode_pieces
from weirhouse.llm.quality_rules import apply_quality_rules
from weirhouse.llm.queries import MIXTURE, load_piece_model
from weirhouse.llm.style_tree import extract_main_text
from weirhouse.llm.toxicity import fit_toxicity, score_toxicity
from weirhouse.plans.explain import PlanSummary


def make_edge_case_labels(df: DataFrame) -> DataFrame:
    """Build labels with null, out-of-range, duplicate and conflicting values."""
    label = expr("explode(array(nullif(doc_id % 4, 3), IF(doc_id = 101, 0, NULL)))")
    return df.select("doc_id", label.alias("quality")).withColumn(
        "toxic", col("quality")
    )


OPERATORS = {
    "lang_pred": lambda df: identify_language(df, fit_language_identifier(df)),
    "line_scores": lambda df: score_quality(
        df, fit_line_quality(df, make_edge_case_labels(df))
    ),
    "mentions": lambda df: score_toxicity(
        df, fit_toxicity(df, make_edge_case_labels(df))
    ),
    "kept": apply_quality_rules,
    "decoded": lambda df: decode_pieces(
        encode_pieces(df, load_piece_model()), load_piece_model()
    ),
    "spans": scan_licenses,
    "copies": lambda df: plan_mixture(df, MIXTURE, size="doc_id"),
    "n_chars": lambda df: extract_main_text(
        df.withColumnRenamed("text", "html"), url="source"
    )
    .drop("text")
    .withColumnRenamed("html", "text"),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_other_columns_and_overwrites_output_column(spark, added):
    df = make_edge_case_documents(spark).withColumn(added, lit("stale"))
    result = OPERATORS[added](df)
    other_columns = [name for name in df.columns if name != added]
    assert PlanSummary.of(result).hazards == []
    table = result.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert to_sorted_rows(table.select(other_columns)) == to_sorted_rows(
        df.toArrow().select(other_columns)
    )
    assert table[added].null_count == 0 and "stale" not in table[added].to_pylist()
    if "score" in table.column_names:
        assert all(0 <= score <= 1 for score in table["score"].to_pylist())


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output(spark, added):
    assert (
        OPERATORS[added](make_edge_case_documents(spark).limit(0))
        .select(added)
        .collect()
        == []
    )
