from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, prose
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.sources.tables import create_literal_df


def test_each_stage_produces_expected_output(spark):
    clean_texts = {n: prose(n, 200, ("aa", "bb")[n % 2]) for n in range(90)}
    rows = [
        (n, f"{text}\nRen kalo mita.", ("aa", "bb")[n % 2], f"source{n % 3}", 0)
        for n, text in clean_texts.items()
    ]
    texts_to_drop = [
        prose(0, language="cc"),
        "404",
        prose(100, 20),
        "kalo mita " * 50,
        clean_texts[0],
        clean_texts[2] + " Kalo.",
    ]
    rows += [
        (100 + n, text, None, "source0", 0) for n, text in enumerate(texts_to_drop)
    ]
    docs = create_literal_df(spark, rows, DOCUMENT_SCHEMA)

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            (docs := checkpoint_to_parquet(stage(spark, docs, ""))).collect()
        )
    identified, cleaned, deduplicated, mixed, encoded = outputs
    assert {row.doc_id for row in identified} == {*clean_texts, 102, 103, 104, 105}
    assert {row.doc_id for row in cleaned} == {*clean_texts, 104, 105}
    assert sorted(row[:2] + row[4:] for row in deduplicated) == [
        (n, text, len(text)) for n, text in clean_texts.items()
    ]
    assert Counter(row.source for row in mixed) == {
        "source0": 60,
        "source1": 50,
        "source2": 25,
    }
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in encoded)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name):
    conflicting_columns = [
        "kept",
        "rejected",
        "score",
        "size",
        "copies",
        "ids",
        "extra_5",
    ]
    docs = make_edge_case_documents(spark).withColumns(
        {column: lit("mine") for column in conflicting_columns}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    rows = result.collect()
    assert rows
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in conflicting_columns} == {
            "mine"
        }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_edge_case_documents(spark).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
