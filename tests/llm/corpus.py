"""Synthetic texts and DataFrames for the corpus tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirhouse.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ren su no pa li ken ma to".split(),
    "bb": "schü berg ung heit dach zwi ö fer wach gü".split(),
    "cc": "ри ко да мен вос ту ля зем".split(),
}

# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = [
    "key",
    "id",
    "row",
    "node",
    "count",
    "rank",
    "host",
    "lines",
    "_work0",
    "_WORK1",
    "_route",
    "a.b",
]


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!!",
    "x",
    "a b c",
    "A  B\tC",
    "É é \xa0   \x85 \x00 \x1c 😀 日本語 İ",
    "same same same same\nsame same same same\n\n\nsame same same same\r\n",
    "z" * 50_000,
    prose(0, 40_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "aa",
    source: str = "web",
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build edge-case and normal documents with nulls in every column, a duplicate row and id, and extra columns."""
    rows = [(n, text, "aa", "web", 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + n, prose(n + 1, language=lang), lang, "books", 0)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        rows[-1],
        (100, prose(50), "aa", "web", 0),
        (None, prose(51), None, None, None),
        (None,) * 5,
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    )


def collect_ordered_values(
    df: DataFrame, column: str, sort_key: str = "doc_id"
) -> list:
    """Collect a column's values into a list ordered by `sort_key`."""
    return (
        df.select(sort_key, col(column).alias("value"))
        .toArrow()
        .sort_by(sort_key)["value"]
        .to_pylist()
    )


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
