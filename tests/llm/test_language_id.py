import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_ordered_values, documents, prose
from weirhouse.llm.language_id import fit_language_identifier, identify_language
from weirhouse.llm.queries import language_id
from weirhouse.sources.tables import read_table


def extract_trigrams(text: str) -> list[str]:
    padded = (
        "  "
        + " ".join(
            "".join(char if char.isalpha() else " " for char in text.lower()).split()
        )
        + " "
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def kneser_ney(texts: list[str], trigram: str) -> float:
    """Compute the reference interpolated Kneser-Ney probability of a trigram, from the lowest order up."""
    counts_by_order = [
        Counter(ngram for text in texts for ngram in extract_trigrams(text))
    ]
    for _ in range(2):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    probability = 1 / (len(counts_by_order[0]) + 1)
    for order, counts in enumerate(counts_by_order, 1):
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if successor_counts := [
            count for ngram, count in counts.items() if ngram[:-1] == trigram[-order:-1]
        ]:
            discounted_count = max(counts[trigram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    aa_docs, bb_docs = (
        documents(spark, [prose(n, language=lang) for n in range(80)], lang)
        for lang in ("aa", "bb")
    )
    return fit_language_identifier(aa_docs.union(bb_docs))


def test_cross_entropy_matches_reference_kneser_ney(spark):
    train_texts = [prose(n) for n in range(5)]
    eval_texts = [prose(9, 20), "Unseen, 12 letters!"]
    models = fit_language_identifier(documents(spark, train_texts), order=3).models
    expected = [
        np.mean(
            [
                -math.log2(kneser_ney(train_texts, trigram))
                for trigram in extract_trigrams(text)
            ]
        )
        for text in eval_texts
    ]
    assert models.cross_entropies(pa.array(eval_texts))[0][:, 0] == pytest.approx(
        expected
    )


def test_pruned_model_respects_max_entries_and_stays_normalized(spark):
    models = fit_language_identifier(
        documents(spark, [prose(1, 500)]), order=3, max_entries=300
    ).models
    assert len(models.grams[0].keys) <= 300
    for context in ("ka", " k", "qq"):
        trigrams = np.array(
            [[*map(ord, context + char)] for char in " kalomitrensup?"], np.uint32
        )
        assert models.probabilities(trigrams).sum() == pytest.approx(1)


def test_prunes_ngrams_only_above_max_entries_and_only_from_larger_language(spark):
    texts = [f"{prose(1, 3_000)} xyz", "dach " * 3_000 + "quo"]
    sizes = [
        len(
            {
                trigram[start:]
                for trigram in extract_trigrams(text)
                for start in range(3)
            }
        )
        for text in texts
    ]
    docs = documents(spark, texts[:1], "aa").union(documents(spark, texts[1:], "bb"))

    def get_model_sizes(max_entries: int) -> list[int]:
        return [
            len(table.keys)
            for table in fit_language_identifier(
                docs, order=3, max_entries=max_entries
            ).models.grams
        ]

    assert get_model_sizes(sum(sizes)) == sizes
    larger_size, smaller_size = get_model_sizes(sum(sizes) - 1)
    assert sum(sizes) / 2 < larger_size < sizes[0] and smaller_size == sizes[1]


def test_identifies_known_languages_and_rejects_others(spark, identifier):
    texts = [
        prose(100),
        prose(100, 5, "bb").upper(),
        prose(100, language="cc"),
        None,
        "",
        "42 ́ !",
    ]
    result = identify_language(documents(spark, texts), identifier)
    predictions = collect_ordered_values(result, "lang_pred")
    scores = collect_ordered_values(result, "score")
    assert (
        predictions[:2] == ["aa", "bb"]
        and predictions[2] in ("aa", "bb")
        and predictions[3:] == ["und"] * 3
    )
    assert collect_ordered_values(result, "rejected") == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert min(scores[:2]) > 0.9 and scores[2] < 0.1 and scores[3:] == [0, 0, 0]


def test_prediction_uses_full_text(spark, identifier):
    text = prose(1, 2_000, "bb") + "\n" + prose(2, 30_000)
    assert collect_ordered_values(
        identify_language(documents(spark, [text]), identifier), "lang_pred"
    ) == ["aa"]


def test_ties_break_alphabetically_and_empty_model_rejects_only_texts_without_letters(
    spark,
):
    docs = documents(spark, ["kalo mita", "12"], "zz")
    tied_identifier = fit_language_identifier(
        docs.union(documents(spark, ["kalo mita"], "yy"))
    )
    assert collect_ordered_values(
        identify_language(docs, tied_identifier), "lang_pred"
    ) == ["yy", "und"]
    untrained_result = identify_language(docs, fit_language_identifier(docs.limit(0)))
    assert (
        collect_ordered_values(untrained_result, "lang_pred"),
        collect_ordered_values(untrained_result, "rejected"),
    ) == (["und", "und"], [False, True])


def test_held_out_accuracy(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["medium"], "documents").select(
        "doc_id", "lang"
    )
    rows = (
        language_id(spark, data_dirs["medium"])
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01
