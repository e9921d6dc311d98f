from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import collect_ordered_values, documents, prose
from weirhouse.llm.fitting import logistic
from weirhouse.llm.line_quality import (
    chain_loss,
    fit_line_quality,
    forward_backward,
    score_quality,
)
from weirhouse.llm.queries import quality_classifier
from weirhouse.sources.tables import read_table

OFFSETS = np.array([0, 1, 7, 10])


def junk(seed: int, words: int = 80) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, words).replace(" ", "$$$ ")


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(size=10) * 2
    transition_weight = 1.3
    marginals = logistic(
        sum(forward_backward(scores, transition_weight, OFFSETS)) - scores
    )
    for start, end in pairwise(OFFSETS):
        label_sequences = np.array(list(product((0, 1), repeat=end - start)))
        weights = np.exp(
            label_sequences @ scores[start:end]
            + transition_weight * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        assert marginals[start:end] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )


def test_likelihoods_sum_to_one_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(10, 3))
    labels = rng.integers(2, size=10)
    parameters = rng.normal(size=4)
    losses = [
        chain_loss(parameters, features, np.array(sequence), OFFSETS)[0]
        for sequence in product((0, 1), repeat=10)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)
    loss, gradient = chain_loss(parameters, features, labels, OFFSETS)
    numerical_gradient = [
        (chain_loss(parameters + 1e-6 * axis, features, labels, OFFSETS)[0] - loss)
        / 1e-6
        for axis in np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_scores_each_line_and_weights_document_score_by_line_length(spark):
    train_docs = documents(spark, [(junk, prose)[n % 2](n, 150) for n in range(80)])
    model = fit_line_quality(
        train_docs, train_docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    clean_text = prose(100, 90)
    corrupted_text = junk(101, 30)
    result = score_quality(
        documents(spark, [f"{clean_text}\n\n{corrupted_text}", None, " \n"]), model
    )
    assert [
        [round(score) for score in line_scores]
        for line_scores in collect_ordered_values(result, "line_scores")
    ] == [[1, 1, 1, 0], [], []]
    assert collect_ordered_values(result, "score") == pytest.approx(
        [len(clean_text) / len(clean_text + corrupted_text), 0, 0], abs=0.05
    )


def test_held_out_accuracy(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["medium"], "labels")
    rows = (
        quality_classifier(spark, data_dirs["medium"])
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
