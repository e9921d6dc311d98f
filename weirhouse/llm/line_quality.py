"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

The score of a label sequence sums the weighted features of its good lines and their neighbours, plus the transition
weight `cohesion` for each pair of adjacent lines with the same label (Lafferty et al., 2001). With two labels, each
forward or backward message is a single log-odds value. The features are structural rather than lexical, so one
model works for all languages.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from weirhouse.llm.arrays import (
    to_code_points,
    dictionary_encode,
    lengths_to_offsets,
    offsets_to_parent_indices,
    map_code_points,
    split_words,
)
from weirhouse.llm.batches import Columns, annotate, map_chunks
from weirhouse.llm.fitting import bounded_sample, labelled_sample, logistic, minimize
from weirhouse.plans.lineage import checkpoint_to_parquet

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL = range(7)
_NUM_LINE_FEATURES = len(_CHAR_CLASSES) + 9
_SEGMENT_LINES = 8
_CHAIN_LINES = 50


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _BLANK
    return (
        _STOP
        if character in ".!?。！？"
        else _PAUSE if character in ",;:'\"()-’“”«»、，" else _SYMBOL
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of all non-blank lines, and each text's offset into those arrays."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    non_blank = pc.not_equal(lines, "")
    lines, doc_indices = (
        lines.filter(non_blank),
        pc.list_parent_indices(line_lists).filter(non_blank).to_numpy(),
    )

    def count_per_line(line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, minlength=len(lines))

    code_points, offsets = to_code_points(lines)
    lengths = np.diff(offsets)
    char_line_idx = offsets_to_parent_indices(offsets)
    classes = map_code_points(code_points, _classify_character, np.uint8)
    class_counts = np.bincount(
        char_line_idx * len(_CHAR_CLASSES) + classes,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )
    is_repeated_punct = (
        (code_points[1:] == code_points[:-1])
        & (classes[1:] >= _STOP)
        & (char_line_idx[1:] == char_line_idx[:-1])
    )

    words, word_line_idx = split_words(lines)
    word_counts = count_per_line(word_line_idx)
    line_word_keys = word_line_idx << 32 | dictionary_encode(words)[1]
    _, line_group_ids = dictionary_encode(
        doc_indices << 32 | dictionary_encode(lines)[1]
    )
    ratio_features = [
        *class_counts.reshape(-1, len(_CHAR_CLASSES)).T / lengths,
        count_per_line(char_line_idx[1:][is_repeated_punct]) / lengths,
        count_per_line(word_line_idx[1:][np.diff(line_word_keys) == 0]) / word_counts,
        count_per_line(word_line_idx[1:][np.diff(np.sort(line_word_keys)) == 0])
        / word_counts,
        count_per_line(word_line_idx[pc.utf8_length(words).to_numpy() <= 3])
        / word_counts,
    ]
    structural_features = [
        np.log(lengths) / 8,
        np.log(lengths / word_counts) / 3,
        classes[offsets[:-1]] == _UPPER,
        classes[offsets[1:] - 1] == _STOP,
        np.bincount(line_group_ids)[line_group_ids] > 1,
    ]
    features = np.column_stack([*np.sqrt(ratio_features), *structural_features])
    return (
        features,
        lengths,
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term. A missing neighbour defaults to the line itself."""
    line_idx = np.arange(len(features))
    chain_idx = offsets_to_parent_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[chain_idx])
    next_idx = np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )


def forward_backward(
    scores: np.ndarray, cohesion: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds that each line is good given the lines up to it (forward) and from it on (backward).

    Vectorized across chains. Both results include the line's unary score, so the marginal log-odds are
    `forward + backward - scores`.
    """
    lengths = np.diff(offsets)
    forward, backward = scores.copy(), scores.copy()
    chains = np.arange(len(lengths))
    for step in range(1, lengths.max(initial=0)):
        chains = chains[lengths[chains] > step]
        for log_odds, line_idx, shift in (
            (forward, offsets[chains] + step, -1),
            (backward, offsets[chains + 1] - 1 - step, 1),
        ):
            prev_log_odds = log_odds[line_idx + shift]
            log_odds[line_idx] += np.logaddexp(
                prev_log_odds + cohesion, 0
            ) - np.logaddexp(prev_log_odds, cohesion)
    return forward, backward


def chain_loss(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient. The last parameter is `cohesion`."""
    scores = features @ parameters[:-1]
    cohesion = parameters[-1]
    forward, backward = forward_backward(scores, cohesion, offsets)
    pair_starts = np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
    left = forward[pair_starts]
    right = backward[pair_starts + 1]
    log_partition = (
        np.logaddexp(left, cohesion).sum()
        + np.logaddexp(forward[offsets[1:] - 1], 0).sum()
    )
    agreements = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    expected_agreements = logistic(
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    gradient = np.append(
        (logistic(forward + backward - scores) - labels) @ features,
        expected_agreements - agreements,
    )
    return log_partition - scores @ labels - cohesion * agreements, gradient


@dataclass(frozen=True)
class LineQualityModel:
    centre: np.ndarray
    weights: np.ndarray
    cohesion: float

    def predict(self, texts: pa.Array) -> Columns:
        features, lengths, offsets = _extract_line_features(texts)
        scores = (
            _add_neighbour_features(features - self.centre, offsets) * self.weights
        ).sum(axis=1)
        probs = logistic(sum(forward_backward(scores, self.cohesion, offsets)) - scores)
        weighted_sum, total_length = (
            np.bincount(offsets_to_parent_indices(offsets), values, len(texts))
            for values in (probs * lengths, lengths)
        )
        return [
            weighted_sum / np.maximum(total_length, 1),
            pa.ListArray.from_arrays(offsets, probs),
        ]


def _extract_line_segments(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the line features of labelled texts, with one row per segment of consecutive lines."""
    features, _, offsets = _extract_line_features(chunk["text"])
    doc_indices = offsets_to_parent_indices(offsets)
    line_numbers = np.arange(len(features)) - offsets[doc_indices]
    starts = np.flatnonzero(line_numbers % _SEGMENT_LINES == 0)
    segments = pa.ListArray.from_arrays(
        np.append(starts, len(features)) * _NUM_LINE_FEATURES, features.ravel()
    )
    yield [
        chunk["rank"].take(doc_indices[starts]),
        line_numbers[starts],
        chunk["label"].take(doc_indices[starts]),
        segments,
    ]


def fit_line_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    l2_penalty: float = 0.1,
) -> LineQualityModel:
    """Fit the CRF on at most `max_lines` lines from at most `max_documents` labelled documents, both sampled by hash.

    Lines inherit their document's label: 1 for good, 0 for bad, and any other value is ignored. Whole documents
    contain no label changes, so training chains are built by concatenating short segments from different documents.
    `l2_penalty` is the regularization strength. With no labelled lines, the model predicts 0.5 for every line.
    """
    sample_df = labelled_sample(documents, labels, label, max_documents, key, text)
    segments_df = checkpoint_to_parquet(
        map_chunks(
            sample_df,
            "document long, place long, label int, features array<double>",
            _extract_line_segments,
        )
    )
    train_segments = bounded_sample(
        segments_df, xxhash64("document", "place"), max_lines // _SEGMENT_LINES
    ).toArrow()
    features = (
        pc.list_flatten(train_segments["features"])
        .to_numpy()
        .reshape(-1, _NUM_LINE_FEATURES)
    )
    line_counts = (
        pc.list_value_length(train_segments["features"]).to_numpy()
        // _NUM_LINE_FEATURES
    )
    line_labels = np.repeat(train_segments["label"].to_numpy(), line_counts)
    feature_means = features.sum(axis=0) / max(len(features), 1)
    offsets = np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
    features = _add_neighbour_features(features - feature_means, offsets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = chain_loss(parameters, features, line_labels, offsets)
        return (
            loss + l2_penalty * (parameters @ parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    fitted_parameters = minimize(objective, np.zeros(features.shape[1] + 1))
    return LineQualityModel(
        feature_means, fitted_parameters[:-1], float(fitted_parameters[-1])
    )


def score_quality(
    documents: DataFrame, model: LineQualityModel, text: str = "text"
) -> DataFrame:
    """Add `line_scores`, the probability that each line is good, and `score`, their length-weighted mean.

    Blank lines are skipped. A null or blank text has no lines and scores 0. Each text is scored as a single chain
    regardless of length, and identical texts get identical scores. Does not trigger a shuffle.
    """
    return annotate(
        documents, text, "score double, line_scores array<double>", model.predict
    )
