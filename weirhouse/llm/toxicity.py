"""Toxicity scoring by fuzzy lexicon matching, with each mention weighted by its context.

The lexicon is a short seed list of insults plus words and stems, in any language, that are associated with toxicity
in labelled texts. The model is a noisy-OR: a mention is abusive with a probability that depends on its term, spelling
and context, and a text is toxic if any mention is. Weights start from the priors below and are fitted to the labels.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from weirhouse.llm.arrays import (
    to_code_points,
    hash_texts,
    extract_nonzero_words,
    dictionary_encode,
    map_code_points,
    find_runs,
    decode_code_points,
)
from weirhouse.llm.batches import Columns, annotate, map_chunks
from weirhouse.llm.fitting import labelled_sample, logistic, minimize
from weirhouse.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon
from weirhouse.plans.lineage import checkpoint_with_metrics

# Seed lexicon of English insults.
INSULTS = (
    "asshole bastard bitch cretin dickhead dumbass fuck fucker idiot imbecile jackass loser moron motherfucker "
    "scum scumbag shithead slut stupid wanker whore"
).split()

# Nearby words which show that a term is aimed at someone, reported or negated, in English, German, French and Spanish.
CONTEXT_CUES = {
    "addressed": "you your yourself dich dir dein toi tu vous usted eres".split(),
    "reported": (
        "called calling calls insult quote quoted said says slur term word wrote "
        "nannte sagte wort dit mot traité dijo llamó palabra"
    ).split(),
    "denied": "never not isn aren kein keine jamais nunca".split(),
}

# Prior log-odds for a seed insult, each edit, each context, and a text without mentions.
PRIOR_WEIGHTS = dict(
    listed=2.0,
    edit=-1.5,
    addressed=1.0,
    reported=-3.0,
    denied=-3.0,
    quoted=-4.0,
    none=-4.0,
)

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}
_LEETSPEAK_SYMBOLS = "@$!*"
_OPEN_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?!\s)|[“„‘«])(?:[^"'“”‘’«»\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"“”«»\n]*?["'“”’»](?!\w)""")
_WINDOW_WORDS = 4
_QUOTE_CHARS = 120
# In a text longer than this many words, a mention is `isolated` if no other exact match is within this distance.
_ISOLATION_WORDS = 150
_STEM_LETTERS = range(3, 9)
# The log-odds by which a stem must explain the labels better than any term it covers.
_STEM_MARGIN = 5.0
# Priors for learned terms: a vocabulary has few of them, and nearly all texts that contain one are toxic.
_EXPECTED_TERMS = 10
_TERM_PRECISION = 0.95
# A term seen in this many distinct contexts is assumed not to have its count inflated by duplicate texts.
_CONTEXT_DIVERSITY_THRESHOLD = 48
_DOC_COUNT_COLUMNS = ("toxic", "clean", "dense_toxic", "dense_clean")


class Mention(NamedTuple):
    """A word at code point offset `start` that matches a term with edit distance `edits`, and its context labels."""

    start: int
    word: str
    term: str
    edits: int
    contexts: list[str]

    @property
    def features(self) -> list[str]:
        """The mention's feature names. Fuzzy matches get separate weights, as an ordinary word may resemble a term.

        Isolation is weighted per term: it suggests benign use of an ambiguous term, but not of a clear insult.
        """
        term_feature = f"near {self.term}" if self.edits else f"term {self.term}"
        spelling_features = (
            [*[f"edit {self.term}"] * self.edits, f"word {self.word}"]
            if self.edits
            else []
        )
        return [
            term_feature,
            *spelling_features,
            *(
                f"isolated {term_feature}" if name == "isolated" else name
                for name in self.contexts
            ),
        ]


def _normalize_letter(character: str) -> int:
    if character in _LEETSPEAK_MAP:
        return ord(_LEETSPEAK_MAP[character])
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _deobfuscate(code_points: np.ndarray) -> np.ndarray:
    """Lowercase, decode leetspeak and zero out word separators. Symbols count as letters only inside a word."""
    letters = map_code_points(code_points, _normalize_letter)
    is_symbol = np.isin(code_points, [*map(ord, _LEETSPEAK_SYMBOLS)], kind="sort")
    starts, ends = find_runs(is_symbol)
    letters[is_symbol] *= np.repeat(
        (letters[starts - 1] != 0) & (letters[ends] != 0), ends - starts
    )
    return letters


def _is_isolated(
    positions: np.ndarray,
    other_positions: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each word position is in a long document and far from all `other_positions` in that document."""
    padded = np.concatenate([[-1], other_positions, [doc_ends.max(initial=0)]])
    before = padded[np.searchsorted(other_positions, positions)]
    after = padded[np.searchsorted(other_positions, positions, "right") + 1]
    none_before = before < np.maximum(doc_starts, positions - _ISOLATION_WORDS)
    none_after = after >= np.minimum(doc_ends, positions + _ISOLATION_WORDS + 1)
    return none_before & none_after & (doc_ends - doc_starts > _ISOLATION_WORDS)


def _find_mentions(texts: pa.Array, lexicon: FuzzyLexicon) -> list[list[Mention]]:
    code_points, offsets = to_code_points(texts, after="\n")
    letters = _deobfuscate(code_points)
    starts, ends = find_runs(letters != 0)
    edits, term_ids = lexicon.match(letters, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    original = decode_code_points(code_points)
    normalized = decode_code_points(letters)
    mentions_by_doc: list[list[Mention]] = [[] for _ in range(len(texts))]
    match_indices = np.flatnonzero(term_ids >= 0)
    doc_indices = np.searchsorted(word_offsets, match_indices, "right") - 1
    isolated_mask = _is_isolated(
        match_indices,
        np.flatnonzero(edits == 0),
        word_offsets[doc_indices],
        word_offsets[doc_indices + 1],
    )
    for word_index, doc_index, is_isolated in zip(
        match_indices.tolist(), doc_indices.tolist(), isolated_mask.tolist()
    ):
        start = int(starts[word_index])
        end = int(ends[word_index])
        if original[start:end].isdigit():
            continue
        first = max(word_index - _WINDOW_WORDS, word_offsets[doc_index])
        last = min(word_index + _WINDOW_WORDS, word_offsets[doc_index + 1] - 1)
        window = set(normalized[starts[first] : ends[last]].split("\0"))
        contexts = [
            name for name, cues in CONTEXT_CUES.items() if not window.isdisjoint(cues)
        ]
        closing_quote = _CLOSE_QUOTE.match(original, end, end + _QUOTE_CHARS)
        if closing_quote and _OPEN_QUOTE.search(
            original, max(start - _QUOTE_CHARS, 0), start
        ):
            contexts.append("quoted")
        if is_isolated:
            contexts.append("isolated")
        term = lexicon.terms[term_ids[word_index]]
        mentions_by_doc[doc_index].append(
            Mention(
                start - int(offsets[doc_index]),
                normalized[start:end],
                term,
                int(edits[word_index]),
                contexts,
            )
        )
    return mentions_by_doc


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier. `weights` maps each mention feature to its log-odds contribution."""

    lexicon: FuzzyLexicon
    weights: dict[str, float]

    @classmethod
    def believing(
        cls,
        insults: Sequence[str] = INSULTS,
        learned_terms: dict[str, float] | None = None,
    ) -> "ToxicityModel":
        """Build an unfitted model from the priors. `learned_terms` maps additional terms to their log-odds."""
        terms = (learned_terms or {}) | dict.fromkeys(insults, PRIOR_WEIGHTS["listed"])
        weights = {
            f"{prefix} {term}": log_odds
            for term, log_odds in terms.items()
            for prefix in ("term", "near")
        }
        weights |= {f"edit {term}": PRIOR_WEIGHTS["edit"] for term in terms}
        return cls(FuzzyLexicon(list(terms)), PRIOR_WEIGHTS | weights)

    def harmless(self, features: list[str]) -> float:
        return 1 - float(
            logistic(sum(self.weights.get(name, 0.0) for name in features))
        )

    def predict(self, texts: pa.Array) -> Columns:
        mentions_by_doc = _find_mentions(texts, self.lexicon)
        clean_probs = [
            math.prod(self.harmless(mention.features) for mention in mentions)
            for mentions in mentions_by_doc
        ]
        return [1 - self.harmless(["none"]) * np.array(clean_probs), mentions_by_doc]


def _count_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """For each word and stem, count the toxic and clean texts that contain it, and those that repeat it densely.

    `settings` is a 64-bit bitmap of contexts. Each toxic text sets one bit, chosen by hashing the words on either
    side of the term's first occurrence. The row with a null term holds the totals over all words.
    """
    code_points, offsets = to_code_points(chunk["text"], after="\n")
    words, starts, _ = extract_nonzero_words(_deobfuscate(code_points))
    vocabulary, word_ids = dictionary_encode(words)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_lengths = np.bincount(doc_indices)
    labels = chunk["label"].to_numpy()
    hashes = hash_texts(vocabulary)[word_ids]
    is_first_word = np.diff(doc_indices, prepend=-1) != 0
    prev_hashes = np.roll(hashes, 1) * ~is_first_word
    next_hashes = np.roll(hashes * ~is_first_word, -1)
    context_bits = (np.uint64(1) << (prev_hashes + 3 * next_hashes) % 64).view(np.int64)

    def aggregate_by_term(term_by_word: pa.Array) -> Columns:
        """Return document counts and the context bitmap for each term, skipping words that map to an empty term."""
        terms, term_ids = dictionary_encode(term_by_word)
        term_doc_keys, first_positions, frequencies = np.unique(
            term_ids[word_ids] << 32 | doc_indices,
            return_index=True,
            return_counts=True,
        )
        is_toxic = labels[doc_indices[first_positions]] == 1
        is_dense = (frequencies - 1) * _ISOLATION_WORDS >= doc_lengths[
            doc_indices[first_positions]
        ]
        masks = (is_toxic, ~is_toxic, is_toxic & is_dense, ~is_toxic & is_dense)
        counts = [
            np.bincount(term_doc_keys[mask] >> 32, minlength=len(terms))
            for mask in masks
        ]
        bitmaps = np.zeros(len(terms), np.int64)
        np.bitwise_or.at(
            bitmaps,
            term_doc_keys[is_toxic] >> 32,
            context_bits[first_positions[is_toxic]],
        )
        return [
            column.take(np.flatnonzero(pc.binary_length(terms)))
            for column in (terms, *counts, bitmaps)
        ]

    yield (word_stats := aggregate_by_term(vocabulary))
    yield [[None], *(count.sum(keepdims=True) for count in word_stats[1:-1]), [0]]
    for stem_length in _STEM_LETTERS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length),
            stem_length + 1,
            STEM_WILDCARD,
        )
        yield aggregate_by_term(
            pc.if_else(pc.greater(pc.utf8_length(vocabulary), stem_length), stems, "")
        )


def _remove_overlapping_terms(evidence: dict[str, float]) -> list[str]:
    """Return non-overlapping terms in descending order of evidence.

    A stem replaces the terms it covers if it outscores each by more than `_STEM_MARGIN`, and is dropped otherwise.
    """
    selected = [term for term in evidence if not term.endswith(STEM_WILDCARD)]
    for stem in sorted(evidence.keys() - selected, key=len, reverse=True):
        covered = {term for term in selected if term[:-1].startswith(stem[:-1])}
        if all(evidence[stem] > evidence[term] + _STEM_MARGIN for term in covered):
            selected = [stem, *(term for term in selected if term not in covered)]
    return sorted(selected, key=lambda term: (-evidence[term], term))


def _find_toxic_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Find words and stems that occur almost only in toxic texts, weighted by the log-odds that this is not chance.

    A stem pools the inflections of a word, each of which may be too rare to be significant. Long texts contain many
    words by chance, so a term is also scored on the texts that repeat it densely. Duplicates of one toxic text would
    make all its words look toxic, so a term with few distinct contexts counts at most once per context.
    """
    schema = ", ".join(
        [
            "term string",
            *(f"{name} long" for name in _DOC_COUNT_COLUMNS),
            "settings long",
        ]
    )
    context_count = bit_count(bit_or("settings")).alias("settings")
    sums = [F.sum(name).alias(name) for name in _DOC_COUNT_COLUMNS]
    counts = (
        map_chunks(sample, schema, _count_terms)
        .groupBy("term")
        .agg(*sums, context_count)
    )
    is_word = ~col("term").endswith(STEM_WILDCARD)
    terms, totals = checkpoint_with_metrics(
        counts,
        words=count_if(is_word),
        **{name: F.max(name) for name in _DOC_COUNT_COLUMNS},
    )
    if not (totals["toxic"] and totals["clean"]):
        return {}

    def score_term(toxic_col: str, clean_col: str) -> Column:
        base_rate = (totals[toxic_col] + 1) / (
            totals[toxic_col] + totals[clean_col] + 2
        )
        toxic_log_ratio = math.log(_TERM_PRECISION / base_rate)
        clean_log_ratio = math.log((1 - _TERM_PRECISION) / (1 - base_rate))
        evidence = col(toxic_col) * toxic_log_ratio + col(clean_col) * clean_log_ratio
        n_duplicates = greatest(col(toxic_col) - col("settings"), lit(0))
        log_odds = evidence - when(
            col("settings") < _CONTEXT_DIVERSITY_THRESHOLD,
            n_duplicates * toxic_log_ratio,
        ).otherwise(0)
        log_odds -= math.log1p(totals["words"] / _EXPECTED_TERMS)
        return when(
            log_odds > 0, struct(evidence.alias("evidence"), log_odds.alias("odds"))
        )

    best_score = greatest(
        score_term("toxic", "clean"), score_term("dense_toxic", "dense_clean")
    )
    candidates = (
        terms.select("term", best_score.alias("case")).dropna().select("term", "case.*")
    )
    top_terms = (
        candidates.orderBy(desc("evidence"), "term")
        .limit(max_terms * (1 + len(_STEM_LETTERS)))
        .collect()
    )
    prior_weights = {
        row.term: min(row.odds - PRIOR_WEIGHTS["listed"], PRIOR_WEIGHTS["listed"])
        for row in top_terms
    }
    return {
        term: prior_weights[term]
        for term in _remove_overlapping_terms(
            {row.term: row.evidence for row in top_terms}
        )[:max_terms]
    }


def _collect_mention_counts(
    sample: DataFrame, lexicon: FuzzyLexicon, max_mentions: int
) -> pa.Table:
    """Collect mention counts per labelled text and feature combination. Every text also gets one `none` row."""

    def count_mentions(chunk: pa.RecordBatch) -> Iterator[Columns]:
        counts: Counter[tuple[int, tuple[str, ...]]] = Counter(
            (doc_index, ("none",)) for doc_index in range(len(chunk))
        )
        for doc_index, mentions in enumerate(_find_mentions(chunk["text"], lexicon)):
            counts.update((doc_index, tuple(mention.features)) for mention in mentions)
        doc_indices, features = map(list, zip(*counts))
        yield [
            chunk["rank"].take(doc_indices),
            chunk["label"].take(doc_indices),
            features,
            list(counts.values()),
        ]

    mention_counts = map_chunks(
        sample,
        "rank long, label int, features array<string>, times long",
        count_mentions,
    )
    table = (
        mention_counts.orderBy(*mention_counts.columns)
        .limit(max_mentions + 1)
        .toArrow()
    )
    if len(table) > max_mentions:
        return table.filter(pc.less(table["rank"], table["rank"][-1]))
    return table


def _fit_weights(
    mentions: pa.Table, prior_weights: dict[str, float], prior_std: float
) -> dict[str, float]:
    """Fit MAP weights under a Gaussian prior with mean `prior_weights` and standard deviation `prior_std`."""
    feature_names, feature_ids = dictionary_encode(
        pc.list_flatten(mentions["features"]).combine_chunks()
    )
    mention_indices = pc.list_parent_indices(mentions["features"]).to_numpy()
    _, first_rows, doc_indices = np.unique(
        mentions["rank"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = mentions["label"].to_numpy()[first_rows] == 1
    counts = mentions["times"].to_numpy()
    prior_mean = np.array(
        [prior_weights.get(name, 0.0) for name in feature_names.to_pylist()]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(mention_indices, weights[feature_ids])
        hazards = np.bincount(doc_indices, counts * np.logaddexp(logits, 0)) + 1e-12
        toxic_probs = -np.expm1(-hazards)
        logit_gradients = (
            np.where(is_toxic, 1 - 1 / toxic_probs, 1)[doc_indices]
            * counts
            * logistic(logits)
        )
        z_scores = (weights - prior_mean) / prior_std
        loss = (
            np.where(is_toxic, -np.log(toxic_probs), hazards).sum()
            + z_scores @ z_scores / 2
        )
        return (
            loss,
            np.bincount(feature_ids, logit_gradients[mention_indices])
            + z_scores / prior_std,
        )

    return prior_weights | dict(
        zip(feature_names.to_pylist(), minimize(objective, prior_mean).tolist())
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    insults: Sequence[str] = INSULTS,
    max_documents: int = 30_000,
    max_terms: int = 1_000,
    max_mentions: int = 500_000,
    prior_std: float = 2.0,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of labelled documents, capped by `max_documents` and `max_mentions`.

    Label 1 is toxic, 0 is clean, and any other value is ignored. Up to `max_terms` learned words and stems are added
    to the lowercase `insults`. If there are no labelled documents, the model uses only the prior weights.
    """
    sample = labelled_sample(documents, labels, label, max_documents, key, text)
    model = ToxicityModel.believing(insults, _find_toxic_terms(sample, max_terms))
    mentions = _collect_mention_counts(sample, model.lexicon, max_mentions)
    return (
        replace(model, weights=_fit_weights(mentions, model.weights, prior_std))
        if len(mentions)
        else model
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and the contributing `mentions` in text order.

    A text without mentions, such as a null or empty one, gets a small baseline score for toxicity that the lexicon
    misses. Identical texts get the same score. No shuffle is required.
    """
    mention_schema = "struct<start: long, word: string, term: string, edits: int, contexts: array<string>>"
    return annotate(
        documents,
        text,
        f"score double, mentions array<{mention_schema}>",
        model.predict,
    )
