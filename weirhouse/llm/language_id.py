"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and derives the smoothed probabilities (Chen and
Goodman, 1998). Each text is assigned the language with the lowest cross-entropy in bits per character, and is
rejected if even that value is close to what the model gives texts in other languages.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    pmod,
    right,
    sequence,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import (
    to_code_points,
    dictionary_encode,
    lengths_to_offsets,
    map_code_points,
)
from weirhouse.llm.batches import Columns, annotate, map_chunks
from weirhouse.llm.fitting import bounded_sample, logistic
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.lineage import checkpoint_with_metrics

UNDETERMINED = "und"

_SPACE = ord(" ")
_MAX_ORDER = 8
_HASH_FACTORS = np.random.PCG64(0).random_raw(_MAX_ORDER) | np.uint64(1)


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark. Map any other character to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram row ending at each letter and each word end, and the n-gram count per text."""
    code_points, offsets = to_code_points(texts, before=" " * (order - 1), after=" ")
    symbols = map_code_points(code_points, _normalize_character)
    in_word = symbols != _SPACE
    is_target = in_word | np.roll(in_word, 1)
    keep_mask = is_target.copy()
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = keep_mask[-1] = True
    windows = sliding_window_view(symbols[keep_mask], order)
    return windows[is_target[keep_mask][order - 1 :]], np.add.reduceat(
        is_target, offsets[:-1], dtype=np.int64
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols, factor in zip(ngrams.T, _HASH_FACTORS):
        hashes += symbols * factor
    return hashes


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique n-grams and the inverse indices that reconstruct the input."""
    keys, inverse = dictionary_encode(_hash_ngrams(ngrams))
    unique_indices = np.empty(len(keys), np.intp)
    unique_indices[inverse] = np.arange(len(ngrams))
    return ngrams[unique_indices], inverse


@dataclass(frozen=True)
class HashArray:
    """A lookup table from sorted 64-bit keys to numeric values, queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, values, len(unique_keys)))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or zero if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModels:
    """Per-language tables of discounted n-gram probabilities and their sums by context."""

    order: int
    alphabet_size: int
    languages: list[str]
    grams: list[HashArray]
    contexts: list[HashArray]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, with one row per language."""
        if ngrams.shape[1] == 0:
            return np.full((len(self.languages), len(ngrams)), 1 / self.alphabet_size)
        suffixes, inverse = _deduplicate_ngrams(ngrams[:, 1:])
        probs = self.probabilities(suffixes)[:, inverse]
        keys = _hash_ngrams(ngrams)
        context_keys = _hash_ngrams(ngrams[:, :-1])
        for lang_idx, (ngram_probs, context_mass) in enumerate(
            zip(self.grams, self.contexts)
        ):
            probs[lang_idx] = (
                ngram_probs.get(keys)
                + (1 - context_mass.get(context_keys)) * probs[lang_idx]
            )
        return probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-entropy in bits per symbol for each text and language, and each text's symbol count."""
        ngrams, lengths = _extract_ngrams(texts, self.order)
        unique_ngrams, inverse = _deduplicate_ngrams(ngrams)
        non_empty = np.flatnonzero(lengths)
        starts = lengths_to_offsets(lengths)[non_empty]
        entropies = np.zeros((len(texts), len(self.languages)))
        for lang_idx, bits in enumerate(-np.log2(self.probabilities(unique_ngrams))):
            entropies[non_empty, lang_idx] = (
                np.add.reduceat(bits.take(inverse), starts) / lengths[non_empty]
            )
        return entropies, lengths


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute language posteriors, scaling evidence by sqrt(length) because symbols are far from independent."""
    odds = np.exp(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated language models. A text of n symbols is rejected above `limit + slack / sqrt(n)` bits per symbol."""

    models: CharacterModels
    limits: np.ndarray
    slack: float = 0.0
    sharpness: float = 1.0

    def predict(self, texts: pa.Array) -> Columns:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.models.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                ~has_letters,
            ]
        entropies, lengths = self.models.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        sqrt_n = np.sqrt(np.maximum(lengths, 1))
        margin = self.limits[best_idx] + self.slack / sqrt_n - min_entropy
        score = _compute_posteriors(entropies, lengths, self.sharpness).max(
            axis=1
        ) * logistic(self.sharpness * sqrt_n * margin)
        predictions = np.where(
            has_letters, np.array(self.models.languages, object)[best_idx], UNDETERMINED
        )
        return [
            predictions,
            score * has_letters,
            pa.array(min_entropy, mask=~has_letters),
            ~has_letters | (margin < 0),
        ]


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for language, held_out in set(
            zip(chunk["lang"].to_pylist(), chunk["aside"].to_pylist())
        ):
            group_mask = pc.and_(
                pc.equal(chunk["lang"], language), pc.equal(chunk["aside"], held_out)
            )
            ngrams, inverse = _deduplicate_ngrams(
                _extract_ngrams(chunk["text"].filter(group_mask), order)[0]
            )
            strings = np.ascontiguousarray(ngrams).view(f"<U{order}").ravel()
            yield [
                pa.repeat(language, len(ngrams)),
                pa.repeat(held_out, len(ngrams)),
                strings,
                np.bincount(inverse),
            ]

    partial_counts_df = map_chunks(
        labelled_df, "lang string, aside boolean, gram string, seen long", count_chunk
    )
    return partial_counts_df.groupBy("lang", "aside", "gram").agg(
        F.sum("seen").alias("seen")
    )


def _compute_frequency_cutoffs(ngrams_df: DataFrame, max_entries: int) -> DataFrame:
    """Return the minimum frequency to keep (`least`) per language and length. Languages share the budget evenly."""
    # This aggregate is small: n symbols produce fewer than sqrt(2n) distinct frequencies.
    histogram_df = ngrams_df.groupBy("lang", "length", "frequency").agg(
        F.count("*").alias("entries")
    )
    language_window = Window.partitionBy("lang").orderBy(desc("frequency"), "length")
    return (
        histogram_df.withColumn("own", F.sum("entries").over(language_window))
        .withColumn("stored", F.sum("entries").over(Window.orderBy("own", "lang")))
        .where(col("stored") <= max_entries)
        .groupBy("lang", "length")
        .agg(F.min("frequency").alias("least"))
    )


def _compute_discounted_probabilities(
    counts_df: DataFrame, order: int, max_entries: int
) -> DataFrame:
    """Compute discounted Kneser-Ney probabilities for every n-gram order. Lower orders use continuation counts."""
    suffixes_df = counts_df.withColumn(
        "length", explode(sequence(lit(1), lit(order)))
    ).select(
        "lang",
        "length",
        "seen",
        right("gram", "length").alias("gram"),
        expr("right(gram, length + 1) AS longer"),
    )
    weight = when(col("length") == order, F.sum("seen")).otherwise(
        count_distinct("longer")
    )
    ngrams_df = suffixes_df.groupBy("lang", "length", "gram").agg(
        weight.alias("weight"), F.sum("seen").alias("frequency")
    )
    n1, n2 = (count_if(col("weight") == count) for count in (1, 2))
    discounts_df = ngrams_df.groupBy("lang", "length").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    # The size of each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    return (
        ngrams_df.withColumn("total", F.sum("weight").over(context_window))
        .join(
            discounts_df.join(
                _compute_frequency_cutoffs(ngrams_df, max_entries), ["lang", "length"]
            ),
            ["lang", "length"],
        )
        .where(col("frequency") >= col("least"))
        .select(
            "lang",
            "gram",
            ((col("weight") - col("discount")) / col("total")).alias("share"),
        )
    )


def _build_models(
    prob_table: pa.Table, languages: list[str], order: int
) -> CharacterModels:
    prob_table = prob_table.sort_by("gram")
    symbols = (
        np.array(prob_table["gram"].to_pylist(), f"<U{order}")
        .view(np.uint32)
        .reshape(-1, order)
    )
    # Short n-grams are zero-padded, which does not affect the hash. Zeroing the last symbol gives the context.
    contexts = symbols.copy()
    contexts[np.arange(len(symbols)), np.count_nonzero(symbols, axis=1) - 1] = 0
    probs = prob_table["share"].to_numpy()
    row_languages = prob_table["lang"].to_numpy()
    lang_rows = [np.flatnonzero(row_languages == language) for language in languages]
    lookups = [
        [HashArray.of_sums(_hash_ngrams(keys[rows]), probs[rows]) for rows in lang_rows]
        for keys in (symbols, contexts)
    ]
    return CharacterModels(
        order, np.count_nonzero(np.unique(symbols)) + 1, languages, *lookups
    )


def _calibrate(
    models: CharacterModels,
    calibration_models: CharacterModels,
    holdout_df: DataFrame,
    leniency: float,
) -> LanguageIdentifier:
    """Fit the rejection thresholds and sharpness by scoring texts held out from `calibration_models`."""

    def score_texts(texts: pa.Array) -> Columns:
        entropies, lengths = calibration_models.cross_entropies(texts)
        return [entropies.tolist(), lengths]

    scored_df = annotate(
        holdout_df, "text", "entropies array<double>, length long", score_texts
    ).where("length > 0")
    rows = sorted(scored_df.select("lang", "entropies", "length").collect())
    if not rows:
        return LanguageIdentifier(models, np.full(len(models.languages), np.inf))
    labels, entropies, lengths = map(np.array, zip(*rows))
    label_mask = labels[:, None] == np.array(models.languages)

    def median_entropies(masks: np.ndarray, default: float) -> np.ndarray:
        return np.array(
            [
                np.median(bits[mask]) if mask.any() else default
                for bits, mask in zip(entropies.T, masks.T)
            ]
        )

    def log_loss(sharpness: float) -> float:
        return (
            -np.log(
                _compute_posteriors(entropies, lengths, sharpness)[label_mask] + 1e-4
            ).sum()
            + np.log(sharpness) ** 2
        )

    uniform_entropy = np.log2(models.alphabet_size)
    in_language = median_entropies(label_mask, uniform_entropy)
    out_of_language = median_entropies(~label_mask, uniform_entropy)
    sigma = np.sqrt(np.mean((entropies - in_language)[label_mask] ** 2 * lengths))
    thresholds = in_language + leniency * np.maximum(out_of_language - in_language, 0)
    return LanguageIdentifier(
        models, thresholds, 3 * sigma, min(np.geomspace(0.05, 20, 40), key=log_loss)
    )


def fit_language_identifier(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    order: int = 4,
    max_entries: int = 8_000_000,
    max_calibration_texts: int = 2_000,
    leniency: float = 0.7,
) -> LanguageIdentifier:
    """Fit a language identifier on the full text of every row with a non-null text and language.

    All n-grams are counted, and all are stored unless the combined model size would exceed `max_entries`. In that
    case the budget is split evenly across languages, and unused capacity is redistributed. A language that exceeds
    its budget has its rarest n-grams pruned, and their probability mass backs off to lower orders.

    Up to `max_calibration_texts` held-out texts are scored by models trained without them to estimate each model's
    in-language and out-of-language cross-entropy. `leniency` interpolates the rejection threshold from the first
    (0) to the second (1). If there are too few rows for a holdout set, no text is rejected based on entropy.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {_MAX_ORDER}.")
    labelled_df = documents.select(
        col(text).alias("text"), col(language).cast("string").alias("lang")
    ).dropna()
    labelled_df = labelled_df.withColumn("aside", pmod(F.hash("text"), lit(10)) == 0)
    counts_df, metrics = checkpoint_with_metrics(
        _count_ngrams(labelled_df, order), languages=collect_set("lang")
    )
    languages = sorted(metrics["languages"])
    prob_tables = map_concurrently(
        documents.sparkSession,
        lambda df: _compute_discounted_probabilities(df, order, max_entries).toArrow(),
        [counts_df, counts_df.where("NOT aside")],
    )
    models, calibration_models = (
        _build_models(table, languages, order) for table in prob_tables
    )
    holdout_df = bounded_sample(
        labelled_df.where("aside"), xxhash64("text"), max_calibration_texts
    )
    return _calibrate(models, calibration_models, holdout_df, leniency)


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the confidence `score`, `cross_entropy` in bits per symbol, and `rejected`.

    A rejected text still gets its most likely language, with ties broken alphabetically. A text that is null or
    has no letters is labelled `und`, scores 0 and is rejected. If the model has no languages, all texts are `und`,
    and only those without letters are rejected. Does not trigger a shuffle.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return annotate(documents, text, schema, identifier.predict)
