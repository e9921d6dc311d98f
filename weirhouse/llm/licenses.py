"""Licence detection with a word-level suffix automaton built from all licence templates.

Each text is streamed through the automaton, whose matching statistics give its long matches with any template.
Matches that follow each other in both the text and a template are chained, so a notice is still detected with
names filled in, clauses numbered or words changed. Chains that meet the coverage threshold are reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirhouse.llm.arrays import (
    to_code_points,
    extract_nonzero_words,
    dictionary_encode,
    map_code_points,
    find_runs,
)
from weirhouse.llm.batches import Columns, annotate
from weirhouse.llm.license_templates import BASE_PHRASES, OPENING_TEMPLATES, TEMPLATES
from weirhouse.llm.suffix_automaton import Match, SuffixAutomaton

_FINDINGS_SCHEMA = """
    n_words long,
    phrases array<struct<start: long, label: string>>,
    spans array<struct<start: long, end: long, label: string, matched: long, coverage: double>>
"""


class Span(NamedTuple):
    """A word range [`start`, `end`) with `matched` template words. `coverage` is their fraction of the template."""

    start: int
    end: int
    label: str
    matched: int
    coverage: float


def _normalize_character(character: str) -> int:
    if not character.isascii():
        return ord(character)
    return ord(character.lower()) if character.isalnum() else 0


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return a flat array of words with each text's offset into it."""
    code_points, offsets = to_code_points(texts, after=" ")
    words, starts, _ = extract_nonzero_words(
        map_code_points(code_points, _normalize_character)
    )
    return words, np.searchsorted(starts, offsets)


class LicenseScanner:
    """Scan texts for `templates` and `phrases`, both given as (label, text) pairs.

    A match needs at least `min_match` words, and chained matches may be up to `max_gap` words apart. A chain must
    cover at least `min_coverage` of its template. Templates shorter than `loose_words` words must match in full,
    because licence names can differ by a single word. `openings` are matched like templates, but their coverage is
    reported relative to the longest text with the same label.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.7,
        loose_words: int = 15,
        openings: Sequence[tuple[str, str]] = OPENING_TEMPLATES,
    ):
        self.min_match, self.max_gap = min_match, max_gap
        self.min_coverage = min_coverage
        self.loose_words = loose_words
        openings = [opening for opening in openings if opening[0] in dict(templates)]
        self._labels, patterns = zip(*phrases, *templates, *openings)
        self._n_phrases = len(phrases)
        words, offsets = _words(pa.array(patterns))
        if min_match < 2 or np.diff(offsets).min() < min_match:
            raise ValueError(
                "`min_match` must be two or more, and no template or phrase may have fewer words."
            )
        lengths = np.diff(offsets)
        labels = np.array(self._labels)
        self._whole_sizes = lengths[: len(phrases) + len(templates)].tolist()
        self._whole_sizes += [
            int(lengths[labels == label].max()) for label, _ in openings
        ]
        self._vocabulary, tokens = dictionary_encode(words)
        self._known_pairs = np.unique(tokens[:-1] << 32 | tokens[1:])
        self._automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in pairwise(offsets)]
        )

    def _matches(self, words: pa.Array, offsets: np.ndarray) -> dict[int, list[Match]]:
        """Return each text's maximal matches of at least `min_match` words. Only runs of known bigrams can match."""
        tokens = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        bigram_mask = np.append((tokens[:-1] >= 0) & (tokens[1:] >= 0), False)
        candidates = np.flatnonzero(bigram_mask)
        bigram_mask[candidates] = np.isin(
            tokens[candidates] << 32 | tokens[candidates + 1], self._known_pairs
        )
        bigram_mask[offsets - 1] = False
        run_starts, run_ends = find_runs(bigram_mask)
        is_long_enough = run_ends - run_starts + 1 >= self.min_match
        matches = defaultdict(list)
        for start, end in zip(
            run_starts[is_long_enough].tolist(), run_ends[is_long_enough].tolist()
        ):
            text_idx = int(np.searchsorted(offsets, start, "right")) - 1
            run = tokens[start : end + 1].tolist()
            matches[text_idx] += self._automaton.maximal_matches(
                run, self.min_match, start - int(offsets[text_idx])
            )
        return matches

    def _chains(self, matches: list[Match]) -> Iterator[Span]:
        """Yield the best chain ending at each match, if it meets the coverage threshold."""
        open_chains: dict[int, list[tuple[Match, int, int]]] = defaultdict(list)
        for match in sorted(matches):
            chains = open_chains[match.sequence]
            chains[:] = [
                chain
                for chain in chains
                if match.start - chain[0].start - chain[0].length <= self.max_gap
            ]
            matched, start = match.length, match.start
            for prev, prev_matched, chain_start in chains:
                gaps = (
                    match.start - prev.start - prev.length,
                    match.offset - prev.offset - prev.length,
                )
                gain = match.length + min(*gaps, 0)
                if gain > 0 and max(gaps) <= self.max_gap:
                    matched, start = max(
                        (matched, start), (prev_matched + gain, chain_start)
                    )
            chains.append((match, matched, start))
            template_length = len(self._automaton.sequences[match.sequence])
            if matched >= template_length * (
                self.min_coverage if template_length >= self.loose_words else 1
            ):
                coverage = matched / self._whole_sizes[match.sequence]
                yield Span(
                    start,
                    match.start + match.length,
                    self._labels[match.sequence],
                    matched,
                    coverage,
                )

    def _spans(self, matches: list[Match]) -> list[Span]:
        """Select non-overlapping spans, highest score first, since licences share much of their wording."""
        covered_positions: set[int] = set()
        spans = []
        for span in sorted(
            self._chains(matches),
            key=lambda span: (-span.matched * span.coverage, span),
        ):
            if covered_positions.isdisjoint(range(span.start, span.end)):
                covered_positions.update(range(span.start, span.end))
                spans.append(span)
        return sorted(spans)

    def _phrases(self, matches: list[Match]) -> list[tuple[int, str]]:
        full_matches = (
            match
            for match in matches
            if match.length == len(self._automaton.sequences[match.sequence])
        )
        phrase_matches = (
            match for match in full_matches if match.sequence < self._n_phrases
        )
        return sorted(
            (match.start, self._labels[match.sequence]) for match in phrase_matches
        )

    def scan(self, texts: pa.Array) -> Columns:
        words, offsets = _words(texts)
        matches_by_text = self._matches(words, offsets)
        matches = [matches_by_text[text_idx] for text_idx in range(len(texts))]
        return [
            np.diff(offsets),
            list(map(self._phrases, matches)),
            list(map(self._spans, matches)),
        ]


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `phrases` (all exact phrase matches) and `spans` (template matches with enough coverage).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Word positions are
    zero-based, and both lists are sorted by position. A null or empty text has no words and empty lists. Ties
    between overlapping spans go to the earlier span. Does not trigger a shuffle.
    """
    return annotate(
        documents, text, _FINDINGS_SCHEMA, (scanner or LicenseScanner()).scan
    )
