"""Fuzzy matching against all terms of a lexicon at once, using Levenshtein automata intersected with a trie.

A state is the set of trie nodes reachable from the current prefix, each with its minimum edit distance. States and
transitions are computed lazily and cached in a transition table. All words in a chunk advance through the table
together, one letter at a time. Most words reach the dead state within three or four letters.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from weirhouse.llm.arrays import map_code_points

STEM_WILDCARD = "-"

_DEAD, _START = 0, 1
_OTHER_LETTER = 0
_MAX_STATES = 100_000

_Position = tuple[int, int, int]
"""A trie node, the edit count, and the letter required to complete a pending transposition (0 if none)."""


def edits_allowed(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return (length >= 5) + (length >= 9)


class FuzzyLexicon:
    """Fuzzy term matcher. An edit is an insertion, deletion, substitution or transposition of adjacent letters.

    A term ending in a hyphen is a *stem*: the hyphen is a wildcard that matches one or more letters.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._letters = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted({*"".join(terms)}), 1)
        }
        self._children: list[dict[int, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree, used to prune the intersection.
        self._budgets = [max(map(edits_allowed, terms), default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for letter in term:
                node = self._children[node].setdefault(
                    self._letters[letter], len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
                self._budgets[node] = max(self._budgets[node], edits_allowed(term))
            self._term_at[node] = term_id
        self._endings = {
            node
            for node, term_id in self._term_at.items()
            if self.terms[term_id].endswith(STEM_WILDCARD)
        }
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[_Position, ...]] = []
        self._numbers: dict[tuple[_Position, ...], int] = {}
        self._moves = np.full((64, len(self._letters) + 1), -1, np.int32)
        self._nearest = np.full((64, 2), -1, np.int32)
        self._state_of([])
        self._state_of([(0, 0, 0)])

    def _state_of(self, positions: Iterable[_Position]) -> int:
        """Get or create the state ID for the epsilon closure of `positions`, reached by skipping letters of a term."""
        min_edits: dict[tuple[int, int], int] = {}
        stack = list(positions)
        while stack:
            node, edits, swap_letter = stack.pop()
            if edits < min_edits.get((node, swap_letter), self._budgets[node] + 1):
                min_edits[node, swap_letter] = edits
                if not swap_letter and edits < self._budgets[node]:
                    stack += [
                        (child, edits + 1, 0) for child in self._children[node].values()
                    ]
        state = tuple(
            sorted(
                (node, edits, swap_letter)
                for (node, swap_letter), edits in min_edits.items()
            )
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._moves):
                self._moves = np.vstack([self._moves, np.full_like(self._moves, -1)])
                self._nearest = np.vstack(
                    [self._nearest, np.full_like(self._nearest, -1)]
                )
            completed = [
                (node, edits) for node, edits, swap_letter in state if not swap_letter
            ]
            candidates = [
                (edits, self._term_at[node])
                for node, edits in completed
                if node in self._term_at
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= edits_allowed(self.terms[term_id])
            ]
            self._nearest[state_id] = min(matches, default=-1)
        return state_id

    def _after(self, state: int, letter: int) -> Iterable[_Position]:
        for node, edits, swap_letter in self._states[state]:
            if swap_letter or node in self._endings:
                if swap_letter in (0, letter):
                    yield node, edits, 0
                continue
            for edge_label in self._children[node].keys() & {
                letter,
                self._letters.get(STEM_WILDCARD),
            }:
                yield self._children[node][edge_label], edits, 0
            if edits < self._budgets[node]:
                yield node, edits + 1, 0
                for skipped_letter, child in self._children[node].items():
                    yield child, edits + 1, 0
                    if letter in self._children[child]:
                        yield self._children[child][letter], edits + 1, skipped_letter

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and index of each word's closest term, or -1 for both if no term matches.

        Ties are broken by lexicon order.
        """
        if len(self._states) > _MAX_STATES:
            self._forget()
        letters = map_code_points(
            code_points, lambda letter: self._letters.get(letter, _OTHER_LETTER)
        )
        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            symbols = letters[offsets]
            is_uncached = self._moves[states, symbols] < 0
            for transition in np.unique(
                states[is_uncached].astype(np.int64) << 32 | symbols[is_uncached]
            ).tolist():
                state, letter = divmod(transition, 1 << 32)
                next_state = self._state_of(self._after(state, letter))
                self._moves[state, letter] = next_state
            states = self._moves[states, symbols]
            offsets = offsets + 1
            is_finished = offsets == ends[word_ids]
            final_states[word_ids[is_finished]] = states[is_finished]
            is_active = ~is_finished & (states != _DEAD)
            word_ids = word_ids[is_active]
            offsets = offsets[is_active]
            states = states[is_active]
        edits, term_ids = self._nearest[final_states].T
        return edits, term_ids
