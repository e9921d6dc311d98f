"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of `length` tokens, at `start` in the text and at `offset` in the sequence with index `sequence`."""

    start: int
    length: int
    sequence: int
    offset: int


class SuffixAutomaton:
    """A substring index in which each state represents the substrings that share the same end positions.

    A state's suffix link points to the state of their next shorter suffix.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.sequences = sequences
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state > 0:
                    self._ends[state].add((sequence_index, end))
                    state = self._links[state]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the target of the transition on `token`, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token, in linear time."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Sequence[int], min_length: int, base_offset: int = 0
    ) -> Iterator[Match]:
        """Yield all maximal exact matches of at least `min_length` tokens. The first token is at `base_offset`."""
        for end, (state, max_length) in enumerate(self.matching_statistics(tokens), 1):
            seen_ends: set[tuple[int, int]] = set()
            while (length := min(max_length, self._lengths[state])) >= min_length:
                for sequence_index, stop in self._ends[state] - seen_ends:
                    sequence = self.sequences[sequence_index]
                    if (
                        end == len(tokens)
                        or stop == len(sequence)
                        or sequence[stop] != tokens[end]
                    ):
                        yield Match(
                            base_offset + end - length,
                            length,
                            sequence_index,
                            stop - length,
                        )
                seen_ends = self._ends[state]
                state = self._links[state]
