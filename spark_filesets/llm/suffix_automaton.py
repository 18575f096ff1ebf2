"""A generalised suffix automaton that accepts every substring of a collection of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton in which each state represents the substrings that share the same end positions.

    A state's suffix link points to the state of their next shorter suffix.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_idx, end)))
        end_positions: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, position in prefixes:
            while state > 0:
                end_positions[state].add(position)
                state = self._links[state]
        self._ends = [frozenset(positions) for positions in end_positions]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the sequence index, end offset and length of each occurrence of a match or one of its suffixes.

        Occurrences shorter than ``min_length`` tokens are skipped.
        """
        seen_positions: frozenset[tuple[int, int]] = frozenset()
        while length >= min_length:
            for sequence_idx, end in self._ends[state] - seen_positions:
                yield sequence_idx, end, length
            seen_positions = self._ends[state]
            state = self._links[state]
            length = self._longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._step_exactly(last_state, token)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._step_exactly(state, token)
        return new_state

    def _step_exactly(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
