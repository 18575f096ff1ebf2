"""Licence scanning with a single word-level suffix automaton built from all templates.

Streaming a text through the automaton gives its matching statistics: for each word, the longest sequence ending there
that occurs in a template. Long matches that appear in the same order in the text and a template are chained. A chain
that covers enough of its template is reported as a finding, even with names, numbering or edits between the matches.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spark_filesets.llm.batches import Columns, map_texts
from spark_filesets.llm.licence_templates import TEMPLATES, Template
from spark_filesets.llm.suffix_automaton import SuffixAutomaton
from spark_filesets.llm.words import RaggedArray, split_words, find_true_runs

# Templates of up to this many words are treated as phrases, which must match in full with no gaps.
PHRASE_WORDS = 10

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_RESULT_SCHEMA = """n_words bigint,
    findings array<struct<template int, label string, first_word bigint, n_words bigint, coverage double>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words`` and the ``findings`` in text order for each row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each finding holds the
    ``template`` index, the ``label``, the span ``first_word, n_words`` and the template ``coverage``. Every occurrence
    of a phrase is reported. Longer templates are detected by chaining matches of at least ``min_match`` words, at
    most ``max_gap`` words apart. Where chains overlap, the highest-scoring one is kept, with ties broken by template
    order and then position.

    Null or empty texts have no words and no findings. Duplicate rows are preserved and texts are never truncated.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return map_texts(
        docs,
        _Scanner(templates, min_match, max_gap, min_coverage).scan,
        _RESULT_SCHEMA,
        keep,
    )


class _Span(NamedTuple):
    """The word range ``[start, stop)`` of a text, matching ``covered`` template words ending at ``template_stop``."""

    start: int
    stop: int
    template: int
    template_stop: int
    covered: int


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            _SEPARATORS,
        )
        encoded = words.values.dictionary_encode()
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [template.label for template in templates]
        self._sizes = words.sizes.tolist()
        self._needed = [
            size if size <= PHRASE_WORDS else min_match for size in self._sizes
        ]
        self._shortest = max(min(self._needed, default=1), 1)
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> Columns:
        words = split_words(texts, _SEPARATORS)
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_index, matches in self._matches(words).items():
            phrases = [
                match
                for match in matches
                if self._sizes[match.template] <= PHRASE_WORDS
            ]
            chains = self._chains(
                [
                    match
                    for match in matches
                    if self._sizes[match.template] > PHRASE_WORDS
                ]
            )
            findings[text_index] = [
                (
                    span.template,
                    self._labels[span.template],
                    span.start,
                    span.stop - span.start,
                    self._coverage(span),
                )
                for span in sorted(phrases + self._best_apart(chains))
            ]
        return words.sizes, findings

    def _matches(self, words: RaggedArray) -> dict[int, list[_Span]]:
        """Return the maximal matches that meet the minimum length, keyed by text index. Omit texts with none."""
        matches_by_text: dict[int, dict[tuple, _Span]] = defaultdict(dict)
        for text_index, first_word, tokens in self._stretches(words):
            for stop, (state, max_length) in enumerate(
                self._automaton.matching_statistics(tokens), first_word + 1
            ):
                if max_length < self._shortest:
                    continue
                for template, template_stop, length in self._automaton.occurrences(
                    state, max_length, self._shortest
                ):
                    if length >= self._needed[template]:
                        match_key = (stop - length, template, template_stop - length)
                        matches_by_text[text_index][match_key] = _Span(
                            stop - length, stop, template, template_stop, length
                        )
        return {
            text_index: sorted(matches.values())
            for text_index, matches in matches_by_text.items()
        }

    def _stretches(self, words: RaggedArray) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, word offset and tokens of each run of in-vocabulary words long enough to match.

        Out-of-vocabulary words reset the automaton to its initial state, so they can be skipped.
        """
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        starts, stops = find_true_runs(RaggedArray(tokens >= 0, words.offsets))
        starts, stops = (
            starts[stops - starts >= self._shortest],
            stops[stops - starts >= self._shortest],
        )
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for text_index, first_word, start, stop in np.stack(
            [text_indices, starts - words.offsets[text_indices], starts, stops], 1
        ).tolist():
            yield text_index, first_word, tokens[start:stop].tolist()

    def _chains(self, matches: list[_Span]) -> list[_Span]:
        """Return the highest-coverage chain ending at each match, if it meets the minimum coverage."""
        active_chains: dict[int, list[_Span]] = defaultdict(list)
        chains = []
        for match in matches:
            predecessors = [
                chain
                for chain in active_chains[match.template]
                if match.start - chain.stop <= self._max_gap
            ]
            best = match
            for chain in predecessors:
                gain = min(
                    match.covered,
                    match.stop - chain.stop,
                    match.template_stop - chain.template_stop,
                )
                if gain > 0 and chain.covered + gain > best.covered:
                    best = match._replace(
                        start=chain.start, covered=chain.covered + gain
                    )
            active_chains[match.template] = [*predecessors, best]
            if self._coverage(best) >= self._min_coverage:
                chains.append(best)
        return chains

    def _best_apart(self, chains: list[_Span]) -> list[_Span]:
        """Greedily select the best non-overlapping chains, since related licences share most of their words."""
        selected: list[_Span] = []
        for chain in sorted(
            chains,
            key=lambda span: (
                -span.covered * self._coverage(span),
                span.template,
                span.start,
            ),
        ):
            insert_index = bisect.bisect(selected, chain)
            neighbours = selected[max(insert_index - 1, 0) : insert_index + 1]
            if all(
                other.stop <= chain.start or chain.stop <= other.start
                for other in neighbours
            ):
                selected.insert(insert_index, chain)
        return selected

    def _coverage(self, span: _Span) -> float:
        return span.covered / self._sizes[span.template]
