"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi, Mecca and Merialdo, 2001).

An expression is a sequence of terms: text slots, elements containing an expression, and groups. A term may be
optional or repeated, but there is no alternation. A page is parsed into an expression by collapsing its repeats.
Two expressions are generalised into one by aligning them: a term found on only one side becomes optional, and a
term repeated on either side stays repeated. Every slot has a value, and aligned slots combine their values with ``+``.

Pages can be nested arbitrarily deeply, so expressions are traversed with an explicit stack instead of recursion.
"""

from __future__ import annotations

import itertools
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from typing import Any, NamedTuple

import xxhash

from spark_filesets.llm.markup import END, TEXT

_ROOT = "#page"
_WORD_BITS = 4096
_MIN_INDEXED = 32
_FAN_IN = 64

# Without a class, these tags do not identify an element's role, so they are distinguished by their first child. A short
# run of them may still be unrelated elements, so it is collapsed only when aligned with a repeated term.
_CONTAINER_TAGS = frozenset(("div", "section", "table", "td", "tr"))
_MIN_CONTAINER_RUN = 4
# Composite labels longer than this are replaced by their hash.
_MAX_LABEL_CHARS = 200


class Term(NamedTuple):
    label: str
    terms: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    value: Any = None

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.terms[::-1]

    def fold(self, combine: Callable[[Term, list], Any]) -> Any:
        return fold(self, operator.attrgetter("terms"), combine)

    def slot_values(self) -> list:
        return [term.value for term in self.walk() if term.label == TEXT]

    def around(self, terms: Iterable[Term]) -> Term:
        """Return a copy of this term with ``terms`` as its children."""
        return Term(self.label, tuple(terms), self.optional, self.repeated, self.value)

    def with_values(self, transform: Callable[[Any], Any]) -> Term:
        """Return a copy of this expression with ``transform`` applied to each slot value, in order."""

        def rebuild(term: Term, terms: list[Term]) -> Term:
            return (
                term._replace(value=transform(term.value))
                if term.label == TEXT
                else term.around(terms)
            )

        return self.fold(rebuild)

    def __str__(self) -> str:
        def render(term: Term, rendered_children: list[str]) -> str:
            inner = " ".join(rendered_children)
            body = (
                TEXT
                if term.label == TEXT
                else f"({inner})" if term.is_group else f"{term.label}[{inner}]"
            )
            return body + ("", "?", "+", "*")[term.optional + 2 * term.repeated]

        return self.fold(render)

    def __reduce__(self) -> tuple:
        """Pickle as a flat list, since pickling nested tuples recurses."""
        return _from_flat, (
            [(term.label, len(term.terms), *term[2:]) for term in self.walk()],
        )


def _from_flat(flat: list[tuple]) -> Term:
    stack = []
    for label, n_terms, *fields in reversed(flat):
        stack.append(Term(label, tuple([stack.pop() for _ in range(n_terms)]), *fields))
    return stack[0]


def fold(
    root: Any,
    get_children: Callable[[Any], Iterable],
    combine: Callable[[Any, list], Any],
) -> Any:
    """Fold a tree bottom-up by calling ``combine(node, child_results)`` on each node, and return the root's result."""
    stack = [(root, iter(get_children(root)), [])]
    while True:
        node, remaining, results = stack[-1]
        for child in remaining:
            if grandchildren := get_children(child):
                stack.append((child, iter(grandchildren), []))
                break
            results.append(combine(child, []))
        else:
            stack.pop()
            if not stack:
                return combine(node, results)
            stack[-1][2].append(combine(node, results))


def parse_expression(tokens: Sequence[str]) -> Term:
    """Parse a page's tokens into an expression. Each slot's value holds the indices of the text tokens it covers."""
    labels, levels, n_texts = [], [[]], 0
    for token in tokens:
        if token == TEXT:
            levels[-1].append(Term(TEXT, value=(n_texts,)))
            n_texts += 1
        elif token == END:
            label, terms = labels.pop(), levels.pop()
            if label in _CONTAINER_TAGS and terms:
                label = f"{label}>{_shorten_label(terms[0].label)}"
            levels[-1].append(Term(label, _fold_repeats(terms)))
        else:
            labels.append(token)
            levels.append([])
    return Term(_ROOT, _fold_repeats(levels[0]))


def generalise(known: Term, new: Term) -> Term:
    """Merge two expressions into one that matches everything either of them matches."""

    def align_children(pair: tuple) -> Iterable[tuple]:
        left, right = pair
        return (
            _align(left.terms, right.terms)
            if left and right and (left.terms or right.terms)
            else ()
        )

    def merge(pair: tuple, terms: list[Term]) -> Term:
        left, right = pair
        if not (left and right):
            return (left or right)._replace(optional=True)
        value = left.value + right.value if left.label == TEXT else None
        return Term(
            left.label,
            tuple(terms),
            left.optional or right.optional,
            left.repeated or right.repeated,
            value,
        )

    return fold((known, new), align_children, merge)


def generalise_all(expressions: Iterable[Term]) -> Term:
    """Generalise one or more expressions in order, using a tree reduction to limit traversals of the growing result."""
    pending = []
    for count, expression in enumerate(expressions, 1):
        pending.append(expression)
        while count % _FAN_IN == 0:
            pending[-_FAN_IN:], count = [
                reduce(generalise, pending[-_FAN_IN:])
            ], count // _FAN_IN
    return reduce(generalise, pending)


def index_wrapper(wrapper: Term) -> Term:
    """Return the wrapper with long sibling lists indexed, so :func:`match` can skip terms absent from a page."""

    def rebuild(term: Term, terms: list[Term]) -> Term:
        return term._replace(
            terms=_SiblingIndex(terms) if len(terms) >= _MIN_INDEXED else tuple(terms)
        )

    return wrapper.fold(rebuild)


def match(wrapper: Term | None, page: Term, fill: Callable[[Any, Any], Any]) -> Term:
    """Annotate a page's expression by matching it to the wrapper; terms that match a repeated term become repeated.

    Each slot gets ``fill(page_value, wrapper_value)``, where ``wrapper_value`` is None if no wrapper slot matches.
    Any other term gets the wrapper's value.
    """

    def align_children(pair: tuple) -> Iterable[tuple]:
        template, term = pair
        if not term.terms:
            return ()
        siblings = template.terms if template else ()
        siblings = (
            siblings.bearing_on(term.terms)
            if isinstance(siblings, _SiblingIndex)
            else siblings
        )
        return [
            child_pair for child_pair in _align(siblings, term.terms) if child_pair[1]
        ]

    def annotate(pair: tuple, terms: list[Term]) -> Term:
        template, term = pair
        value = (
            fill(term.value, template and template.value)
            if term.label == TEXT
            else template and template.value
        )
        return Term(
            term.label,
            tuple(terms),
            term.optional,
            term.repeated or bool(template and template.repeated),
            value,
        )

    return fold((wrapper, page), align_children, annotate)


class _SiblingIndex(tuple):
    """A long sequence of terms, each indexed by the rarest label it contains."""

    @cached_property
    def _places(self) -> dict[str, list[int]]:
        positions = {}
        counts = Counter(_ungrouped_labels(self))
        for pos, term in enumerate(self):
            positions.setdefault(
                min(_ungrouped_labels([term]), key=counts.get), []
            ).append(pos)
        return positions

    def bearing_on(self, terms: Sequence[Term]) -> list[Term]:
        """Return the candidates for alignment with ``terms``, plus each one's next sibling to avoid spurious runs."""
        candidates = [
            pos
            for label in set(_ungrouped_labels(terms))
            for pos in self._places.get(label, ())
        ]
        return [
            self[pos]
            for pos in sorted(
                {*candidates, *(pos + 1 for pos in candidates)} - {len(self)}
            )
        ]


def _ungrouped_labels(terms: Iterable[Term]) -> Iterator[str]:
    for term in terms:
        yield from _ungrouped_labels(term.terms) if term.is_group else (term.label,)


def _fold_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse consecutive repeats of a pattern of any length into one repeated term, shortest patterns first."""
    labels, period = [term.label for term in terms], 1
    while 2 * period <= len(terms):
        collapsed, prev_stop = [], 0
        for start, stop in _find_periodic_runs(labels, period):
            repeats = [
                _group(terms[pos : pos + period]) for pos in range(start, stop, period)
            ]
            collapsed += [
                *terms[prev_stop:start],
                _generalise_run(repeats)._replace(repeated=True),
            ]
            prev_stop = stop
        if collapsed:
            terms = collapsed + terms[prev_stop:]
            labels = [term.label for term in terms]
        period += 1
    return tuple(terms)


def _find_periodic_runs(labels: list[str], period: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for the leftmost runs with enough complete repeats of a pattern of length ``period``.

    Checking positions one period apart is enough, since a run's first repeat must contain one of them. Scanning all
    periods therefore takes about n log n steps.
    """
    pos = prev_stop = 0
    while pos + period < len(labels):
        start = end = pos
        while end + period < len(labels) and labels[end] == labels[end + period]:
            end += 1
        while (
            end > pos
            and start > prev_stop
            and labels[start - 1] == labels[start - 1 + period]
        ):
            start -= 1
        for run_start in range(start, end - period + 1):
            n_repeats = (end - run_start) // period + 1
            if n_repeats >= (_MIN_CONTAINER_RUN if ">" in labels[run_start] else 2):
                prev_stop = run_start + n_repeats * period
                yield run_start, prev_stop
                break
        pos = max(prev_stop, end, pos + period)


def _shorten_label(label: str) -> str:
    return (
        label
        if len(label) <= _MAX_LABEL_CHARS
        else xxhash.xxh3_128_hexdigest(label.encode())
    )


def _group(terms: Sequence[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(f"({' '.join(term.label for term in terms)})", tuple(terms))
    )


def _generalise_run(terms: list[Term]) -> Term:
    mid = len(terms) // 2
    return (
        generalise(_generalise_run(terms[:mid]), _generalise_run(terms[mid:]))
        if mid
        else terms[0]
    )


def _align(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences on a longest common subsequence of their labels, pairing unmatched terms with None.

    Terms that never co-occur on a page have no defined order, so terms with a class name that remain unmatched on
    both sides are also paired, at their position in ``right``. Otherwise their values would be split across duplicates.
    """
    if [term.label for term in left] == [term.label for term in right]:
        yield from zip(left, right)
        return
    left, right = _group_by_template(right, left), _group_by_template(left, right)
    shared = {term.label for term in left} & {term.label for term in right}
    left_idx, right_idx = (
        [pos for pos, term in enumerate(side) if term.label in shared]
        for side in (left, right)
    )
    lcs = _common_subsequence(
        [left[i].label for i in left_idx], [right[j].label for j in right_idx]
    )
    in_order = {right_idx[j]: left_idx[i] for i, j in lcs}
    unmatched = {}
    for i in sorted(set(left_idx).difference(in_order.values()), reverse=True):
        if "." in left[i].label:
            unmatched.setdefault(left[i].label, []).append(i)
    moved = {
        j: unmatched[right[j].label].pop()
        for j in right_idx
        if j not in in_order and unmatched.get(right[j].label)
    }
    moved_from, i_next, j_next = set(moved.values()), 0, 0
    for j, i in [*in_order.items(), (len(right), len(left))]:
        yield from (
            (left[pos], None) for pos in range(i_next, i) if pos not in moved_from
        )
        yield from (
            (left[moved[pos]] if pos in moved else None, right[pos])
            for pos in range(j_next, j)
        )
        yield from zip(left[i : i + 1], right[j : j + 1])
        i_next, j_next = i + 1, j + 1


def _common_subsequence(
    left: list[str], right: list[str], i: int = 0, j: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of a longest common subsequence, offset by ``i, j``, in linear space (Hirschberg, 1975)."""
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    yield from ((i + offset, j + offset) for offset in range(n_prefix))
    left, right, i, j = (
        left[n_prefix : len(left) - n_suffix],
        right[n_prefix : len(right) - n_suffix],
        i + n_prefix,
        j + n_prefix,
    )
    if len(right) == 1 and right[0] in left:
        yield i + left.index(right[0]), j
    elif left and (mid := len(right) // 2):
        forward = _lcs_lengths(left, right[:mid])
        backward = _lcs_lengths(left[::-1], right[mid:][::-1])
        split = max(
            range(len(forward)), key=lambda pos: forward[pos] + backward[-1 - pos]
        )
        yield from _common_subsequence(left[:split], right[:mid], i, j)
        yield from _common_subsequence(left[split:], right[mid:], i + split, j + mid)
    yield from (
        (i + len(left) + offset, j + len(right) + offset) for offset in range(n_suffix)
    )


def _common_prefix_length(left: list[str], right: list[str]) -> int:
    mismatches = (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths(left: list[str], right: list[str]) -> list[int]:
    """Return the length of the longest common subsequence of ``right`` and each prefix of ``left``.

    Each dynamic programming row is a bit vector (Crochemore et al., 2001), added word by word with carry propagation.
    """
    increments, carries = [], [0] * len(right)
    for start in range(0, len(left), _WORD_BITS):
        chunk, label_masks = left[start : start + _WORD_BITS], {}
        for bit, label in enumerate(chunk):
            label_masks[label] = label_masks.get(label, 0) | 1 << bit
        row = full_mask = (1 << len(chunk)) - 1
        for j, label in enumerate(right):
            matches = row & label_masks.get(label, 0)
            total = row + matches + carries[j]
            row, carries[j] = (total | (row - matches)) & full_mask, total >> len(chunk)
        increments += [bit == "0" for bit in reversed(f"{row:0{len(chunk)}b}")]
    return list(itertools.accumulate(increments, initial=0))


def _group_by_template(template: Sequence[Term], terms: Sequence[Term]) -> list[Term]:
    """Group and collapse the patterns in ``terms`` that ``template`` repeats, so that the two can be aligned."""
    terms, labels_by_period = list(terms), {}
    for label, period in {
        term.label: len(term.terms) for term in template if term.is_group
    }.items():
        if period not in labels_by_period:
            labels_by_period[period] = {
                _group(terms[pos : pos + period]).label
                for pos in range(len(terms) - period + 1)
            }
        if label not in labels_by_period[period]:
            continue
        start, labels_by_period = 0, {}
        while start + period <= len(terms):
            if (group := _group(terms[start : start + period])).label == label:
                terms[start : start + period] = [group]
            start += 1
    repeated_labels = {term.label for term in template if term.repeated}
    collapsed = []
    for label, run in itertools.groupby(terms, key=lambda term: term.label):
        run = list(run)
        collapsed += (
            [_generalise_run(run)._replace(repeated=True)]
            if label in repeated_labels and len(run) > 1
            else run
        )
    return collapsed
