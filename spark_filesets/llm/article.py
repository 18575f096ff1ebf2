"""Select the slots of a page expression that contain the article, using statistics from the host's wrapper.

The wrapper distinguishes page-specific prose from template text and menus, and records each container's typical prose
volume. These statistics determine the article's location and which slots to keep. Markup is trusted only where it is
explicit, and a container with a suspect name is dropped only if there is no evidence that it contains the article.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from spark_filesets.llm.markup import ARTICLE, FURNITURE, SUSPECT, TEXT, tag_of
from spark_filesets.llm.wrappers import Term, fold

_MENU_LINK_SHARE = 0.6
_DOMINANT_SHARE = 0.6
# Given at least this many pages, treat a declared article with less than this share of the prose as a teaser.
_ATTESTING_PAGES, _TEASER_SHARE = 3, 0.2
# Down-weight prose in repeated containers, such as comments and teasers, and boost prose that has a headline.
_RECORD_WEIGHT = 0.25
_HEADLINE_WEIGHT = 3

_CONTAINERS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_RECORDS = frozenset(("article", "div", "li"))
_TEXT_FLOW_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_PARAGRAPHS = frozenset(("blockquote", "p", "pre"))


class Slot(NamedTuple):
    """Statistics for a text slot across the pages that contain it, plus the indices of one page's texts in it."""

    n_pages: int
    mean_chars: float
    link_share: float
    is_template: bool
    texts: tuple[int, ...] = ()

    def __add__(self, other: Slot) -> Slot:
        """Keep the slot seen on more pages when a page treats distinct wrapper slots as repetitions."""
        return max(self, other)

    @property
    def is_prose(self) -> bool:
        return not self.is_template and self.link_share < _MENU_LINK_SHARE

    @property
    def volume(self) -> float:
        return self.mean_chars * self.is_prose


def with_mean_text_volumes(wrapper: Term) -> Term:
    """Annotate each container with its mean prose volume per page, excluding nested containers.

    This lets very short articles be found at the host's usual article position.
    """

    def aggregate_volumes(
        term: Term, child_results: list[tuple[Term, float, int]]
    ) -> tuple[Term, float, int]:
        """Return the new term, its prose outside containers summed over pages, and its maximum slot page count."""
        if term.label == TEXT:
            return term, term.value.n_pages * term.value.volume, term.value.n_pages
        children, totals, page_counts = (
            zip(*child_results) if child_results else ((), (), ())
        )
        term = term.around(children)
        total = sum(totals)
        n_pages = max(page_counts, default=1)
        if tag_of(term.label) in _CONTAINERS:
            return term._replace(value=total / n_pages), 0, n_pages
        return term, 0 if is_marked_furniture(term) else total, n_pages

    return wrapper.fold(aggregate_volumes)[0]


def find_article_text_indices(page: Term) -> list[int]:
    """Return the sorted indices of the article's texts in an expression whose values are slots.

    Boilerplate is removed first. The search starts at the highest-weighted node marked as an article (the first on
    ties), or at the root if the host's prose is mostly elsewhere. It then descends into the container with most of
    the page-specific prose until no container dominates.
    """
    root = _remove_boilerplate(page)
    region = max(
        (node for node in root.walk() if node.label[0] == ARTICLE),
        key=_weight,
        default=root,
    )
    if root.n_pages >= _ATTESTING_PAGES and region.weight < _TEASER_SHARE * root.weight:
        region = root
    headlines = []
    while region.tag != "article" and (dominant := _find_dominant_container(region)):
        headlines += (
            node
            for node in region.parts[: region.parts.index(dominant)]
            if node.has_headline
        )
        region = dominant
    return sorted(
        index for node in (*headlines, region) for index in _iter_prose_indices(node)
    )


def is_marked_furniture(term: Term | _ScoredNode) -> bool:
    return term.label[0] in (FURNITURE, SUSPECT)


def prune_terms(page: Term, should_prune: Callable[[Term], bool]) -> Term:
    return fold(
        page,
        lambda term: [child for child in term.terms if not should_prune(child)],
        Term.around,
    )


class _ScoredNode:
    """A term with statistics aggregated over its subtree.

    ``volume`` measures page-specific, non-link text, and ``unmarked`` is that volume excluding marked boilerplate.
    """

    __slots__ = (
        "term",
        "parts",
        "label",
        "tag",
        "volume",
        "unmarked",
        "n_pages",
        "has_headline",
        "is_headline",
    )

    def __init__(self, term: Term, children: list[_ScoredNode]) -> None:
        self.term = term
        self.parts = children
        self.label = term.label
        self.tag = tag_of(term.label)
        if term.label == TEXT:
            self.volume = self.unmarked = term.value.volume
            self.n_pages = term.value.n_pages
            self.has_headline = False
            self.is_headline = False
            return
        factor = _RECORD_WEIGHT if term.repeated and self.tag in _RECORDS else 1
        self.volume = factor * max(
            sum([child.volume for child in children]), term.value or 0
        )
        self.unmarked = factor * max(
            sum([child.unmarked for child in children]), term.value or 0
        )
        if is_marked_furniture(term):
            self.unmarked = 0
        self.n_pages = max([child.n_pages for child in children], default=0)
        self.has_headline = (
            self.volume > 0
            if self.tag == "h1"
            else any([child.has_headline for child in children])
        )
        self.is_headline = self.tag == "h1" or (
            bool(children) and all([child.is_headline for child in children])
        )

    @property
    def weight(self) -> float:
        return self.volume * (_HEADLINE_WEIGHT if self.has_headline else 1)

    def walk(
        self, should_visit: Callable[[_ScoredNode], bool] | None = None
    ) -> Iterator[_ScoredNode]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += filter(should_visit, node.parts[::-1])


_weight = operator.attrgetter("weight")


def _remove_boilerplate(page: Term) -> _ScoredNode:
    """Drop nodes marked as boilerplate, unless they appear to contain article text.

    A marked container, such as a form or a layout named after its sidebar, is kept if it has more prose than all
    unmarked content and holds either the headline or the page's only paragraphs. A section that only has a suspect
    name is also kept if it is structured like its sibling prose sections.
    """
    root = page.fold(_ScoredNode)

    def contains_article(node: _ScoredNode) -> bool:
        if (
            node.tag not in _CONTAINERS
            or node.is_headline
            or node.volume <= root.unmarked
        ):
            return False
        if node.has_headline or any(
            descendant.tag == "main" for descendant in node.walk()
        ):
            return True
        unmarked_nodes = root.walk(
            lambda child: child.unmarked > 0 and child.tag != "header"
        )
        return (
            node.label[0] == SUSPECT
            and _has_paragraphs(node.parts)
            and not _has_paragraphs(unmarked_nodes)
        )

    def filter_children(parent: _ScoredNode) -> list[_ScoredNode]:
        if parent.unmarked == parent.volume:
            return [child for child in parent.parts if not is_marked_furniture(child)]
        has_prose_sections = any(
            _is_prose_section(child) and child.unmarked for child in parent.parts
        )
        return [
            child
            for child in parent.parts
            if not is_marked_furniture(child)
            or contains_article(child)
            or (
                has_prose_sections
                and child.label[0] == SUSPECT
                and _is_prose_section(child)
            )
        ]

    return fold(
        root,
        filter_children,
        lambda node, children: (
            node if children == node.parts else _ScoredNode(node.term, children)
        ),
    )


def _has_paragraphs(nodes: Iterable[_ScoredNode]) -> bool:
    return any(node.tag in _PARAGRAPHS and node.volume for node in nodes)


def _is_prose_section(node: _ScoredNode) -> bool:
    """Check for a section with direct child paragraphs. Comment and teaser lists nest theirs in containers."""
    return node.tag == "section" and _has_paragraphs(node.parts)


def _find_dominant_container(region: _ScoredNode) -> _ScoredNode | None:
    """Return the dominant child container, or None if there is none or the prose continues in a sibling."""
    best = max(
        (child for child in region.parts if child.tag in _CONTAINERS),
        key=_weight,
        default=None,
    )
    if best is None or (best.tag == "article" and best.has_headline):
        return best
    siblings = [
        child for child in region.parts if child is not best and not child.is_headline
    ]
    if not best.has_headline and any(
        _is_continuation(best, sibling) for sibling in siblings
    ):
        return None
    return (
        best
        if best.weight > _DOMINANT_SHARE * sum(map(_weight, [best, *siblings]))
        else None
    )


def _is_continuation(container: _ScoredNode, sibling: _ScoredNode) -> bool:
    if sibling.term.is_group:
        return any(_is_continuation(container, child) for child in sibling.parts)
    is_similar = (
        sibling.label == container.label or container.tag == sibling.tag == "section"
    )
    return (is_similar or sibling.tag in ("p", "header")) and sibling.volume > 0


def _iter_prose_indices(region: _ScoredNode) -> Iterator[int]:
    """Yield the text indices of a region's prose slots.

    Within a declared article, text in plain, unnamed elements is included even if many articles share it.
    Paragraphs and headings among those elements are included even if they consist entirely of links.
    """
    stack = [(region, region.label[0] == ARTICLE)]
    while stack:
        node, is_plain = stack.pop()
        for child in node.parts:
            slot = child.term.value
            if child.label != TEXT:
                stack.append(
                    (child, is_plain and "." not in child.label and child.tag != "div")
                )
            elif slot.is_prose or (
                is_plain
                and (
                    slot.link_share < _MENU_LINK_SHARE or node.label in _TEXT_FLOW_TAGS
                )
            ):
                yield from slot.texts
