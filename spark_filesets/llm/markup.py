"""Tokenise HTML into a well-nested stream of block start, text and element end tokens."""

from __future__ import annotations

import html
import operator
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

TEXT, END = "#text", "#end"
# Label prefixes for elements that the markup declares as boilerplate (FURNITURE) or main content (ARTICLE), or whose
# class or id suggests boilerplate (SUSPECT). A class or id is only a hint, which the element's content can override.
FURNITURE, ARTICLE, SUSPECT = "!", "*", "?"

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noframes)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings. Eight significant digits already exceed the maximum code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_BLOCKS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# The open elements that each start tag implicitly closes, in addition to <p>.
_ENDED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id words that commonly mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav noscript select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer discussion foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Generic layout and position words, ignored when checking whether a class or id indicates boilerplate.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container global icons inner item left links list main media
    outer page panel posts primary reader right secondary section side site slot stories thread top unit user wrap
    wrapper""".split()
)


class Page(NamedTuple):
    """A page's tokens, plus the text and link character count of each text token, in order."""

    tokens: tuple[str, ...]
    texts: list[str]
    link_chars: list[int]


def read_page(markup: str) -> Page:
    """Tokenise HTML, dropping scripts, styles and comments.

    Entities are decoded, whitespace is collapsed, and inline tags are ignored.
    """
    tokens, texts, link_chars = [], [], []
    open_tags: list[str] = []
    open_counts = defaultdict(int)
    text_buffer, n_link_chars, in_link = [], 0, False
    parts = _TOKEN.split(markup)
    for text, tag, attributes in zip(
        parts[::4], [*parts[2::4], "/p"], [*parts[3::4], ""]
    ):
        if text:
            text_buffer.append(
                html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            n_link_chars += len(text_buffer[-1]) if in_link else 0
        if not tag:
            continue
        is_end_tag = tag[0] == "/"
        tag = tag.lstrip("/").lower()
        label = (
            None
            if is_end_tag
            else _element_label(
                tag, attributes, open_counts["article"] + open_counts["main"] > 0
            )
        )
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            text_buffer.append(" ")
        if not (label or tag in _BLOCKS or open_counts[tag]):
            continue
        if block := " ".join("".join(text_buffer).split()):
            tokens.append(TEXT)
            texts.append(block)
            link_chars.append(min(n_link_chars, len(block)))
        text_buffer = []
        n_link_chars = 0
        in_link = in_link and not is_end_tag
        if is_end_tag:
            n_to_close = (
                operator.indexOf(reversed(open_tags), tag) + 1
                if open_counts[tag]
                else 0
            )
        else:
            n_to_close = _count_implied_end_tags(open_tags, tag)
        for _ in range(n_to_close):
            tokens.append(END)
            open_counts[open_tags.pop()] -= 1
        if not is_end_tag and tag not in _VOID and not attributes.endswith("/"):
            tokens.append(label or tag)
            open_tags.append(tag)
            open_counts[tag] += 1
    tokens += [END] * len(open_tags)
    return Page(tuple(tokens), texts, link_chars)


@lru_cache(maxsize=4096)
def tag_of(label: str) -> str:
    return re.split("[.>]", label.lstrip(FURNITURE + ARTICLE + SUSPECT))[0]


def _count_implied_end_tags(open_tags: list[str], start_tag: str) -> int:
    closable_tags = ("p", *_ENDED_BY.get(start_tag, ())) if start_tag in _BLOCKS else ()
    count = 0
    while count < len(open_tags) and open_tags[-1 - count] in closable_tags:
        count += 1
    return count


@lru_cache(maxsize=4096)
def _element_label(tag: str, attributes: str, in_article: bool) -> str | None:
    """Build a label from an element's prefix, tag and class/id words, or ``None`` if it is inline with no prefix."""
    is_block = tag in _BLOCKS or tag in _BOILERPLATE_TAGS
    if not is_block and (not attributes or tag in _VOID or tag in _DOCUMENT_TAGS):
        return None
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids: they are usually generated from the heading text and do not indicate the element's role.
    class_and_id = (
        attr_values.get("class", "")
        + " "
        + ("" if re.fullmatch("h[1-6]", tag) else attr_values.get("id", ""))
    )
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in class_and_id.split()
    ]
    role = attr_values.get("role", "").lower()
    # Inside an article, a header holds the title and lead rather than the site banner.
    exempt = {"header"} if in_article else set()
    is_hidden = "hidden" in attr_values or _INVISIBLE_STYLE.search(
        attr_values.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS - exempt or role in _BOILERPLATE_ROLES:
        prefix = FURNITURE
    elif {tag, role} & {"article", "main"}:
        prefix = ARTICLE
    else:
        keyword_sets = filter(
            None, (words - _LAYOUT_WORDS - exempt for words in word_sets)
        )
        prefix = (
            SUSPECT
            if is_block and any(words <= _BOILERPLATE_WORDS for words in keyword_sets)
            else ""
        )
    return (
        prefix + ".".join([tag, *sorted(set().union(*word_sets))])
        if is_block or prefix
        else None
    )
