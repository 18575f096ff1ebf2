"""Translate whole-key glob patterns into SQL predicates and regexes for pruning directory traversal.

``*`` matches any sequence of characters and ``?`` a single character; neither matches ``/``. ``**`` matches any
sequence including ``/``, and ``**/`` may also match the empty string. Everything else is literal, including newlines.
"""

from __future__ import annotations

import re

# "**/*" is equivalent to "**"; a dedicated entry avoids a level of regex backtracking.
_WILDCARDS = {"**/*": ".*", "**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}
_WILDCARD = re.compile(r"(\*\*/\*(?!\*)|\*\*/|\*\*|\*|\?)")


def glob_sql(glob: str, key: str = "key") -> str:
    """Build a SQL predicate for a glob. String checks filter out most keys, and the most common globs need no regex."""
    literals = literal_texts(glob)
    if _wildcard_patterns(glob) == [".*"] and not literals[0]:
        return f"endswith({key}, {sql_string_literal(literals[1])})"
    return f"(contains({key}, {sql_string_literal(max(literals, key=len))}) AND {key} RLIKE {sql_string_literal(glob_regex(glob))})"


def glob_regex(glob: str) -> str:
    """Convert a glob to an anchored Java regex."""
    parts = zip(literal_texts(glob), [*_wildcard_patterns(glob), r"\z"])
    return r"(?s)\A" + "".join(
        _escape_regex(text) + wildcard for text, wildcard in parts
    )


def key_pattern(glob: str) -> str:
    """Convert a glob to a Python regex for use with ``fullmatch`` and ``DOTALL``."""
    return "".join(
        re.escape(text) + wildcard
        for text, wildcard in zip(literal_texts(glob), [*_wildcard_patterns(glob), ""])
    )


def directory_pattern(glob: str) -> str:
    """Build a Python regex for directories (with a trailing ``/``) that may contain keys matching the glob.

    Paths are matched segment by segment up to the first ``**``. After that, any subdirectory matches.
    """
    prefix, globstar, _ = glob.partition("**")
    *parents, last_segment = prefix.split("/")
    subtree_pattern = f"(?:{key_pattern(last_segment)}.*)?" if globstar else ""
    return (
        "".join(f"(?:{key_pattern(parent)}/" for parent in parents)
        + subtree_pattern
        + ")?" * len(parents)
    )


def is_open_ended(glob: str) -> bool:
    """Return whether the glob ends in a recursive wildcard, so that a match still matches with any suffix appended."""
    return _wildcard_patterns(glob)[-1:] == [".*"] and not literal_texts(glob)[-1]


def literal_texts(glob: str) -> list[str]:
    """Return the literal strings before, between and after the wildcards, including empty strings."""
    return _WILDCARD.split(glob)[::2]


def sql_string_literal(text: str) -> str:
    """Encode text as a SQL string, independent of the session's escape settings. Spark folds it to a constant."""
    return f"string(X'{text.encode().hex()}')"


def _wildcard_patterns(glob: str) -> list[str]:
    return [_WILDCARDS[wildcard] for wildcard in _WILDCARD.findall(glob)]


def _escape_regex(text: str) -> str:
    return re.sub("[^A-Za-z0-9/]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)
