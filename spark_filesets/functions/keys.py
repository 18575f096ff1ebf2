"""Column expressions for object keys. Each takes the name of a string column and runs entirely in the JVM.

A key is the ``/``-separated path of an object relative to its root. Directories include a
trailing ``/``, and the root is the empty string.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit, substring_index, translate

MAX_SEGMENT_BYTES = 255


def is_valid(key: str = "key") -> Column:
    """Check that the key is non-null and has no empty, ``.`` or ``..`` segment. Never returns null."""
    return expr(
        f"{key} IS NOT NULL AND concat('/', {key}, '/') NOT RLIKE '/[.]{{0,2}}/'"
    )


def is_valid_filesystem_key(key: str = "key") -> Column:
    """Check that the key is a legal file system path, with no NUL or overlong segment. Never returns null."""
    return expr(
        f"{key} IS NOT NULL AND NOT contains({key}, chr(0)) AND (octet_length({key}) <= {MAX_SEGMENT_BYTES}"
        f" OR forall(split({key}, '/'), segment -> octet_length(segment) <= {MAX_SEGMENT_BYTES}))"
    )


def top_prefix(key: str = "key") -> Column:
    """Return the top-level prefix including its ``/``, or the empty string for an object directly in the root."""
    return expr(f"substring({key}, 1, instr({key}, '/'))")


def top_prefix_and_total(key: str = "key") -> Column:
    """Explode into two rows, the top-level prefix and ``*``, so that one aggregation also gives the grand total."""
    return explode(array(top_prefix(key), lit("*")))


def name(key: str = "key") -> Column:
    """Return the basename (last segment) of the key."""
    return substring_index(key, "/", -1)


def directory(key: str = "key") -> Column:
    """Return the key up to and including its last ``/``."""
    return expr(
        f"substring({key}, 1, length({key}) - length(substring_index({key}, '/', -1)))"
    )


def parent(path: str = "directory") -> Column:
    """Return the parent directory of an object or directory."""
    return directory(f"substring({path}, 1, length({path}) - 1)")


def depth(path: str = "key") -> Column:
    """Count the ``/`` separators in a key or directory."""
    return expr(f"bigint({_slash_count_sql(path)})")


def ancestors(path: str = "key") -> Column:
    """Return every prefix of the path that ends in ``/``, shortest first. A directory counts as its own ancestor."""
    return expr(
        f"transform(array_repeat('/', {_slash_count_sql(path)}),"
        f" (slash, level) -> concat(substring_index({path}, '/', level + 1), slash))"
    )


def ascii_lower(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def _slash_count_sql(path: str) -> str:
    return f"octet_length({path}) - octet_length(replace({path}, '/', ''))"
