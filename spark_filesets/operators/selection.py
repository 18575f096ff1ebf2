"""Select the objects that an operation applies to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from spark_filesets.functions.globs import glob_sql, sql_string_literal
from spark_filesets.operators import rule_trie

# Maximum number of rules inlined as literal predicates, to bound the query plan size. Larger rule sets use a trie.
MAX_LITERAL_RULES = 256


@dataclass(frozen=True)
class Selection:
    """Filter conditions on a manifest, combined with AND.

    ``prefix`` is a literal string. A key must match at least one ``include`` glob, if any are given, and no
    ``exclude`` glob. Size bounds and ``since_ms`` are inclusive; ``until_ms`` is exclusive.
    """

    prefix: str = ""
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    min_size: int | None = None
    max_size: int | None = None
    since_ms: int | None = None
    until_ms: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.include, str) or isinstance(self.exclude, str):
            raise TypeError("include and exclude take lists of globs")

    def sql(self) -> str:
        """Build the SQL predicate, placing conditions that can be pushed down to Parquet before the globs."""
        bounds = {
            "size >=": self.min_size,
            "size <=": self.max_size,
            "mtime_ms >=": self.since_ms,
            "mtime_ms <": self.until_ms,
        }
        conditions = (
            [f"startswith(key, {sql_string_literal(self.prefix)})"]
            if self.prefix
            else []
        )
        conditions += [
            f"{comparison} {int(bound)}"
            for comparison, bound in bounds.items()
            if bound is not None
        ]
        if self.include:
            conditions.append(f"({' OR '.join(map(glob_sql, self.include))})")
        if self.exclude:
            conditions.append(f"NOT ({' OR '.join(map(glob_sql, self.exclude))})")
        return " AND ".join(conditions) or "true"


def match(manifest: DataFrame, **conditions) -> DataFrame:
    """Filter the manifest to the objects that meet the conditions of a :class:`Selection`."""
    return manifest.where(Selection(**conditions).sql())


def match_rules(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``rule_id, key, size`` for every matching pair of saved rule and object, in one manifest scan."""
    if matches_sql := _matching_rules_sql(rules):
        return manifest.selectExpr(
            f"explode({matches_sql}) AS rule", "key", "size"
        ).select("rule.rule_id", "key", "size")
    return rule_trie.selections(manifest, rules).select("rule_id", "key", "size")


def first_rule(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every object's ``key, size``, with the ``rule_id, verb, dst_prefix`` of its first matching rule."""
    if matches_sql := _matching_rules_sql(rules):
        with_rule = manifest.selectExpr(
            "key", "size", f"array_min({matches_sql}) AS rule"
        )
    else:
        first_match = expr("min(struct(rule_id, verb, dst_prefix)) AS rule")
        with_rule = manifest.join(
            rule_trie.selections(manifest, rules).groupBy("key").agg(first_match),
            "key",
            "left",
        )
    return with_rule.select("key", "size", "rule.*")


def _matching_rules_sql(rules: DataFrame) -> str | None:
    """Return SQL for the array of rules that match a row, or None if there are too many rules to inline.

    Literal patterns are compiled once per task. ``array_compact`` keeps codegen from putting them all in one
    method, which would be too large to JIT-compile.
    """
    rule_rows = rules.take(MAX_LITERAL_RULES + 1)
    if len(rule_rows) > MAX_LITERAL_RULES:
        return None
    if not rule_rows:
        return "CAST(array() AS array<struct<rule_id: bigint, verb: string, dst_prefix: string>>)"
    matches_sql = ", ".join(
        f"if({_rule_to_selection(rule).sql()}, {_rule_struct_sql(rule)}, NULL)"
        for rule in rule_rows
    )
    return f"array_compact(array({matches_sql}))"


def _rule_struct_sql(rule: Row) -> str:
    dst_prefix = (
        "string(NULL)"
        if rule.dst_prefix is None
        else sql_string_literal(rule.dst_prefix)
    )
    return f"struct({rule.rule_id}L AS rule_id, {sql_string_literal(rule.verb)} AS verb, {dst_prefix} AS dst_prefix)"


def _rule_to_selection(rule: Row) -> Selection:
    return Selection(
        prefix=rule.prefix or "",
        include=[glob for glob in rule.include_globs or () if glob is not None],
        exclude=[glob for glob in rule.exclude_globs or () if glob is not None],
        min_size=rule.min_size,
        max_size=rule.max_size,
        since_ms=rule.since_ms,
        until_ms=rule.until_ms,
    )
