"""Match a manifest against any number of saved rules in one scan, using a trie of the rules' literal prefixes.

A rule can only match keys that start with one of its literal prefixes: its ``prefix``, extended by the leading
literal text of an include glob. The trie is a table with one node per directory, listing the lengths of the prefixes
that end in that directory. Each key is joined to its ancestor nodes and truncated to just those lengths, so it is
only tested against rules whose prefix it has. A rule with an empty literal prefix is tested against every key.

Neither rules nor objects are collected to the driver. The manifest is not shuffled if the trie is small enough to
broadcast. A larger trie takes additional scans: it is traversed once per directory, and objects are then shuffled by
directory and by prefix, rather than once per ancestor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, broadcast, explode, expr, xxhash64

from spark_filesets.functions import keys
from spark_filesets.functions.globs import glob_regex, literal_texts
from spark_filesets.functions.skew import split_join
from spark_filesets.functions.tasks import map_rows
from spark_filesets.workspace import (
    fits_broadcast,
    scratch_table,
    scratch_table_with_metrics,
)

_GLOB_ARRAY_TYPE = "array<struct<text: string, regex: string>>"
_LEAF_BYTES_SQL = "96 + octet_length(to_json(struct(node, start, verb, dst_prefix, includes, excludes)))"
_KEY_PREFIXES_SQL = "explode(transform(filter(lengths, n -> n <= length(key)), n -> left(key, n))) AS start"
# Spark recompiles a non-literal regex whenever its value changes, so run a substring check first.
_GLOB_MATCH_SQL = (
    "exists({}, glob -> contains(key, glob.text) AND key RLIKE glob.regex)"
)
_CONDITIONS = (
    "(size < min_size OR size > max_size OR mtime_ms < since_ms OR mtime_ms >= until_ms) IS NOT TRUE",
    "(size IS NOT NULL OR coalesce(min_size, max_size) IS NULL)",
    "(mtime_ms IS NOT NULL OR coalesce(since_ms, until_ms) IS NULL)",
    f"(size(includes) = 0 OR {_GLOB_MATCH_SQL.format('includes')})",
    f"NOT {_GLOB_MATCH_SQL.format('excludes')}",
)


def selections(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``key, size, rule_id, verb, dst_prefix`` for every matching pair of saved rule and object."""
    matches = find_candidate_rules(manifest, rules).where(" AND ".join(_CONDITIONS))
    return matches.select("key", "size", "rule_id", "verb", "dst_prefix")


def find_candidate_rules(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each object to the rules that have a literal prefix matching its key."""
    inputs = ["prefix", "include_globs", "exclude_globs"]
    output_schema = f"starts array<string>, includes {_GLOB_ARRAY_TYPE}, excludes {_GLOB_ARRAY_TYPE}"
    compiled = map_rows(rules, _compile_rule, inputs, output_schema, drop=inputs)
    leaves, metrics = scratch_table_with_metrics(
        compiled.withColumn("start", explode("starts"))
        .drop("starts")
        .withColumn("node", keys.directory("start")),
        n_bytes=f"coalesce(sum({_LEAF_BYTES_SQL}), 0)",
    )
    nodes = leaves.groupBy("node").agg(expr("collect_set(length(start)) AS lengths"))
    objects = manifest.select("key", "size", "mtime_ms")
    if not fits_broadcast(rules.sparkSession, metrics["n_bytes"]):
        return split_join(
            _prefixes_by_directory(objects, nodes),
            leaves.drop("node"),
            "start",
            spread_by=["key"],
        )
    ancestor_nodes = objects.select("*", _explode_ancestor_nodes("key")).join(
        broadcast(nodes), "node"
    )
    key_prefixes = ancestor_nodes.selectExpr(
        *objects.columns, "node", _KEY_PREFIXES_SQL
    )
    return key_prefixes.join(broadcast(leaves), ["node", "start"]).drop("node")


def _prefixes_by_directory(objects: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per object and key prefix (``start``), for each length listed by its ancestor nodes.

    Directories and nodes are joined on their hashes. A collision only adds prefixes that match no rule.
    """
    directories = scratch_table(
        objects.select(keys.directory().alias("directory")).distinct()
    )
    ancestor_nodes = directories.select(
        "directory", _explode_ancestor_nodes("directory")
    ).selectExpr("xxhash64(directory) AS directory", "xxhash64(node) AS node")
    matched = split_join(
        ancestor_nodes,
        nodes.withColumn("node", xxhash64("node")),
        "node",
        spread_by=["directory"],
    )
    lengths = matched.groupBy("directory").agg(
        expr("array_distinct(flatten(collect_list(lengths))) AS lengths")
    )
    with_directory = objects.withColumn("directory", xxhash64(keys.directory()))
    with_lengths = split_join(
        with_directory, scratch_table(lengths), "directory", spread_by=["key"]
    )
    return with_lengths.selectExpr(*objects.columns, _KEY_PREFIXES_SQL)


def _explode_ancestor_nodes(path_column: str) -> Column:
    return explode(array_prepend(keys.ancestors(path_column), "")).alias("node")


def _compile_rule(
    prefix: str | None, *glob_lists: Sequence[str | None] | None
) -> tuple:
    include, exclude = (
        [glob for glob in globs or () if glob is not None] for globs in glob_lists
    )
    matchers = (
        [(max(literal_texts(glob), key=len), glob_regex(glob)) for glob in globs]
        for globs in (include, exclude)
    )
    return list(_literal_prefixes(prefix or "", include)), *matchers


def _literal_prefixes(prefix: str, include: Sequence[str]) -> Iterator[str]:
    """Yield literal prefixes such that every key the rule can match starts with exactly one of them."""
    heads = [literal_texts(glob)[0] for glob in include] or [""]
    last_prefix = None
    for candidate in sorted(
        max(head, prefix)
        for head in heads
        if head.startswith(prefix) or prefix.startswith(head)
    ):
        if last_prefix is None or not candidate.startswith(last_prefix):
            last_prefix = candidate
            yield candidate
