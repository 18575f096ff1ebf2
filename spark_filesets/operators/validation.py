"""Validate a list of changes before any file is modified.

Each change *claims* a set of paths: its destination, the destination's ancestor directories, and its source
if that is in the same root. A conflict is a path with incompatible claims, so a single aggregation finds
all conflicts without comparing changes pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from spark_filesets.errors import UnsafeChangeError
from spark_filesets.functions import keys
from spark_filesets.functions.skew import with_group_totals

_MAX_ERROR_EXAMPLES = 5

_CLAIM_COUNTS = {
    "n_written": "count_if(claim = 'written')",
    "n_entered": "count_if(claim = 'entered')",
    "n_vacated": "count_if(claim = 'vacated')",
    "n_read": "count_if(claim = 'read')",
}

# Conflict name -> (condition that detects it on a path, filter for the claims on that path that cause it).
_CONFLICTS = {
    "shared_destination": ("n_written > 1", "claim = 'written'"),
    "nested_destination": (
        "n_written > 0 AND n_entered > 0",
        "claim IN ('written', 'entered')",
    ),
    "shared_source": ("n_vacated > 1", "claim = 'vacated'"),
    "destination_is_source": (
        "n_written > 0 AND n_vacated + n_read > 0",
        "claim = 'written'",
    ),
}


def _explode_claims(
    changes: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``key, dst_key, source_claim`` into ``path, claim``, with every path ending in ``/``."""
    paths = changes.withColumn("destination", keys.ancestors("concat(dst_key, '/')"))
    return paths.selectExpr(
        *passthrough_columns,
        """inline(array_append(
               transform(coalesce(destination, array()), (path, level) ->
                   named_struct('path', path, 'claim', if(level + 1 = size(destination), 'written', 'entered'))),
               named_struct('path', concat(key, '/'), 'claim', source_claim)))""",
    ).where("claim IS NOT NULL")


def find_conflicts(
    changes: DataFrame, id_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per change and conflict it is involved in, checking each ``group_by`` group separately.

    ``changes`` must have valid ``key, dst_key`` and a ``source_claim`` of ``vacated``, ``read`` or null.
    """
    conflicting_claims = with_group_totals(
        _explode_claims(changes, [id_column, *group_by]),
        [*group_by, "path"],
        spread_by=[id_column],
        having=" OR ".join(f"({condition})" for condition, _ in _CONFLICTS.values()),
        **_CLAIM_COUNTS,
    )
    problem_exprs = ", ".join(
        f"if({condition} AND {claim_filter}, '{name}', NULL)"
        for name, (condition, claim_filter) in _CONFLICTS.items()
    )
    return (
        conflicting_claims.selectExpr(
            id_column, f"explode(array({problem_exprs})) AS problem"
        )
        .where("problem IS NOT NULL")
        .distinct()
    )


def find_request_problems(requests: DataFrame) -> DataFrame:
    """Validate raw requests and return one ``request_id, problem`` row per validation failure.

    Requests with a ``bad_op`` or an ``invalid_key`` are excluded from the conflict checks. Copies target
    another root and are checked against other copies; moves stay within one root and are checked against other moves.
    """
    flagged = requests.withColumns(
        {"key_ok": keys.is_valid(), "dst_key_ok": keys.is_valid("dst_key")}
    ).selectExpr(
        "*",
        "NOT coalesce(op IN ('copy', 'move', 'delete'), false) AS bad_op",
        "NOT key_ok OR (coalesce(op IN ('copy', 'move'), false) AND NOT dst_key_ok) AS invalid_key",
        "if(op = 'move', 'vacated', NULL) AS source_claim",
    )
    malformed = flagged.where("bad_op OR invalid_key").selectExpr(
        "request_id",
        "explode(array(if(bad_op, 'bad_op', NULL), if(invalid_key, 'invalid_key', NULL))) AS problem",
    )
    valid_transfers = flagged.where("op IN ('copy', 'move') AND NOT invalid_key")
    return malformed.where("problem IS NOT NULL").union(
        find_conflicts(valid_transfers, "request_id", ["op"])
    )


def require_safe(changes: DataFrame, op: str, same_root: bool) -> None:
    """Raise :class:`UnsafeChangeError` unless all ``key, dst_key, bytes`` changes are valid and order-independent."""
    removes_source = op in ("move", "delete")
    row_error = when(~keys.is_valid(), "invalid_key")
    if op != "delete":
        row_error = row_error.when(~keys.is_valid("dst_key"), "invalid_key")
    if op == "put":
        row_error = row_error.when(isnull("bytes"), "null_content")
    source_claim = coalesce(
        row_error, lit("vacated" if removes_source else "read" if same_root else None)
    )
    annotated = changes.withColumn("source_claim", source_claim)
    if removes_source and not same_root:
        # No valid key starts with a slash, so this prefix prevents collisions between paths of the two roots.
        annotated = annotated.withColumn("key", expr("concat('/', key)"))
    conflict_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, (condition, _) in _CONFLICTS.items()
    )
    examples = (
        _explode_claims(annotated, [])
        .groupBy("path")
        .agg(
            *(expr(sql).alias(name) for name, sql in _CLAIM_COUNTS.items()),
            expr("bool_or(claim = 'invalid_key') AS invalid_key"),
            expr("bool_or(claim = 'null_content') AS null_content"),
        )
        .selectExpr(
            f"CASE WHEN invalid_key THEN 'invalid_key' WHEN null_content THEN 'null_content' {conflict_cases} END AS problem",
            "substring(path, 1, length(path) - 1) AS path",
        )
        .where("problem IS NOT NULL")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(f"{problem} at {path!r}" for problem, path in examples)
        raise UnsafeChangeError(
            f"nothing was changed, because the list is unsafe: {details}"
        )
