"""Compare the manifests of a source and its replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, isnotnull, lit

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.workspace import checkpoint

COMPARE_MODES = ("size", "mtime", "checksum")
PLAN_COLUMNS = ("key", "action", "reason", "src_size", "dst_size")

# The first matching condition takes precedence. A null size or digest never counts as equal.
_REASON_SQL = """CASE
    WHEN NOT in_dst THEN 'missing'
    WHEN NOT in_src THEN 'extra'
    WHEN (src_size = dst_size) IS NOT TRUE THEN 'size'
    WHEN compare = 'mtime' AND src_mtime_ms > dst_mtime_ms THEN 'mtime'
    WHEN compare = 'checksum' AND (src_sha256 IS NULL OR dst_sha256 IS NULL) THEN 'no_digest'
    WHEN compare = 'checksum' AND src_sha256 <> dst_sha256 THEN 'checksum'
    ELSE 'same' END"""

_ACTION_SQL = """CASE reason
    WHEN 'missing' THEN 'create' WHEN 'extra' THEN '{for_extra}' WHEN 'no_digest' THEN 'error' WHEN 'same' THEN 'skip'
    ELSE 'update' END"""


def check_mode(compare: str) -> None:
    if compare not in COMPARE_MODES:
        raise ValueError(
            f"compare must be one of {', '.join(COMPARE_MODES)}, not {compare!r}"
        )


def join_manifests(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Full outer join the manifests on ``key``, with per-side columns such as ``in_src`` and ``src_size``."""

    def alias_columns(manifest: DataFrame, side: str) -> DataFrame:
        sha256 = "sha256" if "sha256" in manifest.columns else "string(NULL)"
        return manifest.selectExpr(
            "key",
            f"true AS in_{side}",
            f"size AS {side}_size",
            f"mtime_ms AS {side}_mtime_ms",
            f"{sha256} AS {side}_sha256",
        )

    joined = alias_columns(src, "src").join(alias_columns(dst, "dst"), "key", "full")
    return joined.withColumns(
        {"in_src": isnotnull("in_src"), "in_dst": isnotnull("in_dst")}
    )


def with_sync_actions(joined: DataFrame, compare: Column, delete: bool) -> DataFrame:
    """Add ``compare``, ``reason`` and ``action`` columns to the output of :func:`join_manifests`."""
    return (
        joined.withColumn("compare", compare)
        .withColumn("reason", expr(_REASON_SQL))
        .withColumn(
            "action", expr(_ACTION_SQL.format(for_extra="delete" if delete else "skip"))
        )
    )


def sync_plan(
    src: DataFrame, dst: DataFrame, compare: str = "mtime", delete: bool = False
) -> DataFrame:
    """Assign a ``create``, ``update``, ``delete`` or ``skip`` action to every key in either manifest.

    A size mismatch always triggers an update. In addition, ``mtime`` mode updates when the source is strictly
    newer, and ``checksum`` mode when the digests differ. In that mode, a missing digest yields the ``error`` action.
    """
    check_mode(compare)
    return with_sync_actions(join_manifests(src, dst), lit(compare), delete).select(
        *PLAN_COLUMNS
    )


def plans_by_mode(
    src: DataFrame,
    dst: DataFrame,
    modes: Sequence[str] = COMPARE_MODES,
    delete: bool = False,
) -> DataFrame:
    """Build sync plans for several modes from a single join. The ``compare`` column identifies the mode."""
    for mode in modes:
        check_mode(mode)
    return with_sync_actions(
        join_manifests(src, dst), explode(lit(list(modes))), delete
    ).select("compare", *PLAN_COLUMNS)


def plan_totals(plan: DataFrame) -> DataFrame:
    """Count objects and bytes per action, for each top-level prefix and for the entire collection (``*``)."""
    return (
        plan.select(
            keys.top_prefix_and_total().alias("prefix"),
            "action",
            "src_size",
            "dst_size",
        )
        .groupBy("prefix", "action")
        .agg(
            count("*").alias("n_objects"),
            expr("sum(coalesce(src_size, dst_size)) AS n_bytes"),
        )
    )


def pending_copies(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Return a manifest of the source objects that a sync by modification time would copy."""
    plan = with_sync_actions(join_manifests(src, dst), lit("mtime"), delete=False)
    return plan.where("in_src AND reason <> 'same'").selectExpr(
        "key", "src_size AS size", "src_mtime_ms AS mtime_ms"
    )


def detect_renames(src: DataFrame, dst: DataFrame) -> DataFrame:
    """For each key missing from the replica, decide whether to ``copy`` it or ``move`` it from ``from_key``.

    A replica-only object with the same digest and size can be moved to avoid a copy. Keys with identical content are
    matched one-to-one by row number, so no object is used twice and there is no many-to-many join.
    """
    unmatched = checkpoint(
        join_manifests(src, dst)
        .where("in_src <> in_dst")
        .selectExpr(
            "key",
            "in_src",
            "coalesce(src_size, dst_size) AS size",
            "coalesce(src_sha256, dst_sha256) AS sha256",
            "coalesce(size > 0, false) AND sha256 IS NOT NULL AS recognisable",
        )
    )
    ranked = with_row_number(
        unmatched.where("recognisable"), ["sha256", "size", "in_src"], ["key"], "place"
    )
    move_candidates = ranked.where("NOT in_src").selectExpr(
        "sha256", "size", "place", "key AS from_key"
    )
    return (
        ranked.where("in_src")
        .join(move_candidates, ["sha256", "size", "place"], "left")
        .unionByName(
            unmatched.where("in_src AND NOT recognisable"), allowMissingColumns=True
        )
        .selectExpr(
            "key", "size", "if(from_key IS NULL, 'copy', 'move') AS op", "from_key"
        )
    )
