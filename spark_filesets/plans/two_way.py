"""Reconcile two copies of a collection that have both changed since they were last in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def plan_two_way_sync(base: DataFrame, src: DataFrame, dst: DataFrame) -> DataFrame:
    """Return ``key, action, src_size, dst_size`` for every key that differs between the two sides.

    ``base`` is the manifest from when they were last in sync. A change on one side is propagated to the
    unchanged side: ``copy_to_dst``, ``delete_in_dst``, ``copy_to_src`` or ``delete_in_src``. If both have
    changed, the action is ``conflict``, which requires manual resolution.
    """
    src_unchanged = _states_match_sql("src", "base")
    dst_unchanged = _states_match_sql("dst", "base")
    return (
        _select_state_struct(src, "src")
        .join(_select_state_struct(dst, "dst"), "key", "full")
        .where(f"NOT {_states_match_sql('src', 'dst')}")
        .join(_select_state_struct(base, "base"), "key", "left")
        .selectExpr(
            "key",
            f"""CASE WHEN {src_unchanged} = {dst_unchanged} THEN 'conflict'
                     WHEN {dst_unchanged} THEN if(src IS NULL, 'delete_in_dst', 'copy_to_dst')
                     ELSE if(dst IS NULL, 'delete_in_src', 'copy_to_src') END AS action""",
            "src.size AS src_size",
            "dst.size AS dst_size",
        )
    )


def _select_state_struct(manifest: DataFrame, alias: str) -> DataFrame:
    return manifest.select("key", struct("size", "mtime_ms", "sha256").alias(alias))


def _states_match_sql(left: str, right: str) -> str:
    """Build a SQL predicate that is true when both states are absent or match in size and digest.

    Falls back to comparing modification times when either digest is null.
    """
    same_content = f"coalesce({left}.sha256 = {right}.sha256, {left}.mtime_ms <=> {right}.mtime_ms)"
    return f"({left}.size <=> {right}.size AND {same_content})"
