"""Preflight checks for a mirror sync: path conflicts, potential data loss and planned deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spark_filesets.functions import keys
from spark_filesets.functions.directories import union_manifests, subtree_totals
from spark_filesets.functions.skew import salted_join
from spark_filesets.plans.sync import join_manifests
from spark_filesets.workspace import checkpoint


def find_blockers(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Find objects whose key is a directory on the other side, with that directory's subtree totals."""
    objects = union_manifests(src, dst)
    directory_totals = subtree_totals(
        objects,
        ["side"],
        n_below=("sum", "1L"),
        bytes_below=("sum", "size"),
        first_below=("min", "key"),
    )
    files = objects.selectExpr(
        "side AS file_side",
        "key",
        "size",
        "if(side = 'src', 'dst', 'src') AS side",
        "concat(key, '/') AS directory",
    )
    return files.join(directory_totals, ["side", "directory"]).drop("side", "directory")


def find_data_loss(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Find replica objects that a mirror sync would delete or overwrite and that have no copy in the source.

    A copy under any key counts. The verdict is ``lost``, or ``unknown`` for an object without a digest.
    """
    at_risk = checkpoint(
        join_manifests(src, dst)
        .where(
            "dst_size > 0 AND (NOT in_src OR src_size <> dst_size OR src_sha256 <> dst_sha256)"
        )
        .selectExpr(
            "key",
            "if(in_src, 'update', 'delete') AS action",
            "dst_size AS size",
            "dst_sha256 AS sha256",
            "dst_mtime_ms > src_mtime_ms AS dst_newer",
        )
    )
    src_contents = src.select("sha256", "size").distinct()
    return salted_join(
        at_risk, src_contents, ["sha256", "size"], "left_anti", spread_by=["key"]
    ).selectExpr(
        "key",
        "action",
        "size",
        "if(sha256 IS NULL, 'unknown', 'lost') AS verdict",
        "dst_newer",
    )


def compute_delete_cover(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Collapse a mirror sync's deletes into the topmost directories to delete recursively, plus the remaining keys.

    A directory or key missing from the source is a target if and only if its parent is the root or exists
    in the source. Otherwise, deleting the parent already removes it.
    """
    directories = checkpoint(
        subtree_totals(
            union_manifests(src, dst),
            in_src=("max", "side = 'src'"),
            n_objects=("sum", "1L"),
            n_bytes=("sum", "size"),
        )
    )
    extra_directories = directories.where("NOT in_src").selectExpr(
        "directory AS target", "true AS is_prefix", "n_objects", "n_bytes"
    )
    extra_keys = dst.join(src, "key", "left_anti").selectExpr(
        "key", "false", "1L", "size"
    )
    candidates = checkpoint(
        extra_directories.union(extra_keys).withColumn(
            "directory", keys.parent("target")
        )
    )
    dirs_to_delete = directories.where("NOT in_src").select("directory")
    return salted_join(
        candidates, dirs_to_delete, ["directory"], "left_anti", spread_by=["target"]
    ).drop("directory")
