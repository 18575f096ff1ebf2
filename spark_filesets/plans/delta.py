"""Compute the minimum bytes a delta sync must transfer when it reuses blocks already in the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_BLOCKS_PER_CHUNK = 256


def block_delta(
    src_objects: DataFrame, dst_objects: DataFrame, block_bytes: int
) -> DataFrame:
    """For each key whose ``content`` differs, count the source blocks, reused blocks and bytes to transfer.

    A block is reused if the replica object with the same key has an identical block at any position. Block content
    is part of the shuffle key, so large objects are spread across all tasks and duplicate blocks are combined map-side.
    """
    changed = (
        src_objects.selectExpr("key", "content AS new")
        .join(dst_objects.selectExpr("key", "content AS old"), "key")
        .where("new <> old")
        .selectExpr("key", "stack(2, true, new, false, old) AS (is_source, bytes)")
    )
    # Each slice copies its input value, so split content into chunks first and then split the chunks into blocks.
    blocks = _explode_slices(
        _explode_slices(changed, block_bytes * _BLOCKS_PER_CHUNK), block_bytes
    )
    return (
        blocks.groupBy("key", "bytes")
        .agg(
            expr("count_if(is_source AND length(bytes) > 0) AS uses"),
            expr("bool_or(NOT is_source) AS held"),
        )
        .groupBy("key")
        .agg(
            expr("sum(uses * length(bytes)) AS size"),
            expr("sum(uses) AS n_blocks"),
            expr("sum(if(held, uses, 0)) AS n_reused"),
            expr("sum(if(held, 0, uses * length(bytes))) AS bytes_to_send"),
        )
    )


def _explode_slices(df: DataFrame, slice_bytes: int) -> DataFrame:
    """Explode ``bytes`` into one row per consecutive slice. An empty value still produces one row."""
    offsets = df.selectExpr(
        "*", f"explode(sequence(1, greatest(length(bytes), 1), {slice_bytes})) AS start"
    )
    return offsets.withColumn(
        "bytes", expr(f"substring(bytes, start, {slice_bytes})")
    ).drop("start")
