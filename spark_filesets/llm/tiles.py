"""Compare the members of hash buckets without materializing pairs or collecting a whole bucket.

A bucket is split into blocks of bounded cost. A tile is a pair of these blocks, which one task compares in
memory, and it returns at most one link per member. Members with the same ``label`` are already known to be
connected, so the blocks of a bucket's most common label are never paired with each other. The cost of a
bucket dominated by near-duplicates is therefore linear in its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from spark_filesets.functions.graphs import (
    connected_components,
    local_connected_components,
)
from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.workspace import scratch_table, scratch_table_with_metrics

TILE_COLUMNS = ("bucket", "low", "high")

_LINKS_PER_TASK = 250_000


def tile_buckets(members: DataFrame, block_cost: int) -> DataFrame:
    """Replicate rows of ``bucket, id, label, cost`` to each tile that needs them, adding ``low, high, block``.

    Any two members of a bucket with different labels are paired by :func:`get_block_indices` in exactly one tile.
    """
    bucket_layouts = (
        members.groupBy("bucket", "label")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("bucket")
        .agg(
            F.sum("cost").alias("total"),
            F.max(struct("cost", "label")).alias("commonest"),
        )
        .where("total > commonest.cost")
        .selectExpr(
            "bucket",
            "commonest.label AS commonest",
            f"if(total <= {block_cost}, 1, ceil((total - commonest.cost) / {block_cost})) AS n_mixed",
            f"if(total <= {block_cost}, 0, ceil(commonest.cost / {block_cost})) AS n_settled",
        )
    )
    block_expr = """CASE WHEN label = commonest AND n_settled > 0 THEN n_mixed + pmod(xxhash64(id), n_settled)
                    ELSE pmod(xxhash64(id), n_mixed) END"""
    return (
        salted_join(members, bucket_layouts, ["bucket"], spread_by=["id"])
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, n_mixed + if(block < n_mixed, n_settled, 0) - 1))"
            ),
        )
        .selectExpr(
            *members.columns,
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
        )
    )


def get_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    blocks = tile["block"].to_numpy()
    return np.flatnonzero(blocks == tile["low"][0].as_py()), np.flatnonzero(
        blocks == tile["high"][0].as_py()
    )


def joined(
    representatives: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each row's component representative after linking the row indices ``left`` and ``right`` pairwise."""
    return local_connected_components(
        representatives[left], representatives[right], len(representatives)
    )[representatives]


def least_reachable(links: DataFrame) -> DataFrame:
    """Return ``id, component_id`` for each endpoint of the links ``a, b``, labelling components by their minimum id."""
    links, metrics = scratch_table_with_metrics(links, n="count(*)")
    if not metrics["n"]:
        return links.toDF("id", "component_id")
    components = connected_components(
        links.coalesce(metrics["n"] // _LINKS_PER_TASK + 1)
    )
    labelled = with_group_totals(
        components, ["component"], spread_by=["node"], component_id="min(node)"
    )
    return scratch_table(labelled.selectExpr("node AS id", "component_id"))
