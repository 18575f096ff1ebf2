"""Upper levels of a cover tree for vector sets too large for one task. Each level is a table and each leaf a cell.

An oversized cell is split around pivots sampled from its own vectors. Each child is the bounding ball of its data,
centred on its pivot. Searches descend level by level, so pruning a ball prunes its entire subtree.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from spark_filesets.llm.batches import Columns, map_groups
from spark_filesets.llm.cover_tree import inner_product_upper_bound
from spark_filesets.llm.vectors import l2_norms, to_matrix
from spark_filesets.workspace import lookup_table, scratch_table

_ROOT = -1
# Approximate sample size per pivot. Pivot choice only affects pruning efficiency, never the result.
_SAMPLED_PER_PIVOT = 16
# A cell is split only if it has at most half of its parent's data, so the depth stays below this limit.
_MAX_DEPTH = 64


class CellTree:
    """Partitions ``is_query, id, vector`` rows into cells, split up to ``fan_out`` ways when over ``block_rows``.

    Only data rows determine the tree structure; queries are assigned to their nearest cells. Duplicate vectors cannot
    be separated, so their cell may remain oversized. ``placed`` holds the rows with their assigned ``cell``.
    """

    def __init__(self, df: DataFrame, dimension: int, block_rows: int, fan_out: int):
        self._dimension = dimension
        self._block_rows = block_rows
        self._fan_out = fan_out
        self._levels: list[DataFrame] = []
        df = df.withColumn("cell", lit(_ROOT).cast("bigint"))
        leaf_dfs = []
        oversized_df = lookup_table(
            _compute_cell_stats(df).where(f"n_data > {block_rows}")
        )
        while not oversized_df.isEmpty():
            if self._levels:
                leaf_dfs.append(df.join(oversized_df, "cell", "left_anti"))
            df, level_df = self._split(df, oversized_df)
            self._levels.append(
                level_df.select("cell", "child", "vector", "radius", "is_leaf")
            )
            oversized_df = lookup_table(
                level_df.where("NOT is_leaf").selectExpr(
                    "child AS cell", "n_data", "least_id"
                )
            )
        self.placed = functools.reduce(DataFrame.unionByName, leaf_dfs, df)

    def within_reach(self, balls_df: DataFrame) -> DataFrame:
        """Return ``id, cell`` for cells that may score at least ``floor`` against a ball ``id, vector, radius``."""
        dimension = self._dimension

        def prune(
            queries: pa.RecordBatch, children: pa.RecordBatch
        ) -> Iterator[Columns]:
            balls = (
                to_matrix(queries["vector"], dimension),
                queries["radius"].to_numpy(),
            )
            bounds = inner_product_upper_bound(
                *balls,
                to_matrix(children["vector"], dimension),
                children["radius"].to_numpy(),
            )
            query_indices, child_indices = np.nonzero(
                ~(bounds < queries["floor"].to_numpy()[:, None])
            )
            yield queries["id"].take(query_indices), *children.select(
                ["child", "is_leaf"]
            ).take(child_indices).columns

        frontier_df = balls_df.selectExpr("id", f"{_ROOT}L AS cell")
        leaf_dfs = []
        for level_df in self._levels:
            matched_df = self._meet(
                frontier_df.join(balls_df, "id"),
                level_df,
                prune,
                "id bigint, cell bigint, is_leaf boolean",
            )
            leaf_dfs.append(matched_df.where("is_leaf").drop("is_leaf"))
            frontier_df = matched_df.where("NOT is_leaf").drop("is_leaf")
        return functools.reduce(DataFrame.union, leaf_dfs, frontier_df)

    def _split(
        self, df: DataFrame, oversized_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split oversized cells, returning their reassigned rows and one row per child cell that has data."""
        dimension = self._dimension

        def assign_cells(
            batch: pa.RecordBatch, children: pa.RecordBatch
        ) -> Iterator[Columns]:
            points = to_matrix(batch["vector"], dimension)
            pivots = to_matrix(children["vector"], dimension)
            nearest = (points @ pivots.T - l2_norms(pivots) ** 2 / 2).argmax(axis=1)
            distances = l2_norms(points - pivots[nearest])
            yield *batch.select(["is_query", "id", "vector"]).columns, children[
                "child"
            ].take(nearest), distances

        pivots_df = self._pivots(df.where("is_query = 0").join(oversized_df, "cell"))
        schema = f"{df.select('is_query', 'id', 'vector', 'cell').schema.toDDL()}, distance double"
        assigned_df = self._meet(
            df.join(oversized_df, "cell", "left_semi"),
            pivots_df.drop("n_above"),
            assign_cells,
            schema,
        )
        stats_df = _compute_cell_stats(
            assigned_df, "max(distance) AS radius"
        ).withColumnRenamed("cell", "child")
        is_leaf = expr(f"n_data <= {self._block_rows} OR 2 * n_data > n_above")
        return assigned_df.drop("distance"), scratch_table(
            pivots_df.join(stats_df, "child").withColumn("is_leaf", is_leaf)
        )

    def _pivots(self, data_df: DataFrame) -> DataFrame:
        """Select about two pivots per block of data in each cell, as ``cell, n_above, vector, child`` rows."""
        dimension = self._dimension
        level = len(self._levels)

        def select_pivot_rows(sample: pa.RecordBatch) -> Iterator[Columns]:
            sample = sample.sort_by("ticket")
            pivot_indices = _select_pivots(
                to_matrix(sample["vector"], dimension), sample["n_pivots"][0].as_py()
            )
            yield sample.select(["cell", "n_data", "vector"]).take(
                pivot_indices
            ).columns

        sampled_df = data_df.selectExpr(
            "*",
            f"least(2 * n_data div {self._block_rows} + 1, {self._fan_out}) AS n_pivots",
            f"pmod(xxhash64(id, {level}), n_data) AS ticket",
        ).where(f"ticket < {_SAMPLED_PER_PIVOT} * n_pivots OR id = least_id")
        schema = (
            f"cell bigint, n_above bigint, {data_df.select('vector').schema.toDDL()}"
        )
        child_id = monotonically_increasing_id() * _MAX_DEPTH + level
        return scratch_table(
            map_groups(sampled_df, ["cell"], select_pivot_rows, schema).withColumn(
                "child", child_id
            )
        )

    def _meet(
        self,
        df: DataFrame,
        children_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        """Cogroup rows and children by cell, apply ``func`` to each batch of rows, and materialise the result."""
        batch_size = (1 << 20) // max(self._fan_out, self._dimension) + 1

        def process_group(group: pa.RecordBatch) -> Iterator[Columns]:
            rows = group.filter(group["child"].is_null())
            children = group.filter(group["child"].is_valid())
            for offset in range(0, len(rows), batch_size):
                yield from func(rows.slice(offset, batch_size), children)

        salt_counts_df = lookup_table(
            df.groupBy("cell").agg(
                expr(f"count(*) div {self._block_rows} + 1 AS n_parts")
            )
        )
        salted_df = df.join(salt_counts_df, "cell").withColumn(
            "part", expr("pmod(xxhash64(id), n_parts)")
        )
        replicated_df = children_df.join(salt_counts_df, "cell").withColumn(
            "part", expr("explode(sequence(0, n_parts - 1))")
        )
        combined_df = salted_df.unionByName(
            replicated_df, allowMissingColumns=True
        ).drop("n_parts")
        return scratch_table(
            map_groups(combined_df, ["cell", "part"], process_group, schema)
        )


def _compute_cell_stats(df: DataFrame, *extra_aggs: str) -> DataFrame:
    agg_exprs = map(expr, ("count(*) AS n_data", "min(id) AS least_id", *extra_aggs))
    return df.where("is_query = 0").groupBy("cell").agg(*agg_exprs)


def _select_pivots(points: np.ndarray, n_pivots: int) -> list[int]:
    """Return the indices of up to ``n_pivots`` distinct points from a shuffled sample.

    The first half are taken in order, so dense regions get more pivots. The rest use farthest-point sampling, so
    no cluster is left without a pivot.
    """
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.any():
        pivot_indices.append(
            int(
                np.argmax(
                    min_distances > 0
                    if 2 * len(pivot_indices) < n_pivots
                    else min_distances
                )
            )
        )
        min_distances = np.minimum(
            min_distances, l2_norms(points - points[pivot_indices[-1]])
        )
    return pivot_indices
