"""Exact top-k maximum inner product search using dual-tree search over cover trees.

Queries and data are partitioned together into the cells of one :class:`~.cells.CellTree`. Each cell's queries and data
are indexed as separate cover trees, split into blocks if large. Each query tree first searches one data tree in its
own cell, which gives every query a lower bound (``floor``): its kth best score so far. Its bounding ball then traverses
the cell tree, pruning cells whose covering ball cannot beat its smallest lower bound. Data trees are never replicated.
They are packed into groups (``groves``) that fit in one task, and a query tree is shuffled to a group only once,
regardless of how many of the group's trees it searches.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    desc,
    expr,
    length,
    lit,
    row_number,
    sort_array,
    struct,
)

from spark_filesets.functions.ordered import with_running_totals
from spark_filesets.llm.batches import Columns, map_batches, map_groups
from spark_filesets.llm.cells import CellTree
from spark_filesets.llm.cover_tree import CoverTree, DualTreeSearch
from spark_filesets.llm.vectors import to_matrix, select_valid_vectors
from spark_filesets.workspace import (
    checkpoint,
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

_TREE_GROUP_BYTES = 64 << 20


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    block_rows: int = 16_384,
    fan_out: int = 512,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products with ``data``.

    Both inputs have ``vec_id, embedding``. A query never matches its own id, returns all rows if there are fewer
    than ``k``, and breaks ties by the smaller id. Scores are doubles, so they are exact for integer vectors
    whose norms multiply to less than 2**53. Rows with a null id, a null vector, or a null or non-finite component
    are dropped. Shorter vectors are zero-padded. Rows that share an id are deduplicated deterministically.
    Vectors may have any dimension, other columns are ignored regardless of their names, and the result is empty
    if either input is empty. ``block_rows`` and ``fan_out`` tune the index and do not affect the result.
    """
    queries = select_valid_vectors(queries)
    data = select_valid_vectors(data)
    all_vectors, metrics = scratch_table_with_metrics(
        queries.withColumn("is_query", lit(1)).unionByName(
            data.withColumn("is_query", lit(0))
        ),
        dimension="greatest(max(size(vector)), 1)",
    )
    cell_tree = CellTree(all_vectors, metrics["dimension"], block_rows, fan_out)
    trees = _build_ball_trees(cell_tree.placed, metrics["dimension"], block_rows)
    roots, metrics = scratch_table_with_metrics(
        trees.withColumn("n_bytes", length("tree")).drop("tree"),
        n_bytes="coalesce(sum(n_bytes * (1 - is_query)), 0)",
    )
    query_roots = roots.where("is_query = 1")
    data_roots = roots.where("is_query = 0")
    tree_groups = _assign_tree_groups(data_roots, metrics["n_bytes"])

    initial_pairs = query_roots.selectExpr(
        "cell", "part", "cell AS to_cell", "home AS to_part"
    )
    trees_without_bounds = trees.withColumn(
        "floors", expr("cast(array() AS array<struct<place int, score double>>)")
    )
    initial_results = scratch_table(
        _search(initial_pairs, trees_without_bounds, tree_groups, k)
    )
    lower_bounds = scratch_table(
        initial_results.where(f"rank = {k}")
        .groupBy("cell", "part")
        .agg(
            collect_list(struct("place", "score")).alias("floors"),
            F.min("score").alias("worst"),
        )
    )
    min_lower_bounds = lower_bounds.selectExpr(
        "cell", "part", "worst", "size(floors) AS n_floors"
    )
    query_balls = scratch_table(
        query_roots.join(min_lower_bounds, ["cell", "part"], "left").selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            "if(n_floors <=> size, worst, double('-inf')) AS floor",
        )
    )
    remaining_pairs = (
        cell_tree.within_reach(
            query_balls.selectExpr("id", "centre AS vector", "radius", "floor")
        )
        .join(data_roots.select("cell", "part"), "cell")
        .selectExpr("id", "cell AS to_cell", "part AS to_part")
        .join(query_balls, "id")
        .where("NOT (to_cell = cell AND to_part = home)")
        .select(*initial_pairs.columns)
    )
    remaining_results = _search(
        remaining_pairs,
        trees.join(lower_bounds, ["cell", "part"], "left"),
        tree_groups,
        k,
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_results.unionByName(remaining_results)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(f"rank <= {k}")
    )


def _build_ball_trees(
    cell_vectors: DataFrame, dimension: int, block_rows: int
) -> DataFrame:
    """Return one row per block with its ``tree``, root ball and, for queries, the ``home`` part to search first."""

    def build_tree(block: pa.RecordBatch) -> Iterator[Columns]:
        ids, first_indices = np.unique(block["id"].to_numpy(), return_index=True)
        tree = CoverTree.build(
            ids, to_matrix(block["vector"].take(first_indices), dimension)
        )
        tree_fields = [len(ids), tree.centres(0), tree.radii[0], tree.to_bytes()]
        yield *block.select(["is_query", "cell", "part", "home"])[:1].columns, *(
            [value] for value in tree_fields
        )

    part_counts = cell_vectors.groupBy("cell").agg(
        expr(f"count_if(is_query = 1) div {block_rows} + 1 AS n_query_parts"),
        expr(f"count_if(is_query = 0) div {block_rows} + 1 AS n_data_parts"),
    )
    blocks = (
        cell_vectors.join(lookup_table(part_counts), "cell")
        .withColumn(
            "part",
            expr("pmod(xxhash64(id), if(is_query = 1, n_query_parts, n_data_parts))"),
        )
        .selectExpr(
            "is_query", "cell", "part", "part % n_data_parts AS home", "id", "vector"
        )
    )
    schema = (
        "is_query int, cell bigint, part bigint, home bigint,"
        " size int, centre array<double>, radius double, tree binary"
    )
    return checkpoint(
        map_groups(blocks, ["is_query", "cell", "part"], build_tree, schema)
    )


def _assign_tree_groups(data_roots: DataFrame, n_bytes: int) -> DataFrame:
    """Assign each data tree ``to_cell, to_part`` to a group (``grove``), shrinking groups to avoid idle cores."""
    group_bytes = min(
        _TREE_GROUP_BYTES,
        n_bytes // data_roots.sparkSession.sparkContext.defaultParallelism + 1,
    )
    cumulative_sizes = with_running_totals(
        data_roots.select("cell", "part", "n_bytes"),
        [],
        ["cell", "part"],
        reached=("sum", "n_bytes"),
    )
    return lookup_table(
        cumulative_sizes.selectExpr(
            "cell AS to_cell",
            "part AS to_part",
            f"(reached - n_bytes) div {group_bytes} AS grove",
        )
    )


def _search(
    visits: DataFrame, trees: DataFrame, groves: DataFrame, k: int
) -> DataFrame:
    """Search each pair of query tree ``cell, part`` and data tree ``to_cell, to_part`` listed in ``visits``.

    A task loads one group of data trees, then streams its query trees. ``place`` is a query's index in its tree.
    """
    search_targets = (
        visits.join(groves, ["to_cell", "to_part"])
        .groupBy("cell", "part", "grove")
        .agg(sort_array(collect_list(array("to_cell", "to_part"))).alias("stops"))
    )
    query_trees = trees.where("is_query = 1").select(
        "is_query", "cell", "part", "tree", "floors"
    )
    data_trees = trees.where("is_query = 0").selectExpr(
        "is_query", "cell AS to_cell", "part AS to_part", "tree"
    )
    partitioned_trees = (
        query_trees.join(search_targets, ["cell", "part"])
        .unionByName(
            data_trees.join(groves, ["to_cell", "to_part"]), allowMissingColumns=True
        )
        .repartition("grove")
        .sortWithinPartitions("grove", "is_query")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for _, group_rows in itertools.groupby(rows, key=lambda row: row["grove"]):
            data_trees_by_key = {}
            for row in group_rows:
                if row["is_query"]:
                    yield from _search_trees(
                        row,
                        [
                            data_trees_by_key[tuple(tree_key)]
                            for tree_key in row["stops"]
                        ],
                        k,
                    )
                else:
                    data_trees_by_key[row["to_cell"], row["to_part"]] = row["tree"]

    return map_batches(
        partitioned_trees,
        search_partition,
        "cell bigint, part bigint, place int, query_id bigint, rank int, vec_id bigint, score double",
    )


def _search_trees(
    query_row: dict, data_trees: list[bytes], k: int
) -> Iterator[Columns]:
    """Search data trees sequentially with one query tree, tightening the lower bounds after each search."""
    query_tree = CoverTree.from_bytes(query_row["tree"])
    lower_bounds = np.full(len(query_tree.ids), -np.inf)
    for bound in query_row["floors"] or ():
        lower_bounds[bound["place"]] = bound["score"]
    for tree_bytes in data_trees:
        result = DualTreeSearch(
            query_tree, CoverTree.from_bytes(tree_bytes), k, lower_bounds
        )
        lower_bounds = np.maximum(lower_bounds, result.scores[:, -1])
        query_idx, ranks = np.nonzero(result.scores > -np.inf)
        key_columns = (
            np.full(len(query_idx), query_row[name]) for name in ("cell", "part")
        )
        yield *key_columns, query_idx, query_tree.ids[query_idx], ranks + 1, result.ids[
            query_idx, ranks
        ], result.scores[query_idx, ranks]
