"""Chain resolution and connected components, each in a logarithmic number of passes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spark_filesets.session import ship_package
from spark_filesets.workspace import scratch_table, scratch_table_with_metrics

_JUMPS_PER_PASS = 3
_BATCHES_PER_BLOCK = 50


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``node -> next`` links to their terminal node using pointer jumping.

    ``node`` must be unique, and ``next`` must be null or an existing node. Chains may merge, or form cycles
    with no incoming links from outside. Returns ``node, in_cycle, last, hops``, where ``last`` is the terminal
    node and ``hops`` counts the nodes on the path, including both ends. For a cycle, ``last`` is its smallest
    node and ``hops`` is null.
    """
    paths = links.selectExpr(
        "node",
        "next",
        "node AS last",
        "node AS least",
        "1L AS hops",
        "false AS in_cycle",
    )
    while True:
        paths, metrics = scratch_table_with_metrics(paths, n_open="count(next)")
        if not metrics["n_open"]:
            return paths.selectExpr(
                "node",
                "in_cycle",
                "if(in_cycle, least, last) AS last",
                "if(in_cycle, NULL, hops) AS hops",
            )
        active_paths = paths.where("next IS NOT NULL")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _jump_pointers(active_paths, paths)
        paths = paths.where("next IS NULL").unionByName(active_paths)


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its ``next`` node.

    Two consecutive paths share their smallest node only in a cycle. Resolved paths use their own node as
    the join key and ignore the match, which avoids skew on null keys.
    """
    successors = known_paths.selectExpr(
        "node AS start", "struct(next, last, least, hops, in_cycle) AS ahead"
    )
    joined = paths.join(
        successors, expr("coalesce(next, node) = start AND next IS NOT NULL"), "left"
    )
    in_cycle_sql = "coalesce(ahead.in_cycle OR ahead.least = least, in_cycle)"
    return joined.selectExpr(
        "node",
        f"if({in_cycle_sql}, NULL, ahead.next) AS next",
        "coalesce(ahead.last, last) AS last",
        "least(least, ahead.least) AS least",
        "hops + coalesce(ahead.hops, 0) AS hops",
        f"{in_cycle_sql} AS in_cycle",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected edges ``a, b`` and return ``node, component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass assigns every node a new random
    priority (``ticket``) and merges it into the candidate with the smallest value, which removes a constant fraction
    of the nodes on any graph. Candidates are a node's neighbours and any nodes connected to it within its edge block.
    """
    ship_package(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    contractions = []
    for seed in itertools.count():
        hashed_edges = edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {seed}) AS a_ticket",
            f"xxhash64(b, {seed}) AS b_ticket",
        )
        block_leaders = scratch_table(
            hashed_edges.mapInArrow(
                _find_block_leaders,
                f"node {node_type}, leader {node_type}, ticket bigint",
            )
        )
        contraction, metrics = scratch_table_with_metrics(
            block_leaders.groupBy("node").agg(
                expr("min(struct(ticket, leader)).leader AS component"),
                expr("min(leader) <> max(leader) AS disputed"),
            ),
            n_disputed="count_if(disputed)",
        )
        contractions.append(contraction.drop("disputed"))
        if not metrics["n_disputed"]:
            break
        edges = (
            block_leaders.join(contractions[-1].toDF("node", "a"), "node")
            .join(contractions[-1].toDF("leader", "b"), "leader")
            .where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabelled = contraction.join(
            labels.toDF("component", "label"), "component", "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(label, component) AS component"
        )
    return labels


def _find_block_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded block of edges, map every node to the node with the smallest ``ticket`` in its component."""
    while block := list(itertools.islice(batches, _BATCHES_PER_BLOCK)):
        endpoints = pa.concat_arrays(
            [batch[col] for col in "ab" for batch in block]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [batch[f"{col}_ticket"].to_numpy() for col in "ab" for batch in block]
        )
        priority_order = np.argsort(priorities)
        ranks = np.argsort(priority_order)
        leaders = priority_order[
            local_connected_components(*np.split(ranks[node_indices], 2), len(ranks))[
                ranks
            ]
        ]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "leader": endpoints.dictionary.take(leaders),
                "ticket": priorities[leaders],
            }
        )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component. Nodes are numbered from 0."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
