"""Mix sources to target weights, assigning shards with a multivariate hypergeometric splitting tree.

Each source gets a target word count and is sampled in a seeded random order, over multiple epochs if needed,
until it reaches the target. The sample is split into blocks, which determines the source's exact block quota.
A binary tree over the shards splits the quota vector at every node with a multivariate hypergeometric draw,
equivalent to a global shuffle of all blocks. Each shard then takes its own range of every source's permuted
blocks and is shuffled locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from spark_filesets.functions.ordered import with_row_number, with_running_totals
from spark_filesets.llm.batches import Columns, column, map_groups, map_texts
from spark_filesets.llm.documents import deduplicate_by_id
from spark_filesets.llm.words import count_words
from spark_filesets.workspace import (
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

# Each tree node stores a count per source, so large numbers of sources are split across multiple trees.
_SOURCES_PER_TREE = 1 << 16
# NumPy's sampler requires fewer than 10**9 blocks. The block size grows to keep the block count below this
# limit, and therefore below the prime stride.
_MAX_BLOCKS = 1 << 29
_STRIDE = 2**31 - 1
_NODE_SCHEMA = "tree bigint, shard bigint, n_shards bigint, number bigint, quota bigint, first bigint, n_blocks bigint"
_SOURCE_BYTES = "64 + coalesce(octet_length(source), 0)"


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size``, where ``size`` is the word count after splitting on ASCII whitespace.

    Null text has size 0. Rows with a null id are dropped, and duplicate ids are resolved deterministically.
    A null source is treated as a separate source. Texts are not truncated, other columns are ignored regardless
    of their names, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    return scratch_table(
        map_texts(
            docs,
            lambda texts: [count_words(texts)],
            "size bigint",
            ["doc_id", "source"],
        )
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [], [asc_nulls_last("source")], "number"
    )
    return sources.select(
        "source",
        lit(list(map(float, weights)))[(col("number") - 1) % len(weights)].alias(
            "weight"
        ),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target``, allocating ``budget`` times the total word count by weight.

    ``weights`` has columns ``source, weight``. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed to the other sources by weight. Sources without a positive weight get a
    target of 0, and multiple weights for the same source are summed.
    """
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources, totals = scratch_table_with_metrics(
        combined.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(double(sum(weight)), 0) AS weight"),
        )
        .where("source_size IS NOT NULL")
        .withColumn("cap", max_epochs * col("source_size")),
        size="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    # Water-filling: sources reach their caps in order of cap / weight. Assuming the first k are capped gives a
    # lower bound on the words per unit of weight for every k, and the bound is exact for the correct k.
    cap_order = [expr("cap / weight"), "source"]
    cumulative = with_running_totals(
        sources.where("weight > 0"),
        [],
        cap_order,
        caps=("sum", "cap"),
        weights=("sum", "weight"),
    )
    remaining_words = budget * totals["size"] - expr("caps - cap")
    remaining_weight = greatest(totals["weight"] - expr("weights - weight"), "weight")
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("cap", words_per_weight * col("weight")).alias("target"),
    )


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the columns of ``targets`` to each document with a null-safe join on ``source``."""
    targets = lookup_table(targets, _SOURCE_BYTES).withColumnRenamed(
        "source", "target_source"
    )
    return sizes.join(targets, expr("source <=> target_source")).drop("target_source")


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    *,
    shard_words: int = 1 << 22,
    block_words: int = 1 << 12,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, epoch, size, shard, position``, with one row per occurrence of a document in the mix.

    Documents are sampled whole, without replacement within each epoch of their source. Each source lands within
    half a document of its target, and ties for filling the final gap go to the smallest id. Documents with no
    words are never sampled, and empty input returns an empty plan. The plan is deterministic given the input
    rows and ``seed``.
    """
    sources = with_row_number(targets.where("target > 0"), [], ["source"], "number")
    samples, metrics = scratch_table_with_metrics(
        _sample_documents(sizes, sources, seed), n_words="coalesce(sum(size), 0)"
    )
    block_words = max(block_words, metrics["n_words"] // _MAX_BLOCKS + 1)
    samples = samples.withColumn("block", expr(f"start div {block_words}"))
    quotas = samples.groupBy("number").agg(expr("max(block) + 1 AS quota"))
    shards = assign_blocks_to_shards(
        quotas, metrics["n_words"] // shard_words + 1, seed
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "epoch", lit(seed)), "doc_id", "epoch"
    )
    return samples.join(shards, ["number", "block"]).select(
        "doc_id",
        "epoch",
        "size",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in ``plan``, with each shard in one partition in plan order."""
    placements = lookup_table(plan.select("doc_id", "shard", "position"))
    rows = deduplicate_by_id(docs).select(
        "doc_id", struct(*map(column, docs.columns)).alias("row")
    )
    return (
        rows.join(placements, "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def _sample_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return ``number, doc_id, epoch, size, start``, where ``start`` is the word offset in the source's sample.

    The final, partial epoch takes documents while they fit, then the one that best fills the remaining gap.
    """
    docs = with_targets(sizes.where("size > 0"), sources).selectExpr(
        "number", "doc_id", "size", "source_size", "bigint(round(target)) AS wanted"
    )
    cumulative = with_running_totals(
        docs,
        ["number"],
        [xxhash64("doc_id", lit(seed)), "doc_id"],
        reached=("sum", "size"),
    )
    docs = scratch_table(
        cumulative.selectExpr(
            "*", "wanted div source_size AS n_epochs", "wanted % source_size AS rest"
        )
    )
    gaps = docs.groupBy("number").agg(
        expr("min(rest - if(reached <= rest, reached, 0)) AS gap")
    )
    gap_fillers = (
        docs.join(lookup_table(gaps), "number")
        .where("reached > rest AND size < 2 * gap")
        .groupBy("number")
        .agg(
            expr("min(struct(abs(size - gap), doc_id, rest - gap AS start)) AS closer")
        )
    )
    return (
        docs.join(lookup_table(gap_fillers), "number", "left")
        .withColumn(
            "n_taken",
            expr("n_epochs + int(reached <= rest OR doc_id <=> closer.doc_id)"),
        )
        .where("n_taken > 0")
        .withColumn("epoch", expr("explode(sequence(0, n_taken - 1))"))
        .withColumn(
            "start",
            expr(
                "if(epoch = n_epochs AND reached > rest, closer.start, reached - size)"
            ),
        )
        .selectExpr(
            "number", "doc_id", "epoch", "size", "epoch * source_size + start AS start"
        )
    )


def assign_blocks_to_shards(
    quotas: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Return ``number, block, shard``, assigning the ``quota`` blocks of each source ``number`` to balanced shards.

    The first pass splits the top of the tree, and the second splits its subtrees in parallel.
    """
    nodes = quotas.selectExpr(
        f"number div {_SOURCES_PER_TREE} AS tree",
        "0L AS shard",
        f"{n_shards}L AS n_shards",
        "number",
        "quota",
        "0L AS first",
        "quota AS n_blocks",
    )
    for width in (math.isqrt(n_shards), 1):
        nodes = map_groups(
            nodes,
            ["tree", "shard"],
            partial(_split, width=width, seed=seed),
            _NODE_SCHEMA,
        )
    return nodes.withColumn(
        "slot", expr("explode(sequence(first, first + n_blocks - 1))")
    ).selectExpr(
        "number",
        f"(slot * {_STRIDE} + pmod(xxhash64(number, {seed}), quota)) % quota AS block",
        "shard",
    )


def _split(node: pa.RecordBatch, width: int, seed: int) -> Iterator[Columns]:
    """Bisect a node (one row per source) until each resulting node spans at most ``width`` shards."""
    node = node.sort_by("number")
    tree, shard, n_shards = (
        node[name][0].as_py() for name in ("tree", "shard", "n_shards")
    )
    stack = [(shard, n_shards, node["first"].to_numpy(), node["n_blocks"].to_numpy())]
    while stack:
        shard, n_shards, starts, counts = stack.pop()
        if n_shards <= width:
            has_blocks = counts > 0
            node_columns = (
                np.full(has_blocks.sum(), value) for value in (tree, shard, n_shards)
            )
            yield *node_columns, *node.select(["number", "quota"]).filter(
                has_blocks
            ).columns, starts[has_blocks], counts[has_blocks]
            continue
        half = n_shards // 2
        rng = np.random.default_rng([seed, tree, shard, n_shards])
        left_counts = rng.multivariate_hypergeometric(
            counts, counts.sum() * half // n_shards
        )
        stack += [
            (shard, half, starts, left_counts),
            (shard + half, n_shards - half, starts + left_counts, counts - left_counts),
        ]
