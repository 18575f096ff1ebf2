"""Audit overlap between corpus filters: what each removes and costs at every step of every ordering.

A filter chain removes the union of its filters' posting lists of failing ids, regardless of order, so the sizes
of the 2^k unions cover all k! orderings. Each part's ids are split into ranges with equal document counts, each
range's posting lists are merged within a task, and only the counts are aggregated.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Mapping, Sequence
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    struct,
    try_element_at,
)

from spark_filesets.llm import postings
from spark_filesets.llm.batches import Columns, column, map_batches, map_texts, runs
from spark_filesets.workspace import scratch_table

# Each part produces one row per step per ordering, which is 4,320 rows at this limit.
MAX_FILTERS = 6

_METRICS_SCHEMA = "n_words long, n_distinct_words long, n_chars long, n_capitals long, n_symbols long, digest binary"
_POSTINGS_SCHEMA = (
    "part string, first_id long, last_id long, n_docs long, lists array<array<long>>"
)


def compute_text_metrics(
    docs: DataFrame, symbols: str = "#$%&*|", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``text`` metrics used by heuristic filters, along with ``doc_id`` and the ``keep`` columns.

    The metrics are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, case-sensitive),
    ``n_chars`` (code points), ``n_capitals`` (A to Z), ``n_symbols`` (the ASCII ``symbols``) and ``is_copy`` (whether
    a document with a smaller id has the same text). Null text is treated as empty. Rows with a null id are dropped,
    and the rest are deterministically deduplicated by id. Other columns are ignored regardless of name, and empty
    input returns no rows. Texts are read once and are never truncated or shuffled.
    """
    charsets = [ascii_uppercase.encode(), symbols.encode("ascii")]

    def measure_text(text: bytes) -> tuple:
        words = text.split()
        counts = (
            len(text) - len(text.translate(None, charset)) for charset in charsets
        )
        return len(words), len(set(words)), *counts, xxhash.xxh3_128_digest(text)

    def measure_batch(texts: pa.Array) -> Columns:
        n_words, n_distinct, *other_metrics = zip(
            *map(measure_text, texts.cast(pa.large_binary()).to_pylist())
        )
        return [
            n_words,
            n_distinct,
            pc.utf8_length(texts).cast(pa.int64()),
            *other_metrics,
        ]

    raw_metrics = map_texts(
        docs.where("doc_id IS NOT NULL"),
        measure_batch,
        _METRICS_SCHEMA,
        ["doc_id", *keep],
    )
    row_struct = struct(*map(column, raw_metrics.columns))
    metrics = scratch_table(
        raw_metrics.groupBy("doc_id")
        .agg(F.min(row_struct).alias("row"))
        .select("row.*")
    )
    # Join on each text's first doc_id rather than its digest to avoid skew from heavily duplicated texts.
    originals = (
        metrics.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .selectExpr("doc_id", "false AS is_copy")
    )
    return (
        metrics.drop("digest", "is_copy")
        .join(originals, "doc_id", "left")
        .fillna({"is_copy": True})
    )


def build_posting_lists(filter_results: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return ``part, first_id, last_id, n_docs, lists`` per id range, with the sorted ids where each flag is true.

    A range holds at most one Arrow batch of a part's documents, so its size is bounded regardless of part size or
    id distribution. Input rows are handled as in :func:`audit_filters`.
    """

    def split_into_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in runs(
                batch["part"].dictionary_encode().indices.to_numpy()
            ):
                part, ids, *flag_masks = batch.slice(start, stop - start).columns
                yield [
                    part[:1],
                    ids[:1],
                    ids[-1:],
                    [len(ids)],
                    [[ids.filter(mask).to_numpy() for mask in flag_masks]],
                ]

    rows_with_id = filter_results.where("doc_id IS NOT NULL").select(
        expr("coalesce(string(part), '') AS part"),
        expr("bigint(doc_id) AS doc_id"),
        *(
            column(flag).eqNullSafe(True).alias(f"flag_{index}")
            for index, flag in enumerate(flags)
        ),
    )
    docs = rows_with_id.groupBy("part", "doc_id").agg(
        *(bool_or(flag).alias(flag) for flag in rows_with_id.columns[2:])
    )
    sorted_docs = docs.repartitionByRange("part", "doc_id").sortWithinPartitions(
        "part", "doc_id"
    )
    return map_batches(sorted_docs, split_into_ranges, _POSTINGS_SCHEMA)


def audit_filters(
    filter_results: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()
) -> DataFrame:
    """Count removals for every ordering of ``filters``, with one row per ``part``, ``filter_order`` and ``step``.

    ``filter_results`` has ``doc_id``, ``part``, a boolean column per filter (true if the document fails it) and one
    per entry in ``marks``, such as a label. ``filter_order`` is an array of filter names, and ``filter`` is the one
    applied at this step. The following document counts are reported per part, including zeros:

    - ``kept``: remaining after this step,
    - ``removed``: removed by this step, and ``<mark>_lost``: the removed documents that have the mark,
    - ``redundant``: failing this filter, but removed by an earlier step,
    - ``unique_fails``: failing only this filter.

    ``shapley`` sums the filter's ``removed`` over all orderings; divide it by the number of orderings to get the
    filter's Shapley value. A null part is treated as the empty string and a null flag as false. Rows with a null id
    are dropped, and rows with the same part and id are merged by ORing their flags. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    n_filters = len(filters)
    if not 1 <= n_filters <= MAX_FILTERS or len(set(filters)) < n_filters:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} different filters")

    def count_passing(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part, n_docs, posting_lists in _iter_posting_ranges(batches):
            pass_counts = _count_passing_by_subset(
                n_docs, posting_lists[:n_filters], posting_lists[n_filters:]
            )
            yield [
                [part] * len(pass_counts),
                np.arange(len(pass_counts)),
                *pass_counts.T,
            ]

    count_cols = [f"left_{index}" for index in range(len(marks) + 1)]
    schema = ", ".join(
        ["part string", "subset long", *(f"{name} long" for name in count_cols)]
    )
    counts_by_part = (
        map_batches(
            build_posting_lists(filter_results, [*filters, *marks]),
            count_passing,
            schema,
        )
        .groupBy("part", "subset")
        .agg(array(*map(F.sum, count_cols)).alias("counts"))
        .groupBy("part")
        .agg(
            expr("sort_array(collect_list(struct(subset, counts))).counts AS survivors")
        )
    )
    earlier_mask = col("earlier")
    filter_bit = col("own")
    full_mask = (1 << n_filters) - 1

    def count_removed(applied_mask: Column, count_index: int = 0) -> Column:
        return (
            get("survivors", applied_mask)[count_index]
            - get("survivors", applied_mask + filter_bit)[count_index]
        )

    return counts_by_part.select("*", inline(_steps(filters))).select(
        "part",
        "filter_order",
        "step",
        "filter",
        get("survivors", earlier_mask + filter_bit)[0].alias("kept"),
        count_removed(earlier_mask).alias("removed"),
        (count_removed(lit(0)) - count_removed(earlier_mask)).alias("redundant"),
        count_removed(full_mask - filter_bit).alias("unique_fails"),
        *(
            count_removed(earlier_mask, index).alias(f"{mark}_lost")
            for index, mark in enumerate(marks, 1)
        ),
        F.sum(count_removed(earlier_mask))
        .over(Window.partitionBy("part", "filter"))
        .alias("shapley"),
    )


def find_single_filter_failures(
    filter_results: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Return ``part, filter, doc_id`` for documents that fail exactly one filter and would be kept without it.

    Use this to sample the documents counted in ``unique_fails`` by :func:`audit_filters`. Input rows are handled
    the same way, but the number of filters is not limited.
    """

    def find_unique_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part, _, posting_lists in _iter_posting_ranges(batches):
            for index, name in enumerate(filters):
                ids = postings.difference(
                    posting_lists[index],
                    *posting_lists[:index],
                    *posting_lists[index + 1 :],
                )
                if len(ids):
                    yield [[part] * len(ids), [name] * len(ids), ids]

    return map_batches(
        build_posting_lists(filter_results, filters),
        find_unique_failures,
        "part string, filter string, doc_id long",
    )


def find_cheapest_filter_orders(
    audit: DataFrame, costs: Mapping[str, float]
) -> DataFrame:
    """Return ``part, filter_order, cost, worst_cost``: each part's cheapest ordering and its worst-case cost.

    ``costs`` maps each filter to its cost per document processed; a missing entry fails the job. Ties between
    orderings are broken lexicographically by filter name. An empty audit returns no rows.
    """
    cost_map = create_map(
        *(lit(item) for name, cost in costs.items() for item in (name, float(cost)))
    )
    missing_cost_error = raise_error(
        concat(lit("no cost is given for the filter "), "filter")
    )
    # Decimal sums are independent of summation order, so rounding cannot break ties.
    unit_cost = coalesce(
        try_element_at(cost_map, col("filter")), missing_cost_error
    ).cast("decimal(24, 12)")
    total_cost = F.sum(
        unit_cost * (col("kept") + col("removed")).cast("decimal(13)")
    ).cast("double")
    order_costs = audit.groupBy("part", "filter_order").agg(total_cost.alias("cost"))
    aggs = F.min(struct("cost", "filter_order")).alias("best"), F.max("cost").alias(
        "worst_cost"
    )
    return (
        order_costs.groupBy("part")
        .agg(*aggs)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def _iter_posting_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[np.ndarray]]]:
    for batch in batches:
        for part, n_docs, posting_lists in zip(
            batch["part"].to_pylist(), batch["n_docs"].to_pylist(), batch["lists"]
        ):
            yield part, n_docs, [ids.values.to_numpy() for ids in posting_lists]


def _count_passing_by_subset(
    n_docs: int, failing_ids: Sequence[np.ndarray], marked_ids: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the documents that pass each filter subset (indexed by bitmask), in total and per mark."""
    removed_by_subset, kept_by_subset = [np.empty(0, np.int64)], [marked_ids]
    for ids in failing_ids:
        removed_by_subset += [
            postings.union(removed_ids, ids) for removed_ids in removed_by_subset
        ]
        kept_by_subset += [
            [postings.difference(kept_ids, ids) for kept_ids in kept_by_mark]
            for kept_by_mark in kept_by_subset
        ]
    return np.array(
        [
            [n_docs - len(removed_ids), *map(len, kept_by_mark)]
            for removed_ids, kept_by_mark in zip(removed_by_subset, kept_by_subset)
        ]
    )


def _steps(filters: Sequence[str]) -> Column:
    """Build a literal array of every step of every ordering.

    ``own`` is the bit for the step's filter, and ``earlier`` is the bitmask of the filters before it.
    """
    filter_bits = {name: 1 << index for index, name in enumerate(filters)}
    steps = [
        dict(
            filter_order=order,
            step=position + 1,
            filter=name,
            own=filter_bits[name],
            earlier=sum(map(filter_bits.get, order[:position])),
        )
        for order in itertools.permutations(filters)
        for position, name in enumerate(order)
    ]
    fields = (
        "filter_order: array<string>, step: int, filter: string, own: int, earlier: int"
    )
    return from_json(lit(json.dumps(steps)), f"array<struct<{fields}>>")
