import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from spark_filesets.llm import mixing
from spark_filesets.llm.queries import standard_targets
from spark_filesets.session import session_settings
from tests.llm.corpus import with_clashing_columns
from tests.support import as_dict, make_df

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_capped_targets(source_sizes):
    """Compute the standard targets by capping sources and redistributing the excess until none exceeds its cap."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 2 * source_sizes[s]
            for s in sources
            if s not in capped and scale * weights[s] > 2 * source_sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in sources
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", None, "", "B", "a", "é", "￿", "😀"], [20, 9, 1, 8, 3, 2, 9, 6], k=3000
    )
    rows = [
        (doc_id, source, int(rng.expovariate(1 / 80)))
        for doc_id, source in enumerate(sources)
    ]
    return make_df(
        spark, [*rows, (-1, "wordless", 0), (-2, "single", 500)], SIZES_SCHEMA
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_meets_source_targets_with_balanced_deterministic_shards(spark, sizes):
    targets = standard_targets(sizes)
    expected = reference_capped_targets(
        as_dict(sizes.groupBy("source").sum("size"), "source", "sum(size)")
    )
    assert as_dict(targets, "source", "target") == pytest.approx(expected)
    plan = mixing.plan_mix(
        sizes, targets, shard_words=30_000, block_words=200
    ).toPandas()
    sampled_docs = plan.merge(sizes.toPandas()).fillna({"source": "null"})
    for source, target in expected.items():
        source_docs = sampled_docs[
            sampled_docs.source == ("null" if source is None else source)
        ]
        assert source_docs["size"].sum() == pytest.approx(target, abs=10)
    assert not plan.duplicated(["doc_id", "epoch"]).any() and set(plan.epoch) == {0, 1}
    shard_stats = plan.groupby("shard").agg(
        words=("size", "sum"), n=("size", "count"), last=("position", "max")
    )
    assert (
        len(shard_stats) > 10
        and shard_stats.words.max() < 1.2 * shard_stats.words.min()
    )
    assert (shard_stats["last"] == shard_stats.n - 1).all()
    with session_settings(spark, {"spark.filesets.broadcastBytes": "0"}):
        rerun = mixing.plan_mix(
            sizes.repartition(7), targets, shard_words=30_000, block_words=200
        ).toPandas()
    assert sorted(map(tuple, rerun.values)) == sorted(map(tuple, plan.values))


def test_sampled_documents_match_sequential_reference(spark, sizes):
    targets = standard_targets(sizes)
    expected = Counter()
    ordered_rows = sizes.where("size > 0").orderBy(xxhash64("doc_id", lit(0))).collect()
    for source, target in as_dict(targets, "source", "target").items():
        docs, remaining = [
            row for row in ordered_rows if row.source == source
        ], math.floor(target + 0.5)
        for index, row in itertools.cycle(enumerate(docs)):
            if row["size"] > remaining:
                candidates = [
                    (abs(row["size"] - remaining), row.doc_id)
                    for row in docs[index:]
                    if row["size"] < 2 * remaining
                ]
                expected.update(doc_id for _, doc_id in sorted(candidates)[:1])
                break
            expected[row.doc_id] += 1
            remaining -= row["size"]
    assert (
        Counter(row.doc_id for row in mixing.plan_mix(sizes, targets).collect())
        == expected
    )


def test_ties_for_remaining_budget_break_by_lowest_doc_id(spark):
    sizes = make_df(spark, [(doc_id, "a", 10) for doc_id in range(5, 25)], SIZES_SCHEMA)
    targets = make_df(
        spark, [("a", 200, 8.0)], "source string, source_size bigint, target double"
    )
    assert mixing.plan_mix(sizes, targets).collect() == [(5, 0, 10, 0, 0)]


def test_blocks_are_assigned_exactly_once_with_hypergeometric_counts(spark):
    quotas = {1: 12_000, 2: 27_999, 3: 1}
    assignments = mixing.assign_blocks_to_shards(
        make_df(spark, quotas.items(), "number bigint, quota bigint"), 400
    ).toPandas()
    assert all(
        sorted(assignments[assignments.number == source_id].block) == list(range(quota))
        for source_id, quota in quotas.items()
    )
    assert set(assignments.groupby("shard").size()) == {100}
    assert np.bincount(
        assignments[assignments.number == 1].shard
    ).var() == pytest.approx(100 * 0.3 * 0.7, rel=0.25)


def test_targets_are_capped_and_unweighted_sources_get_zero(spark):
    sizes = make_df(spark, [(1, "a", 10), (2, "b", 10), (3, "c", 10)], SIZES_SCHEMA)
    weights = make_df(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    assert as_dict(mixing.source_targets(sizes, weights, 9, 3), "source", "target") == {
        "a": 30,
        "b": 0,
        "c": 0,
    }


def test_mix_upsamples_full_rows_and_handles_edge_cases(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, long_text),
        (1, None, long_text),
        (2, None, long_text),
        (3, "a", None),
        (4, "a", ""),
        (None, "a", "no id"),
    ]
    docs = with_clashing_columns(make_df(spark, rows, DOCS_SCHEMA))
    sizes = mixing.document_sizes(docs)
    assert as_dict(sizes, "doc_id", "size") == {1: 300_000, 2: 300_000, 3: 0, 4: 0}
    mixed = mixing.apply_mix(docs, mixing.plan_mix(sizes, standard_targets(sizes)))
    assert mixed.columns == docs.columns
    assert sorted(row.doc_id for row in mixed.collect() if row.text == long_text) in (
        [1, 1, 2],
        [1, 2, 2],
    )


def test_empty_input_produces_empty_mix(spark):
    docs = make_df(spark, [], DOCS_SCHEMA)
    sizes = mixing.document_sizes(docs)
    assert mixing.apply_mix(
        docs, mixing.plan_mix(sizes, standard_targets(sizes))
    ).isEmpty()
