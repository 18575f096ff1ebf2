import itertools
import random

import numpy as np
import pytest

from spark_filesets.llm import setsketch
from spark_filesets.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from spark_filesets.llm.tiles import tile_buckets
from spark_filesets.llm.words import RaggedArray
from spark_filesets.session import session_settings
from tests.llm.corpus import DOCS_SCHEMA, documents, with_clashing_columns, words
from tests.support import as_dict, make_df


def brute_force_groups(texts, threshold_pct):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


def collect_groups(docs, *args, **kwargs):
    return as_dict(
        near_duplicate_groups(docs, *args, **kwargs),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def edited(rng, original, n_edits):
    copy = list(original)
    for position in rng.sample(range(len(copy)), n_edits):
        copy[position] = words(rng, 1)[0]
    return copy


def build_sketches(*sets):
    return setsketch.sketch(
        RaggedArray.of_sizes(np.concatenate(sets), np.array(list(map(len, sets))))
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    small, large, union, empty = build_sketches(
        elements[:3], elements[2:], elements, elements[:0]
    )
    assert (setsketch.merge(small, large) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "n_left, n_right, n_common",
    [(1000, 1000, 920), (1000, 1000, 500), (400, 1000, 400)],
)
def test_jaccard_estimate_approximates_true_similarity(n_left, n_right, n_common):
    similarity = n_common / (n_left + n_right - n_common)
    unions = np.random.default_rng(1).integers(
        0, 2**64, (200, n_left + n_right - n_common), np.uint64
    )
    left = build_sketches(*unions[:, :n_left])
    right = build_sketches(*unions[:, -n_right:])
    estimates, log_likelihood_ratios = setsketch.estimate_jaccard(
        left, right, np.full(200, n_left), np.full(200, n_right), 0.85
    )
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.04
    )
    if n_left == n_right:
        assert ((log_likelihood_ratios > 9) == (similarity < 0.85)).all()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_when_buckets_span_many_blocks(spark, percent):
    rng = random.Random(percent)
    original = words(rng, 100)
    shared_prefix = words(rng, 70)
    window_source = words(rng, 400)
    texts = [edited(rng, original, rng.randint(1, 3)) for _ in range(150)] + [
        original
    ] * 100
    texts += [shared_prefix + words(rng, rng.randint(2, 25)) for _ in range(120)]
    texts += [window_source[start : start + 100] for start in range(0, 300, 6)]
    texts += [words(rng, rng.randint(1, 60)) for _ in range(40)]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    with session_settings(spark, {"spark.filesets.broadcastBytes": "0"}):
        assert collect_groups(
            documents(spark, texts), percent / 100, block_cost=30_000
        ) == brute_force_groups(texts, percent)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    long_doc = words(rng, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a a a a a a a",
        "A a a a a",
    ]
    texts += map(
        " ".join,
        [
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
            long_doc,
            edited(rng, long_doc, 50),
            long_doc[:100_000],
        ],
    )
    groups = collect_groups(with_clashing_columns(documents(spark, texts)), 0.85)
    assert groups == brute_force_groups(texts, 85)
    assert [
        doc_id for doc_id, (_, _, is_kept) in sorted(groups.items()) if not is_kept
    ] == [5, 10, 12, 16]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "same text"),
        (3, "same text"),
        (4, "Same text"),
        (5, None),
        (None, "no id"),
    ]
    docs = with_clashing_columns(make_df(spark, rows, DOCS_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and as_dict(
        deduplicated, "doc_id", "text"
    ) == {3: "same text", 5: None}
    assert collect_groups(documents(spark, [])) == {}


def test_tile_count_is_linear_for_bucket_dominated_by_one_label(spark):
    members = spark.range(10_000).selectExpr(
        "7L AS bucket", "id", "least(id, 3) AS label", "1 AS cost"
    )
    tiles = tile_buckets(members, 100).groupBy("low", "high").count().toPandas()
    assert len(tiles) == 101 and tiles["count"].max() < 200
    assert tile_buckets(members.where("label = 3"), 100).isEmpty()
