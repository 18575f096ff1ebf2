import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spark_filesets.llm import postings
from spark_filesets.llm.filter_audit import (
    audit_filters,
    find_cheapest_filter_orders,
    build_posting_lists,
    find_single_filter_failures,
    compute_text_metrics,
)
from spark_filesets.session import session_settings
from tests.llm.corpus import DOCS_SCHEMA, with_clashing_columns
from tests.support import as_dict, assert_same_rows, make_df

VERDICTS_SCHEMA = (
    "doc_id long, part string, own boolean, step boolean, `a.b` boolean, good boolean"
)
FILTERS = ["own", "step", "a.b"]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}

id_sets = st.sets(
    st.integers(-40, 300) | st.sampled_from([-(2**63), 2**63 - 1]), max_size=200
)


@given(st.lists(id_sets, min_size=1, max_size=5))
def test_galloping_merges_match_set_operations(sets):
    posting_lists = [np.array(sorted(ids), np.int64) for ids in sets]
    assert postings.union(*posting_lists).tolist() == sorted(set.union(*sets))
    assert postings.difference(*posting_lists).tolist() == sorted(set.difference(*sets))


def random_verdicts(n):
    """Generate filter results skewed towards one ``part``, with IDs spanning the full 64-bit range."""
    rng = random.Random(3)
    parts = ["hot"] * 6 + ["", "b"]
    probabilities = (0.5, 0.2, 0.9, 0.4)
    return [
        (
            rng.getrandbits(64) - 2**63,
            rng.choice(parts),
            *(rng.random() < p for p in probabilities),
        )
        for _ in range(n)
    ]


def reference_audit(rows):
    for part in {row[1] for row in rows}:
        docs = [
            ({name for name, failed in zip(FILTERS, row[2:]) if failed}, row[5])
            for row in rows
            if row[1] == part
        ]
        steps = []
        for order in itertools.permutations(FILTERS):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                n_redundant = sum(name in failures for failures, _ in docs) - len(
                    removed
                )
                n_unique = sum(failures == {name} for failures, _ in docs)
                n_good = sum(bool(is_good) for _, is_good in removed)
                steps.append(
                    (
                        part,
                        order,
                        step,
                        name,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        n_good,
                    )
                )
        yield from (
            (*step, sum(other[5] for other in steps if other[3] == step[3]))
            for step in steps
        )


def collect_audit(verdicts):
    return [
        (row[0], tuple(row[1]), *row[2:])
        for row in audit_filters(verdicts, FILTERS, ["good"]).collect()
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_audit_matches_reference_for_every_filter_order(spark):
    rows = [*random_verdicts(600), (5, "clean", False, False, False, True)]
    with session_settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            collect_audit(make_df(spark, rows, VERDICTS_SCHEMA)), reference_audit(rows)
        )


def test_splits_large_part_into_bounded_sorted_id_ranges(spark):
    rows = random_verdicts(600)
    with session_settings(spark, SMALL_BATCH_CONF):
        ranges = sorted(
            build_posting_lists(make_df(spark, rows, VERDICTS_SCHEMA), FILTERS)
            .where("part = 'hot'")
            .collect()
        )
    assert max(row.n_docs for row in ranges) <= 50
    assert all(
        previous.last_id < current.first_id
        for previous, current in itertools.pairwise(ranges)
    )
    failing_ids = [doc_id for row in ranges for doc_id in row.lists[0]]
    assert failing_ids == sorted(row[0] for row in rows if row[1] == "hot" and row[2])


def test_finds_documents_that_fail_exactly_one_filter(spark):
    rows = [*random_verdicts(600), (5, None, None, True, False, None)]
    verdicts = with_clashing_columns(
        make_df(
            spark,
            [*rows, rows[-1], (None, "b", True, False, False, False)],
            VERDICTS_SCHEMA,
        )
    )
    expected = [
        (row[1] or "", FILTERS[row[2:5].index(True)], row[0])
        for row in rows
        if row[2:5].count(True) == 1
    ]
    with session_settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(
            find_single_filter_failures(verdicts, FILTERS).collect(), expected
        )
    assert find_single_filter_failures(
        make_df(spark, [], VERDICTS_SCHEMA), FILTERS
    ).isEmpty()


def test_cheapest_filter_order_matches_brute_force(spark):
    rows = [*random_verdicts(300), (5, "tied", False, False, False, True)]
    costs = {"own": 0.25, "step": 1, "a.b": 9}

    def compute_cost(part, order):
        remaining, total = [row for row in rows if row[1] == part], 0
        for name in order:
            remaining, total = [
                row for row in remaining if not row[2 + FILTERS.index(name)]
            ], total + len(remaining) * costs[name]
        return total

    def find_best_and_worst(part):
        ranked = sorted(
            (compute_cost(part, order), list(order))
            for order in itertools.permutations(FILTERS)
        )
        return *ranked[0], ranked[-1][0]

    audit = audit_filters(make_df(spark, rows, VERDICTS_SCHEMA), FILTERS)
    actual = as_dict(
        find_cheapest_filter_orders(audit, costs),
        "part",
        "cost",
        "filter_order",
        "worst_cost",
    )
    assert actual == {
        part: find_best_and_worst(part) for part in {row[1] for row in rows}
    }
    with pytest.raises(PySparkException, match="no cost"):
        find_cheapest_filter_orders(audit, {"own": 1}).collect()


def test_audit_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, True, None, False, None),
        (1, "", False, True, False, True),
        (2, "", None, None, None, None),
        (2, "", None, None, None, None),
        (None, "nameless", True, True, True, True),
    ]
    normalized = [(1, "", True, True, False, True), (2, "", False, False, False, False)]
    assert_same_rows(
        collect_audit(with_clashing_columns(make_df(spark, rows, VERDICTS_SCHEMA))),
        reference_audit(normalized),
    )
    assert collect_audit(make_df(spark, [], VERDICTS_SCHEMA)) == []


def test_rejects_empty_duplicate_or_too_many_filters(spark):
    for filters in ([], ["own", "own"], list("abcdefg")):
        with pytest.raises(ValueError):
            audit_filters(make_df(spark, [], VERDICTS_SCHEMA), filters)


def test_text_metrics_use_full_text_and_flag_duplicates_except_lowest_id(spark):
    long_text = "word " * 400_000 + "END#"
    texts = [
        (9, None),
        (4, ""),
        (2, "a A\x0ba b\x1cÉ😀 |"),
        (7, long_text),
        (7, long_text),
        (8, long_text),
        (None, ""),
    ]
    metrics = compute_text_metrics(
        with_clashing_columns(make_df(spark, texts, DOCS_SCHEMA))
    )
    assert as_dict(metrics, *metrics.columns) == {
        9: (0, 0, 0, 0, 0, True),
        4: (0, 0, 0, 0, 0, False),
        2: (4, 4, 12, 1, 1, False),
        7: (400_001, 2, 2_000_004, 3, 1, False),
        8: (400_001, 2, 2_000_004, 3, 1, True),
    }
