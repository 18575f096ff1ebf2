import math
import operator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spark_filesets.llm import bit_planes
from spark_filesets.llm.hard_negatives import mine_hard_negatives
from tests.support import assert_same_rows, make_df

LABELLED_SCHEMA = "vec_id long, embedding array<double>, label int"


@given(st.integers(0, 28), st.integers(0, 28), st.integers(1, 4), st.integers(0, 99))
def test_bit_plane_inner_products_match_matmul(anchor_bits, row_bits, n_groups, seed):
    rng = np.random.default_rng(seed)
    anchors, rows = (
        rng.integers(-(1 << bits), 1 << bits, (9, 8 * n_groups))
        for bits in (anchor_bits, row_bits)
    )
    anchors[0], rows[0], rows[1] = -(1 << anchor_bits), -(1 << row_bits), 0
    products = bit_planes.inner_products(
        bit_planes.subset_sums(anchors), bit_planes.pack_bit_planes(rows)
    )
    assert (products == anchors @ rows.T).all()


def brute_force_hard_negatives(rows, every, n_positives=5, n_negatives=10):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % every == 0
    ):
        scored = [
            (sum(map(operator.mul, anchor, vector)), i, label)
            for i, vector, label in quantized
            if i != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:n_positives]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[:n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("tiling", [{}, {"tile_anchors": 60, "tile_rows": 90}])
def test_triplets_match_brute_force_with_skewed_vectors_and_labels(spark, tiling):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (420, 11))
    labels = rng.choice([0, 0, 0, 1, 2, 3], 420)
    vectors[::3], labels[:2], labels[2] = vectors[0], 8, 9
    rows = list(zip(range(-20, 400), vectors.tolist(), labels.tolist()))
    triplets = mine_hard_negatives(
        make_df(spark, rows, LABELLED_SCHEMA).repartition(20),
        "vec_id % 2 = 0",
        **tiling,
    ).collect()
    assert len(triplets) > 5000
    assert_same_rows(triplets, brute_force_hard_negatives(rows, every=2))


def test_score_bounds_are_inclusive_and_ties_break_by_lowest_id(spark):
    scores = {
        1: (100, 0),
        2: (100, 0),
        3: (91, 1),
        4: (90, 1),
        5: (30, 1),
        6: (30, 1),
        7: (30, 1),
        8: (29, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    triplets = mine_hard_negatives(
        make_df(spark, rows, LABELLED_SCHEMA),
        "vec_id = 0",
        n_positives=1,
        n_negatives=3,
    )
    assert sorted(map(tuple, triplets.collect())) == [
        (0, 1, 1, 4, 100, 90),
        (0, 1, 2, 5, 100, 30),
        (0, 1, 3, 6, 100, 30),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0, 0.5, 7.0], 0),
        (2, [0.7], 1),
        (3, [], 0),
        (4, [0.0, 0.0], 1),
        (5, [-1.0, -1.0], 0),
        (6, [4e6, 1.0], 2),
        (7, [4e6 + 0.01, 3.0], 2),
        (8, [3e6 + 0.01, 5.0], 3),
    ]
    invalid_vectors = [
        None,
        [0.7, None],
        [0.7, math.nan],
        [0.7, -math.inf],
        [0.7, 1e300],
    ]
    invalid_rows = [
        *((10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (20, [0.7], None),
        (None, [0.7], 1),
    ]
    df = make_df(spark, [*valid_rows, *valid_rows[:3], *invalid_rows], LABELLED_SCHEMA)
    clashing_df = df.selectExpr(
        "*",
        *(f"'clash' AS {name}" for name in "id x total vector is_anchor rank".split()),
    )
    assert_same_rows(
        mine_hard_negatives(clashing_df, "true").collect(),
        brute_force_hard_negatives(valid_rows, every=1),
    )
    assert mine_hard_negatives(df, "false").collect() == []
    assert mine_hard_negatives(df.limit(0), "true").collect() == []
