from collections import Counter

import numpy as np
import pytest

from spark_filesets.llm import vector_index
from spark_filesets.llm.cross_polytope import CrossPolytopeHash, rotate
from spark_filesets.llm.sign_sketch import SignSketcher
from spark_filesets.llm.similar_vectors import similar_vector_groups
from spark_filesets.llm.vector_index import VectorIndex
from tests.llm.corpus import VECTORS_SCHEMA, with_clashing_columns
from tests.support import as_dict, make_df


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(points):
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.9
    component_ids = np.arange(len(points))
    while (
        (propagated_ids := np.where(adjacency, component_ids, len(points)).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    return {
        vec_id: (
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(points))
    }


def collect_groups(vectors, **options):
    return as_dict(
        similar_vector_groups(vectors, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_rotation_preserves_angles_and_hashing_is_batch_independent():
    points = np.random.default_rng(0).normal(size=(50, 40))
    hasher = CrossPolytopeHash.random(40, 5000, 3, 4)
    rotated = rotate(points, hasher.signs)[:, 1, 1]
    assert rotated @ rotated.T == pytest.approx(points @ points.T, abs=1e-3)
    buckets = hasher.buckets(points)
    assert (buckets[7] == hasher.buckets(points[7:8])[0]).all()
    assert (buckets // hasher.n_buckets == np.arange(3)[:, None]).all() and len(
        np.unique(buckets[0])
    ) == 12


def generate_anisotropic_vectors(rng, n, mean_cosine, dimension=64):
    """Generate unit vectors biased towards a common direction, like real model embeddings."""
    return l2_normalize(
        np.sqrt(mean_cosine)
        + np.sqrt(1 - mean_cosine) * rng.normal(size=(n, dimension))
    )


def recall(index, points, neighbours):
    point_buckets = index.buckets(points)
    neighbour_buckets = index.buckets(neighbours)
    passes_sketch_filter = index.sketcher.close(
        index.sketch(points), index.sketch(neighbours)
    ).diagonal()
    return (
        (
            (point_buckets[:, :, :1] == neighbour_buckets)
            | (neighbour_buckets[:, :, :1] == point_buckets)
        ).any(axis=(1, 2))
        & passes_sketch_filter
    ).mean()


@pytest.mark.parametrize("n_rows", [1, 5_000_000, 13_000_000_000])
def test_recall_at_threshold_holds_across_table_sizes(n_rows):
    rng = np.random.default_rng(5)
    index = VectorIndex.fitted(
        generate_anisotropic_vectors(rng, 2000, 0), n_rows, 0.9, 3, 1e-3
    )
    points = generate_anisotropic_vectors(rng, 2000, 0)
    assert recall(index, points, generate_vectors_at_cosine(rng, points, 0.9)) >= 0.99


@pytest.mark.parametrize("mean_cosine, share_compared", [(0.5, 0.01), (0.7, 0.2)])
def test_large_anisotropic_table_produces_few_candidate_pairs(
    mean_cosine, share_compared
):
    rng = np.random.default_rng(6)
    index = VectorIndex.fitted(
        generate_anisotropic_vectors(rng, 2000, mean_cosine), 100_000_000, 0.9, 3, 1e-3
    )
    points = generate_anisotropic_vectors(rng, 500, mean_cosine)
    buckets = index.buckets(points)
    primary_bucket_sizes = Counter(buckets[:, :, 0].ravel().tolist())
    n_compared = (
        sum(primary_bucket_sizes[bucket] for bucket in buckets.ravel().tolist())
        - primary_bucket_sizes.total()
    )
    assert n_compared < share_compared * 500 * 499 / 2
    assert recall(index, points, generate_vectors_at_cosine(rng, points, 0.9)) >= 0.99


def test_anisotropic_vector_groups_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base_points = generate_anisotropic_vectors(rng, 900, 0.6)
    points = np.concatenate(
        [
            base_points,
            generate_vectors_at_cosine(rng, base_points[:50], 0.901),
            generate_vectors_at_cosine(rng, base_points[50:100], 0.899),
        ]
    )
    monkeypatch.setattr(vector_index, "_SENDING_COST", 1)
    assert VectorIndex.fitted(points, len(points), 0.9, 3, 1e-5).viewpoint.any()
    assert collect_groups(
        make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA), miss=1e-5
    ) == brute_force_groups(points)


@pytest.mark.parametrize("dimension", [2, 48, 64, 768])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_distant_pairs(dimension):
    rng = np.random.default_rng(3)
    sketcher = SignSketcher.tuned(dimension, 0.9, 1e-4)
    points = l2_normalize(
        np.concatenate([rng.normal(size=(1000, dimension)), np.eye(dimension)])
    )
    sketches = sketcher.sketch(points)
    near_sketches, far_sketches = (
        sketcher.sketch(generate_vectors_at_cosine(rng, points, cosine))
        for cosine in (0.9, 0.3)
    )
    assert sketcher.close(sketches, near_sketches).diagonal().mean() >= 0.999
    assert sketcher.close(sketches, far_sketches).diagonal().mean() <= 0.001
    assert (
        sketches[7].nbytes == 32 and (sketches[7] == sketcher.sketch(points[7:8])).all()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_with_skewed_buckets_and_chains(spark):
    rng = np.random.default_rng(1)
    base_points = l2_normalize(rng.normal(size=(200, 48)))
    dense_cluster = generate_vectors_at_cosine(
        rng, np.tile(base_points[0], (400, 1)), 1 - rng.random((400, 1)) ** 4 * 0.15
    )
    chain = [base_points[1:2]]
    for _ in range(30):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.91))
    duplicates = np.tile(base_points[2], (300, 1))
    above_threshold = generate_vectors_at_cosine(rng, base_points[2:60], 0.901)
    below_threshold = generate_vectors_at_cosine(rng, base_points[60:120], 0.899)
    points = rng.permutation(
        np.concatenate(
            [
                base_points,
                dense_cluster,
                *chain,
                duplicates,
                7 * above_threshold,
                below_threshold,
            ]
        )
    )
    vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA).repartition(3)
    assert collect_groups(vectors, miss=1e-6, block_rows=150) == brute_force_groups(
        points
    )


def test_invalid_and_zero_vectors_form_singleton_groups(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300]),
        (3, [1e-300, 1e-302]),
        (None, [1, 0]),
        (4, [-1, 0]),
    ]
    degenerate_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [np.nan, 0],
        [np.inf, 0],
        [np.inf, 0],
    ]
    vectors = with_clashing_columns(
        make_df(spark, rows + list(enumerate(degenerate_vectors, 5)), VECTORS_SCHEMA)
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in range(4, 14)}
    assert collect_groups(vectors) == {
        1: (2, 1, True),
        2: (2, 1, False),
        3: (2, 1, False),
        **singletons,
    }
    assert collect_groups(vectors.where("false")) == {}
