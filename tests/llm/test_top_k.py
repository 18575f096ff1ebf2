import numpy as np
import pytest

from spark_filesets.llm import top_k
from spark_filesets.llm.cover_tree import CoverTree, DualTreeSearch
from spark_filesets.llm.top_k import top_k_inner_products
from tests.llm.corpus import VECTORS_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, make_df


def clustered(rng, n, dimension=8):
    centres = rng.integers(-200, 200, (30, dimension))
    return (
        centres[rng.integers(0, 30, n)] + rng.integers(-4, 5, (n, dimension))
    ).astype(float)


def brute_force_top_k(points, query_ids, k):
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable")
            if neighbour_id != query_id
        ][:k]
        yield from (
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(top_ids, 1)
        )


def test_each_node_covers_its_points_and_partitions_them_among_children():
    points = clustered(np.random.default_rng(0), 3000)
    tree = CoverTree.build(np.arange(3000), points)
    assert (points[tree.ids] == tree.points).all() and sorted(tree.ids) == list(
        range(3000)
    )
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        distances = np.linalg.norm(
            tree.points[start : start + size] - tree.centres(node), axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        if tree.n_children[node]:
            children = tree.children(np.array([node]))
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )


@pytest.mark.parametrize(
    ("scale", "bytes_per_number"), [(1, 2), (1001, 4), (1e100 / 3, 8)]
)
def test_tree_serialisation_uses_narrowest_lossless_dtype(scale, bytes_per_number):
    tree = CoverTree.build(
        np.arange(1000), scale * clustered(np.random.default_rng(3), 1000, 64)
    )
    serialised = tree.to_bytes()
    deserialised = CoverTree.from_bytes(serialised)
    assert (
        deserialised.points.dtype == np.float64
        and (deserialised.points == tree.points).all()
    )
    assert len(serialised) // tree.points.size == bytes_per_number


def test_dual_tree_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    points = clustered(np.random.default_rng(1), 6000)
    ids = np.arange(6000)
    query_tree = CoverTree.build(ids[::5], points[::5])
    search = DualTreeSearch(
        query_tree, CoverTree.build(ids, points), 3, np.full(1200, -np.inf)
    )
    assert search.ids.ravel().tolist() == [
        neighbour_id
        for _, _, neighbour_id, _ in brute_force_top_k(points, query_tree.ids, 3)
    ]
    assert search.n_scored < 0.2 * 1200 * 6000


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("kind", ["clustered", "ties", "hot"])
def test_multi_block_search_matches_brute_force(spark, kind):
    rng = np.random.default_rng(2)
    points = (
        rng.integers(-1, 2, (1500, 4)).astype(float)
        if kind == "ties"
        else clustered(rng, 1500)
    )
    if kind == "hot":
        points[::3] = 2 * points[0]
    vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA).repartition(3)
    result_df = top_k_inner_products(
        vectors.where("vec_id % 4 = 0"), vectors, 5, block_rows=100, fan_out=8
    )
    assert_same_rows(
        result_df.collect(), brute_force_top_k(points, range(0, 1500, 4), 5)
    )


def test_visits_per_query_block_stay_bounded_as_cluster_count_grows(spark, monkeypatch):
    def search_spy(visits, *args):
        visit_counts.append(visits.count())
        return original_search(visits, *args)

    original_search = top_k._search
    visit_counts = []
    rng = np.random.default_rng(4)
    monkeypatch.setattr(top_k, "_search", search_spy)
    for n_clusters in (20, 160):
        points = rng.choice([-100.0, 100.0], (n_clusters, 32)).repeat(50, axis=0)
        points += rng.integers(-2, 3, points.shape)
        vectors = make_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
        result_df = top_k_inner_products(
            vectors.where("vec_id % 10 = 0"), vectors, 3, block_rows=60
        )
        assert_same_rows(
            result_df.collect(), brute_force_top_k(points, range(0, len(points), 10), 3)
        )
        assert sum(visit_counts[-2:]) < 6 * n_clusters


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [-3]),
        (1, [-3]),
        (2, []),
        (3, None),
        (4, [None, 1]),
        (None, [9, 9]),
    ]
    vectors = with_clashing_columns(
        make_df(spark, [*rows, (5, [np.nan, 1]), (6, [np.inf, 1])], VECTORS_SCHEMA)
    )
    result_df = top_k_inner_products(vectors.where("vec_id IN (0, 3, 5)"), vectors, 5)
    assert_same_rows(result_df.collect(), [(0, 1, 2, 0.0), (0, 2, 1, -3.0)])
    assert top_k_inner_products(vectors, vectors.where("false"), 5).isEmpty()
    assert top_k_inner_products(
        vectors.where("false"), vectors.where("false"), 5
    ).isEmpty()
