"""Group embeddings by cosine similarity using multiprobe cross-polytope LSH.

Identical vectors are deduplicated into one weighted vector. Two vectors are candidates if one probes the other's
home bucket in any hash table. Only a vector's sign sketch is shuffled to all its buckets; the full vector is joined
in where the sketch finds a likely match. Candidates are verified in double precision within tiles, which return
counts and one link per member instead of pairs; a pair is counted only in the first bucket where it collides.

Vectors within half the threshold angle of the same centre are all linked to each other. Oversized buckets are
searched for such cliques first, so that their links can be counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.llm.batches import Columns, map_batches, map_groups
from spark_filesets.llm.sampling import bounded_sample
from spark_filesets.llm.tiles import (
    TILE_COLUMNS,
    joined,
    least_reachable,
    get_block_indices,
    tile_buckets,
)
from spark_filesets.llm.vector_index import VectorIndex
from spark_filesets.llm.vectors import l2_norms, to_matrix, select_valid_vectors
from spark_filesets.llm.words import RaggedArray
from spark_filesets.workspace import (
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

_COMPARISON_BATCH_SIZE = 256


def similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    probes: int = 3,
    miss: float = 1e-3,
    block_rows: int = 2048,
    sample_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Two vectors are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts a vector's direct
    links, ``component_id`` is the minimum id in its connected component, and only the vector with that id is ``kept``.
    There are no false positives; the false negative rate is about ``miss`` at the threshold and lower above it.
    The hash tables are fitted on at most ``sample_rows`` distinct vectors, then used to index all vectors.

    Vectors that are null, zero or contain a null or non-finite component have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and rows that share an id are deduplicated deterministically.
    Vectors may have any dimension, other columns are ignored regardless of their names, and an empty input
    returns no rows.
    """
    valid_vectors = select_valid_vectors(vectors).where("exists(vector, x -> x <> 0)")
    digests = valid_vectors.selectExpr(
        "id",
        "xxhash64(vector) AS h1",
        "xxhash64(1, vector) AS h2",
        "size(vector) AS size",
    )
    canonical_ids, metrics = scratch_table_with_metrics(
        with_group_totals(
            digests, ["h1", "h2"], spread_by=["id"], first="min(id)", weight="count(*)"
        ).selectExpr("id AS vec_id", "first AS id", "weight", "size"),
        n="count_if(vec_id = id)",
        dimension="coalesce(max(size), 1)",
    )
    sample = bounded_sample(
        valid_vectors.select("vector").distinct(), metrics["n"], sample_rows
    )["vector"]
    index = VectorIndex.fitted(
        _rescale_vectors(sample, metrics["dimension"]),
        metrics["n"],
        threshold,
        probes,
        miss,
    )
    matcher = _Matcher(index, metrics["dimension"], threshold)
    distinct_vectors = valid_vectors.join(
        canonical_ids.where("vec_id = id").select("id", "weight"), "id"
    )
    points_schema = (
        f"{distinct_vectors.schema.toDDL()}, sketch binary, buckets array<bigint>"
    )
    points = scratch_table(map_batches(distinct_vectors, matcher.place, points_schema))
    weighted_vectors = points.select("id", "weight", "vector")

    large_buckets = lookup_table(
        _explode_buckets(points.select("id", "buckets"), probes)
        .groupBy("bucket")
        .agg(
            count("*").alias("n"),
            expr("min_by(id, xxhash64(id)) FILTER (WHERE at_home) AS centre"),
        )
        .where(f"n > {block_rows}")
    )
    large_bucket_rows = scratch_table(
        _explode_buckets(points.select("id", "buckets"), probes).join(
            large_buckets, "bucket"
        )
    )
    cliques = _find_cliques(large_bucket_rows, weighted_vectors, matcher)
    labels = lookup_table(cliques.select("id", "label"))
    labelled = points.join(labels, "id", "left").selectExpr(
        "id", "coalesce(label, id) AS label", "sketch", "buckets"
    )
    small_bucket_rows = _explode_buckets(labelled, probes).join(
        large_buckets, "bucket", "left_anti"
    )
    rows_to_tile = large_bucket_rows.join(labelled, "id").selectExpr(
        "bucket", "id", "at_home", "label", "1 AS cost"
    )
    tiled_rows = (
        tile_buckets(scratch_table(rows_to_tile), block_rows)
        .drop("cost")
        .join(points.select("id", "sketch"), "id")
    )
    tiles = small_bucket_rows.selectExpr(
        "*", "0L AS low", "0L AS high", "0L AS block"
    ).unionByName(tiled_rows)
    tile_links = _verified_links(tiles, weighted_vectors, matcher)

    clique_links = cliques.selectExpr(
        "id", "clique_weight - weight AS n_links", "label AS leader"
    )
    links = tile_links.unionByName(clique_links).where("n_links > 0")
    components = least_reachable(
        links.where("id <> leader").selectExpr("id AS a", "leader AS b").distinct()
    )
    link_counts = (
        links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "id")
    )
    groups = salted_join(
        canonical_ids, link_counts, ["id"], "left", spread_by=["vec_id"]
    )
    all_ids = (
        vectors.selectExpr("bigint(vec_id) AS vec_id")
        .where("vec_id IS NOT NULL")
        .distinct()
    )
    return (
        all_ids.join(groups, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(weight - 1, 0) AS n_links",
            "coalesce(component_id, id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _explode_buckets(points: DataFrame, probes: int) -> DataFrame:
    """Explode ``buckets`` into one row per ``bucket``, with ``at_home`` marking the first probe in each hash table."""
    other_columns = points.drop("buckets").columns
    exploded = points.selectExpr(
        *other_columns, "posexplode(buckets) AS (number, bucket)"
    )
    return exploded.selectExpr(
        *other_columns, "bucket", f"number % {probes} = 0 AS at_home"
    )


def _verified_links(
    tiles: DataFrame, weighted_vectors: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return ``id, n_links, leader`` per tile and linked member, joining only vectors that pass the sketch filter."""
    candidates = lookup_table(
        map_groups(
            tiles, TILE_COLUMNS, matcher.screen, tiles.drop("sketch").schema.toDDL()
        ),
        "80",
    )
    output_schema = "id bigint, n_links bigint, leader bigint"
    return scratch_table(
        map_groups(
            weighted_vectors.join(candidates, "id"),
            TILE_COLUMNS,
            matcher.compare,
            output_schema,
        )
    )


def _find_cliques(
    large_bucket_rows: DataFrame, weighted_vectors: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return ``id, weight, label, clique_weight`` for the vectors that are close to an oversized bucket's centre.

    The centre is chosen at random from the bucket's ``at_home`` vectors. Each vector is assigned to the first of its
    buckets' centres that is close enough, in the same random order, so near-duplicates get the same centre.
    """
    candidate_ids = scratch_table(large_bucket_rows.select("id", "centre").distinct())
    centres = weighted_vectors.selectExpr("id AS centre", "vector AS centre_vector")
    candidate_pairs = salted_join(
        candidate_ids, centres, ["centre"], spread_by=["id"]
    ).join(weighted_vectors, "id")
    assignments = (
        scratch_table(
            map_batches(
                candidate_pairs,
                matcher.close_to_centre,
                "id bigint, weight bigint, centre bigint",
            )
        )
        .groupBy("id", "weight")
        .agg(expr("min_by(centre, xxhash64(centre)) AS centre"))
    )
    return scratch_table(
        with_group_totals(
            assignments,
            ["centre"],
            spread_by=["id"],
            clique_weight="sum(weight)",
            label="min(id)",
        )
    )


def _iter_comparison_batches(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each block's ``at_home`` row indices, paired with all row indices of the other block."""
    at_home = tile["at_home"].to_numpy(zero_copy_only=False)
    left, right = get_block_indices(tile)
    for block_idx, probe_idx in (
        [(left, right)]
        if np.array_equal(left, right)
        else [(left, right), (right, left)]
    ):
        home_idx = block_idx[at_home[block_idx]]
        for start in range(0, len(home_idx), _COMPARISON_BATCH_SIZE):
            yield home_idx[start : start + _COMPARISON_BATCH_SIZE], probe_idx


def _rescale_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Scale vectors by powers of two, which preserves cosines and keeps squared norms in floating-point range."""
    matrix = to_matrix(vectors, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _Matcher:
    index: VectorIndex
    dimension: int
    threshold: float

    def _rows(self, vectors: pa.Array) -> np.ndarray:
        return _rescale_vectors(vectors, self.dimension)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = self._rows(batch["vector"])
            sketches = [words.tobytes() for words in self.index.sketch(vectors)]
            buckets = self.index.buckets(vectors)
            yield *batch.columns, sketches, pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )

    def close_to_centre(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        for batch in batches:
            vectors = self._rows(batch["vector"])
            centres = self._rows(batch["centre_vector"])
            cosines = (vectors * centres).sum(axis=1) / (
                l2_norms(vectors) * l2_norms(centres)
            )
            yield batch.select(["id", "weight", "centre"]).filter(
                cosines >= half_angle_cosine
            ).columns

    def screen(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the tile's rows whose sketch is close to one with a different label, dropping the sketch column."""
        sketches = RaggedArray.from_binary(tile["sketch"], np.uint64).values.reshape(
            len(tile), -1
        )
        labels = tile["label"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        for home_idx, probe_idx in _iter_comparison_batches(tile):
            is_close = self.index.sketcher.close(
                sketches[home_idx], sketches[probe_idx]
            )
            is_close &= np.not_equal.outer(labels[home_idx], labels[probe_idx])
            is_candidate[home_idx[is_close.any(axis=1)]] = is_candidate[
                probe_idx[is_close.any(axis=0)]
            ] = True
        if is_candidate.any():
            yield tile.drop_columns("sketch").filter(is_candidate).columns

    def compare(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the id, weighted link count and component representative of rows with links counted in this tile."""
        ids = tile["id"].to_numpy()
        weights = tile["weight"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        representatives = np.arange(len(tile))
        for home_idx, probe_idx in self._links(tile):
            np.add.at(n_links, home_idx, weights[probe_idx])
            np.add.at(n_links, probe_idx, weights[home_idx])
            representatives = joined(representatives, home_idx, probe_idx)
        yield ids[n_links > 0], n_links[n_links > 0], ids[representatives[n_links > 0]]

    def _links(self, tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of the pairs that meet the threshold and are counted in this tile."""
        vectors = self._rows(tile["vector"])
        ids = tile["id"].to_numpy()
        labels = tile["label"].to_numpy()
        norms = l2_norms(vectors)
        table = tile["bucket"][0].as_py() // self.index.hasher.n_buckets
        for home_idx, probe_idx in _iter_comparison_batches(tile):
            cosines = (
                vectors[home_idx]
                @ vectors[probe_idx].T
                / np.outer(norms[home_idx], norms[probe_idx])
            )
            is_linked = (cosines >= self.threshold) & np.not_equal.outer(
                labels[home_idx], labels[probe_idx]
            )
            if is_linked.any():
                a = home_idx[is_linked.any(axis=1)]
                b = probe_idx[is_linked.any(axis=0)]
                is_first_collision = self._meet_first(
                    vectors[a], vectors[b], np.less.outer(ids[a], ids[b]), table
                )
                i, j = np.nonzero(
                    is_linked[is_linked.any(axis=1)][:, is_linked.any(axis=0)]
                    & is_first_collision
                )
                yield a[i], b[j]

    def _meet_first(
        self,
        home_vectors: np.ndarray,
        probe_vectors: np.ndarray,
        home_id_is_smaller: np.ndarray,
        table: int,
    ) -> np.ndarray:
        """Return a mask of the pairs that did not collide in an earlier hash table.

        A pair that collides in both home buckets is counted in the home bucket of the smaller id.
        """
        home_keys = self.index.buckets(home_vectors)
        probe_keys = self.index.buckets(probe_vectors)
        is_duplicate = np.zeros(home_id_is_smaller.shape, bool)
        for probe in range(self.index.hasher.probes):
            is_duplicate |= (
                np.equal.outer(home_keys[:, table, probe], probe_keys[:, table, 0])
                & ~home_id_is_smaller
            )
            for earlier_table in range(table):
                is_duplicate |= np.equal.outer(
                    home_keys[:, earlier_table, probe], probe_keys[:, earlier_table, 0]
                )
                is_duplicate |= np.equal.outer(
                    home_keys[:, earlier_table, 0], probe_keys[:, earlier_table, probe]
                )
        return ~is_duplicate
