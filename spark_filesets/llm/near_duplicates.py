"""Near-duplicate detection on word shingles, using locality-sensitive hashing (LSH) over SetSketch registers.

Documents with identical shingle sets are deduplicated first. Sets that match on a band of registers share a
bucket. Within a bucket, the joint likelihood of two sketches prunes most pairs, and the remaining candidates are
verified against their full sets. Matching runs in two passes. The first compares each member only with its
bucket's most central member, which resolves near-duplicate clusters of any size in linear time. The second
compares, in tiles, all members that are still in different connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.llm import setsketch
from spark_filesets.llm.batches import Columns, map_groups, map_texts
from spark_filesets.llm.documents import deduplicate_by_id
from spark_filesets.llm.id_sets import IdSet
from spark_filesets.llm.tiles import (
    TILE_COLUMNS,
    joined,
    least_reachable,
    get_block_indices,
    tile_buckets,
)
from spark_filesets.llm.words import RaggedArray, hash_words, shingle_sets, split_words
from spark_filesets.workspace import lookup_table, scratch_table

# Approximate number of shingles per block. Each member costs at least _MEMBER_COST, which caps members per block.
_BLOCK_COST = 1 << 20
_MEMBER_COST = 1 << 11
_PAIRS_PER_BATCH = 4096
_CELLS_PER_BATCH = 1 << 22


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    width: int = 5,
    miss: float = 1e-4,
    block_cost: int = _BLOCK_COST,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into near-duplicate groups, returning ``doc_id, n_shingles, component_id, kept``.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.
    There are no false positives. The false negative rate is about ``miss`` at the threshold, and much lower for
    more similar pairs.

    A text with fewer than ``width`` words forms a single shingle. Null or blank text has no shingles and never
    matches. Rows with a null id are dropped, and duplicate ids are resolved deterministically. Texts are not
    truncated, other columns are ignored regardless of their names, and empty input returns no rows.
    """
    matcher = _Matcher(
        Fraction(threshold).limit_denominator(10**6),
        width,
        setsketch.band_width(threshold, miss),
        miss,
    )
    docs = deduplicate_by_id(docs).selectExpr("bigint(doc_id) AS id", "text")
    signatures = scratch_table(
        map_texts(
            docs,
            matcher.sign,
            "n_shingles bigint, fingerprint binary, buckets array<bigint>",
            ["id"],
        )
    )
    exact_groups = scratch_table(
        with_group_totals(
            signatures.drop("buckets"),
            ["fingerprint"],
            spread_by=["id"],
            first="min(id)",
        ).selectExpr(
            "id AS doc_id", "n_shingles", "if(n_shingles = 0, id, first) AS id"
        )
    )
    exact_duplicate_ids = IdSet(
        exact_groups.where("doc_id <> id").selectExpr("doc_id AS id")
    )
    members = _find_bucket_collisions(exact_duplicate_ids.others(signatures))
    candidate_docs = IdSet(members.select("id").distinct()).among(docs)
    features = scratch_table(
        map_texts(
            candidate_docs,
            matcher.describe,
            "size bigint, sketch binary, shingles binary",
            ["id"],
        )
    )

    centre_edges = scratch_table(
        _links(_build_centre_tiles(members, block_cost), features, matcher)
    )
    labelled = members.join(least_reachable(centre_edges), "id", "left").selectExpr(
        "bucket", "band", "id", "coalesce(component_id, id) AS label", "cost"
    )
    remaining_edges = _links(
        tile_buckets(scratch_table(labelled), block_cost), features, matcher
    )
    components = least_reachable(centre_edges.unionByName(remaining_edges))
    return (
        salted_join(exact_groups, components, ["id"], "left", spread_by=["doc_id"])
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, id) AS component_id"
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns."""
    duplicate_ids = IdSet(
        near_duplicate_groups(docs, threshold).where("NOT kept").select("doc_id")
    )
    return duplicate_ids.others(deduplicate_by_id(docs))


def _find_bucket_collisions(unique_signatures: DataFrame) -> DataFrame:
    """Return ``bucket, band, id, cost, bucket_cost`` for each member of a bucket with multiple distinct sets.

    Most buckets contain a single set, so only the keys are counted first and just the colliding ones are looked up.
    """
    bucketed = unique_signatures.where("n_shingles > 0").selectExpr(
        "id",
        f"greatest(n_shingles, {_MEMBER_COST}) AS cost",
        "posexplode(buckets) AS (band, bucket)",
    )
    shared_buckets = IdSet(
        bucketed.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return scratch_table(
        with_group_totals(
            shared_buckets.among(bucketed),
            ["bucket"],
            spread_by=["id"],
            bucket_cost="sum(cost)",
        )
    )


def _build_centre_tiles(members: DataFrame, block_cost: int) -> DataFrame:
    """Build tiles pairing each member with its buckets' centres, the members with the highest total bucket cost."""
    scored = members.withColumn(
        "company", F.sum("bucket_cost").over(Window.partitionBy("id"))
    )
    non_centres = (
        with_group_totals(
            scored, ["bucket"], spread_by=["id"], centre="max(struct(company, id))"
        )
        .where("id <> centre.id")
        .selectExpr(
            "centre.id AS bucket",
            f"1 + pmod(xxhash64(id), ceil(centre.company / {block_cost})) AS high",
            "id",
        )
        .distinct()
    )
    centres = non_centres.selectExpr("bucket", "high", "bucket AS id").distinct()
    return non_centres.unionByName(centres).selectExpr(
        "*",
        "0L AS low",
        "if(id = bucket, 0L, high) AS block",
        "0 AS band",
        "id AS label",
    )


def _links(tiles: DataFrame, features: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return verified edges ``a, b`` that span the connected components within each tile.

    A full shingle set is shuffled to a tile only if its sketch has a candidate match there.
    """
    candidate_schema = "bucket bigint, low bigint, high bigint, block bigint, id bigint"
    candidates = map_groups(
        tiles.join(features.drop("shingles"), "id"),
        TILE_COLUMNS,
        matcher.screen,
        candidate_schema,
    )
    candidate_shingles = features.select("id", "shingles").join(
        lookup_table(candidates, "64"), "id"
    )
    return map_groups(
        candidate_shingles, TILE_COLUMNS, matcher.verify, "a bigint, b bigint"
    )


@dataclass(frozen=True)
class _Matcher:
    threshold: Fraction
    width: int
    band_width: int
    miss: float

    def sign(self, texts: pa.Array) -> Columns:
        shingles = self._sets(texts)
        keys = setsketch.band_keys(setsketch.sketch(shingles), self.band_width)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles.values, shingles.offsets[1:-1])
        ]
        return (
            shingles.sizes,
            fingerprints,
            pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]),
        )

    def describe(self, texts: pa.Array) -> Columns:
        shingles = self._sets(texts)
        return (
            shingles.sizes,
            [registers.tobytes() for registers in setsketch.sketch(shingles)],
            shingles.to_binary(),
        )

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(hash_words(split_words(texts)), self.width)

    def screen(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        """Yield members whose sketches may meet the threshold, checking each pair only in its first shared band."""
        registers = RaggedArray.from_binary(tile["sketch"], np.uint16).values.reshape(
            len(tile), -1
        )
        earlier_keys = setsketch.band_keys(registers, self.band_width)[
            :, : tile["band"][0].as_py()
        ]
        sizes = tile["size"].to_numpy()
        labels = tile["label"].to_numpy()
        left, right = get_block_indices(tile)
        compare_labels = np.less if np.array_equal(left, right) else np.not_equal
        pair_mask = compare_labels.outer(labels[left], labels[right]) & self._reaches(
            np.minimum.outer(sizes[left], sizes[right]),
            np.maximum.outer(sizes[left], sizes[right]),
        )
        rows, columns = np.nonzero(pair_mask)
        is_candidate = np.zeros(len(tile), bool)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            a = left[rows[start : start + _PAIRS_PER_BATCH]]
            b = right[columns[start : start + _PAIRS_PER_BATCH]]
            needs_check = ~(is_candidate[a] & is_candidate[b]) & (
                earlier_keys[a] != earlier_keys[b]
            ).all(axis=1)
            a, b = a[needs_check], b[needs_check]
            _, log_likelihood_ratio = setsketch.estimate_jaccard(
                registers[a], registers[b], sizes[a], sizes[b], float(self.threshold)
            )
            passes = log_likelihood_ratio <= -math.log(self.miss)
            is_candidate[a[passes]] = is_candidate[b[passes]] = True
        if is_candidate.any():
            yield tile.select([*TILE_COLUMNS, "block", "id"]).filter(
                is_candidate
            ).columns

    def verify(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        """Match by exact Jaccard similarity and yield an edge from each member to the first in its component."""
        sets = RaggedArray.from_binary(tile["shingles"], np.uint64)
        ids = tile["id"].to_numpy()
        left, right = get_block_indices(tile)
        overlaps = _intersection_sizes(sets, left, right)
        rows, columns = np.nonzero(
            self._reaches(
                overlaps, np.add.outer(sets.sizes[left], sets.sizes[right]) - overlaps
            )
        )
        root_ids = ids[joined(np.arange(len(ids)), left[rows], right[columns])]
        yield ids[ids != root_ids], root_ids[ids != root_ids]

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact ``left`` by ``right`` intersection sizes by multiplying incidence matrices of shared elements."""
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    set_indices = sets.owners[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    element_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_elements = element_ids.max(initial=-1) + 1
    batch_size = max(_CELLS_PER_BATCH // len(sets.sizes), 1)
    for start in range(0, n_elements, batch_size):
        batch_slice = slice(*np.searchsorted(element_ids, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets.sizes), min(batch_size, n_elements - start)), np.float32
        )
        incidence[set_indices[batch_slice], element_ids[batch_slice] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
