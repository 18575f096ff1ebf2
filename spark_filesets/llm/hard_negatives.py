"""Mine triplets for contrastive training: an anchor, a positive, and hard negatives that score nearly as high.

Every anchor is scored exactly against every row using :mod:`bit_planes` lookup tables. Anchors and rows are each hash
partitioned into stripes, and a task processes one tile: an anchor stripe paired with a row stripe. It keeps the anchors
in memory, streams the row blocks and returns only the top k per anchor. Nothing is grouped by label or by vector, so
neither can cause skew.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, sort_array

from spark_filesets.functions.tasks import task_count
from spark_filesets.llm import bit_planes
from spark_filesets.llm.batches import Columns, map_batches, runs
from spark_filesets.llm.documents import deduplicate_by_id
from spark_filesets.llm.vectors import to_matrix
from spark_filesets.workspace import scratch_table, scratch_table_with_metrics

# Lookups are fastest when the anchors' lookup tables and their per-block sums fit in the CPU cache.
_BLOCK_ROWS = 2048
_ANCHORS_PER_BATCH = 128
# If squared norms are below this bound, inner products are too.
_MAX_SCORE = 1 << 62
_MATCH_SCHEMA = "anchor_id long, band long, id long, score long"


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column | str,
    *,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_band: tuple[int, int] = (30, 90),
    scale: float = 256,
    tile_anchors: int = 1 << 14,
    tile_rows: int = 1 << 18,
) -> DataFrame:
    """Mine triplets from ``vec_id, embedding, label`` for rows matching ``is_anchor``; ids and labels are integers.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top ``n_positives`` other rows
    with the same label. A positive's negatives are the top ``n_negatives`` rows with a different label whose score is
    within ``percent_band`` (inclusive) of the positive's score. Rows above the band are likely mislabelled, and rows
    below it give no training signal.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its scores
    could overflow 64 bits. The remaining rows are deterministically deduplicated by id. Shorter vectors are
    zero-padded. Other columns are ignored regardless of name, and empty input returns no rows. Each task scores
    about ``tile_anchors`` anchors against ``tile_rows`` rows; neither setting affects the result.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_band[0] <= percent_band[1] <= 100
    ):
        raise ValueError(
            "at least one positive and one negative are needed, and a band within 0 to 100 percent"
        )
    vectors, metrics = scratch_table_with_metrics(
        _quantise_vectors(
            df, expr(is_anchor) if isinstance(is_anchor, str) else is_anchor, scale
        ),
        n_rows="count(*)",
        n_anchors="count_if(is_anchor)",
        dimension="greatest(max(size(vector)), 1)",
    )
    dimension = (
        _parts(metrics["dimension"], bit_planes.GROUP_SIZE) * bit_planes.GROUP_SIZE
    )
    anchor_stripes = _parts(metrics["n_anchors"], tile_anchors)
    stripes_for_parallelism = min(
        _parts(task_count(df.sparkSession), anchor_stripes),
        _parts(metrics["n_rows"], _BLOCK_ROWS),
    )
    row_stripes = max(_parts(metrics["n_rows"], tile_rows), stripes_for_parallelism)
    blocks = scratch_table(
        _pack_blocks(vectors, dimension, min(tile_rows, _BLOCK_ROWS))
    )
    grid = _TileGrid(blocks, dimension, anchor_stripes, row_stripes)

    anchors = vectors.where("is_anchor").selectExpr(
        "id AS anchor_id", "label", "vector"
    )
    unbounded_anchors = anchors.selectExpr(
        "*", f"array({-_MAX_SCORE}L) AS lows", f"array({_MAX_SCORE}L) AS highs"
    )
    positives = scratch_table(
        grid.best(unbounded_anchors, n_positives, same_label=True).selectExpr(
            "anchor_id",
            "rank - 1L AS band",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    low, high = (
        f"CAST(score AS decimal(19)) * {int(percent)} * 0.01"
        for percent in percent_band
    )
    bands = (
        positives.groupBy("anchor_id")
        .agg(sort_array(collect_list("positive_score"), asc=False).alias("scores"))
        .selectExpr(
            "anchor_id",
            f"transform(scores, score -> bigint(ceil({low}))) AS lows",
            f"transform(scores, score -> bigint(floor({high}))) AS highs",
        )
    )
    negatives = grid.best(
        anchors.join(bands, "anchor_id"), n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _parts(total: int, size: int) -> int:
    return max(-(-total // size), 1)


def _quantise_vectors(df: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Return ``id, label, vector, is_anchor`` for valid rows. The norm check also rejects null and NaN values."""
    scaled_expr = f"{float(scale)!r}D * double(x)"
    valid_rows = df.where(
        f"label IS NOT NULL AND aggregate(embedding, 0D, (total, x) -> total + pow(abs({scaled_expr}) + 1, 2))"
        f" < {_MAX_SCORE}"
    )
    quantised = valid_rows.select(
        expr("bigint(vec_id) AS id"),
        expr("bigint(label) AS label"),
        expr(f"transform(embedding, x -> floor({scaled_expr})) AS vector"),
        is_anchor.alias("is_anchor"),
    )
    return deduplicate_by_id(quantised, "id")


def _pack_blocks(vectors: DataFrame, dimension: int, block_rows: int) -> DataFrame:
    """Pack rows into blocks of bit planes, so the shuffle to tiles costs little more than one byte per component."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, labels, components = batch.slice(start, block_rows).columns
                planes = bit_planes.pack_bit_planes(
                    to_matrix(components, dimension).astype(np.int64)
                )
                yield [[ids.to_numpy()], [labels.to_numpy()], [planes.tobytes()]]

    schema = "ids array<long>, labels array<long>, planes binary"
    return map_batches(vectors.select("id", "label", "vector"), pack, schema)


@dataclass(frozen=True)
class _TileGrid:
    """Packed row blocks and the tile layout used to partition a search over them."""

    blocks: DataFrame
    dimension: int
    anchor_stripes: int
    row_stripes: int

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``anchor_id, band, rank, id, score`` for the top ``k`` rows per anchor and ``lows``/``highs`` band."""
        dimension = self.dimension
        n_tiles = self.anchor_stripes * self.row_stripes

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
            for batch in batches:
                tiles = batch["tile"].to_numpy()
                is_block = batch["is_block"].to_numpy(zero_copy_only=False)
                for start, stop in runs(tiles, is_block):
                    yield (tiles[start], is_block[start]), batch.slice(
                        start, stop - start
                    )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            current_tile, current_anchors = None, None
            for (tile, is_block), group in itertools.groupby(
                split_batches(batches), key=lambda item: item[0]
            ):
                group_batches = (batch for _, batch in group)
                if not is_block:
                    current_tile = tile
                    current_anchors = pa.concat_batches(list(group_batches))
                elif tile == current_tile:
                    yield from _search_tile(
                        current_anchors,
                        _unpack_blocks(group_batches, dimension),
                        dimension,
                        k,
                        same_label,
                    )

        first_tile = (
            f"pmod(xxhash64(anchor_id), {self.anchor_stripes}) * {self.row_stripes}"
        )
        anchor_tiles = f"sequence({first_tile}, {first_tile} + {self.row_stripes - 1})"
        block_tiles = f"sequence(pmod(xxhash64(ids[0]), {self.row_stripes}), {n_tiles - 1}, {self.row_stripes})"
        tiles = anchors.selectExpr(
            "*", f"explode({anchor_tiles}) AS tile", "false AS is_block"
        ).unionByName(
            self.blocks.selectExpr(
                "*", f"explode({block_tiles}) AS tile", "true AS is_block"
            ),
            allowMissingColumns=True,
        )
        partitioned = tiles.repartitionById(
            n_tiles, expr("int(tile)")
        ).sortWithinPartitions("tile", "is_block")
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "id"
        )
        ranked = map_batches(partitioned, search_partition, _MATCH_SCHEMA).withColumn(
            "rank", row_number().over(rank_window)
        )
        return ranked.where(col("rank") <= k)


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    planes: np.ndarray


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], dimension: int
) -> Iterator[_Block]:
    for batch in batches:
        for ids, labels, planes in zip(batch["ids"], batch["labels"], batch["planes"]):
            plane_array = np.frombuffer(planes.as_buffer(), np.uint8).reshape(
                -1, dimension // bit_planes.GROUP_SIZE, len(ids)
            )
            yield _Block(ids.values.to_numpy(), labels.values.to_numpy(), plane_array)


def _search_tile(
    anchors: pa.RecordBatch,
    blocks: Iterator[_Block],
    dimension: int,
    k: int,
    same_label: bool,
) -> Iterator[Columns]:
    # Sort so each anchor batch has few distinct labels, which lets the search for positives skip most rows.
    anchors = anchors.sort_by("label")
    starts = range(0, len(anchors), _ANCHORS_PER_BATCH)
    searches = [
        _TopKSearch(anchors.slice(start, _ANCHORS_PER_BATCH), dimension, k, same_label)
        for start in starts
    ]
    # Lookup tables are 32 times the size of their vectors, so rebuild them per chunk of blocks instead of caching.
    while chunk := list(itertools.islice(blocks, 16)):
        for search in searches:
            search.scan(chunk)
    return (search.found() for search in searches)


class _TopKSearch:
    """Tracks the running top-k rows in each score band for a batch of anchors."""

    def __init__(
        self, anchors: pa.RecordBatch, dimension: int, k: int, same_label: bool
    ) -> None:
        self._ids = anchors["anchor_id"].to_numpy()
        self._labels = anchors["label"].to_numpy()
        self._vectors = anchors["vector"]
        self._dimension = dimension
        self._lows = _pad_lists(anchors["lows"], 1)
        self._highs = _pad_lists(anchors["highs"], 0)
        self._k, self._same_label = k, same_label
        self._best = np.empty((4, 0), np.int64)

    def scan(self, blocks: Iterable[_Block]) -> None:
        tables = bit_planes.subset_sums(
            to_matrix(self._vectors, self._dimension).astype(np.int64)
        )
        for ids, labels, planes in blocks:
            if self._same_label:
                label_mask = np.isin(labels, self._labels)
                ids = ids[label_mask]
                labels = labels[label_mask]
                planes = planes[:, :, label_mask]
            if len(ids):
                is_eligible = (
                    (self._labels[:, None] == labels) == self._same_label
                ) & (self._ids[:, None] != ids)
                self._keep_best(
                    self._contenders(
                        bit_planes.inner_products(tables, planes), is_eligible, ids
                    )
                )

    def found(self) -> Columns:
        anchors, bands, ids, scores = self._best
        return [self._ids[anchors], bands, ids, scores]

    def _contenders(
        self, scores: np.ndarray, is_eligible: np.ndarray, ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the anchor index, band, id and score of a block's top-k rows for each band, including ties."""
        for band, (low, high) in enumerate(zip(self._lows.T, self._highs.T)):
            is_candidate = (
                is_eligible & (scores >= low[:, None]) & (scores <= high[:, None])
            )
            if np.count_nonzero(is_candidate) > self._k * len(scores):
                ranked = np.partition(
                    np.where(is_candidate, scores, np.iinfo(scores.dtype).min),
                    -self._k,
                    axis=1,
                )
                is_candidate &= scores >= ranked[:, -self._k, None]
            anchors, row_indices = np.divmod(np.flatnonzero(is_candidate), len(ids))
            yield np.stack(
                [
                    anchors,
                    np.full(len(anchors), band),
                    ids[row_indices],
                    scores[anchors, row_indices],
                ]
            )

    def _keep_best(self, candidates: Iterable[np.ndarray]) -> None:
        """Merge ``candidates`` into the running top k.

        Once a band has ``k`` rows, its lower bound is raised to the k-th score to prune later blocks.
        """
        anchors, bands, ids, scores = merged = np.concatenate(
            [self._best, *candidates], axis=1
        )
        group_keys = anchors * self._lows.shape[1] + bands
        order = np.lexsort((ids, -scores, group_keys))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            group_keys[order], group_keys[order]
        )
        self._best, kth_indices = (
            merged[:, order[ranks <= self._k]],
            order[ranks == self._k],
        )
        self._lows[anchors[kth_indices], bands[kth_indices]] = scores[kth_indices]


def _pad_lists(lists: pa.Array, fill_value: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    padded = np.full((len(lists), lengths.max()), fill_value, np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return padded
