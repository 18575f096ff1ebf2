"""Pack pieces into bounded-length sequences using hierarchical best-fit decreasing bin packing.

Pieces are hash-partitioned into groups, and each group is packed independently, placing the longest pieces
first into the fullest bin they fit. Nearly full bins are final. Underfull bins become items at the next level
of a tree of groups and are repacked, so that underfull bins from different groups can share a sequence.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from spark_filesets.errors import FilesetError
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.llm.batches import Columns, column, map_batches, runs
from spark_filesets.workspace import (
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

_FAN_IN = 8
# A bin id encodes the bin's level, its group, and its index within the group.
_LEVEL_SHIFT, _GROUP_SHIFT = 56, 28
_MAX_LEVELS = 1 << (63 - _LEVEL_SHIFT)


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    *,
    key: Sequence[str] = ("doc_id", "piece"),
    fill_threshold: float = 0.98,
    group_rows: int = 100_000,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, locating each piece in a sequence of at most ``capacity``.

    Pieces in a sequence are contiguous from offset 0. ``key`` hash-partitions the pieces into groups of about
    ``group_rows`` rows and breaks ties on ``length``, making the result deterministic. Rows with duplicate keys,
    including nulls, are all packed and are distributed as if their keys were unique. A null length counts as 0,
    and a length that is negative or exceeds ``capacity`` raises ``FilesetError``. Other columns pass through
    regardless of their names, and empty input returns no rows.
    """
    item_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    items, metrics = scratch_table_with_metrics(
        pieces.select(
            struct(*map(column, item_columns)).alias("item"),
            expr("coalesce(bigint(length), 0) AS length"),
            xxhash64(*map(column, key)).alias("ticket"),
            monotonically_increasing_id().alias("serial"),
        ),
        n="count(*)",
        n_unfit=f"count_if(length NOT BETWEEN 0 AND {capacity})",
    )
    if metrics["n_unfit"]:
        raise FilesetError(
            f"{metrics['n_unfit']} pieces have a length outside 0 to {capacity}"
        )
    items = _rehash_collisions(items).drop("serial")
    n_groups = metrics["n"] // group_rows + 1
    levels = [
        _pack_groups(
            items.withColumn("group", pmod("ticket", lit(n_groups))), capacity, level=0
        )
    ]
    while n_groups > 1 and len(levels) < _MAX_LEVELS:
        bins = levels[-1].groupBy("group", "bin").agg(F.sum("length").alias("length"))
        underfull, metrics = scratch_table_with_metrics(
            bins.where(f"length < {fill_threshold * capacity}"), n="count(*)"
        )
        n_parents = max(-(-n_groups // _FAN_IN), metrics["n"] // group_rows + 1)
        if n_parents >= n_groups:
            break
        parent_group_expr = f"group * {n_parents} div {n_groups} AS group"
        items = underfull.selectExpr(
            "bin AS item", "length", "bin AS ticket", parent_group_expr
        )
        levels.append(_pack_groups(items, capacity, len(levels)))
        n_groups = n_parents
    placements = levels.pop()
    for child_level in reversed(levels):
        placements = _compose_placements(child_level, placements)
    return placements.select("item.*", col("bin").alias("sequence_id"), "offset")


def pack_tokens(
    pieces: DataFrame, capacity: int, *, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Like :func:`pack_sequences`, for pieces with a token ``ids`` column, which is returned last.

    Token ids make up most of the data, so they are materialised once and joined back to keep them out of the
    packing shuffles.
    """
    item_columns = [
        name
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset", "ids")
    ]
    staged = scratch_table(
        pieces.select(
            struct(*map(column, item_columns)).alias("item"),
            "length",
            "ids",
            xxhash64(*map(column, key), "ids").alias("ticket"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    placements = pack_sequences(
        staged.select("length", "ticket", "serial"), capacity, key=["ticket"]
    )
    placements = lookup_table(placements.select("serial", "sequence_id", "offset"))
    return staged.join(placements, "serial").select(
        "item.*", "sequence_id", "offset", "ids"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, lengths``: each sequence's concatenated token ids and its piece lengths."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr("sequence_id", ids_expr, "pieces.length AS lengths")
    )


def _rehash_collisions(items: DataFrame) -> DataFrame:
    """Salt duplicate ``ticket`` hashes, whose items would otherwise skew one group and cluster in one sequence.

    ``serial`` only breaks ties between identical items, so the result does not depend on it.
    """
    if items.groupBy("ticket").count().where("count > 1").isEmpty():
        return items
    ranked = with_row_number(
        items.withColumn("hash", xxhash64(to_json("item"))),
        ["ticket"],
        ["hash", "serial"],
        "turn",
    )
    return ranked.withColumn(
        "ticket", expr("if(turn = 1, ticket, xxhash64(ticket, turn))")
    ).select(*items.columns)


def _compose_placements(child_level: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Update the bin and offset of items whose bins were repacked at the parent level."""
    bin_mapping = lookup_table(
        parent_level.selectExpr("item AS bin", "bin AS outer_bin", "offset AS shift")
    )
    return child_level.join(bin_mapping, "bin", "left").selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_groups(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Add ``bin`` and ``offset``, streaming each group's items and keeping only its open bins in memory."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in runs(batch["group"].to_numpy())
        )
        for group, group_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk["group"][0].as_py()
        ):
            packer = BestFit(capacity)
            for chunk in group_chunks:
                bin_indices, offsets = np.array(
                    [packer.place(length) for length in chunk["length"].to_pylist()]
                ).T
                yield *chunk.columns, bin_indices + (
                    level << _LEVEL_SHIFT | group << _GROUP_SHIFT
                ), offsets

    sorted_items = items.repartition("group").sortWithinPartitions(
        "group", desc("length"), "ticket"
    )
    schema = StructType(
        items.schema.fields + StructType.fromDDL("bin bigint, offset bigint").fields
    )
    return scratch_table(map_batches(sorted_items, pack_partition, schema))


class BestFit:
    """Best-fit bin packer that indexes open bins by free space and uses a bitset to find the tightest fit."""

    def __init__(self, capacity: int):
        self._capacity, self._n_bins = capacity, 0
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits, or a new bin, and return the bin index and offset."""
        if fit_mask := self._rooms >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = self._by_room[free_space].pop()
            if not self._by_room[free_space]:
                self._rooms ^= 1 << free_space
        else:
            free_space = self._capacity
            bin_index = self._n_bins
            self._n_bins += 1
        self._by_room[free_space - length].append(bin_index)
        self._rooms |= 1 << (free_space - length)
        return bin_index, self._capacity - free_space
