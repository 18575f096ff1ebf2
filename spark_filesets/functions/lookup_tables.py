"""Invertible Bloom lookup tables (IBLTs): sketches from which the symmetric difference of two sets can be decoded.

An item is a fingerprint of two 64-bit words. ``high`` selects its shard, and ``low`` selects one cell in each of that
shard's four subtables. A cell stores its item count and the XOR of the items' words and checksums. Subtracting two
tables cancels all shared items. An item can be recovered from a pure cell (one with a single item left), and removing
it from its other cells exposes more pure cells.

Every shard's table has the same small size, so tables are built with one aggregation and each is cheap to decode
within a task. Larger differences require more shards.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr

from spark_filesets.functions.tasks import map_partitions

_QUARTERS, _CELL_BITS = 4, 7
_SUBTABLE_CELLS = 1 << _CELL_BITS
_CHECK_DIGITS = 15

CELLS = _QUARTERS * _SUBTABLE_CELLS
# Decoding starts to fail at a load factor of about 0.75.
COMFORTABLE_LOAD = CELLS // 2


def build_lookup_tables(items: DataFrame, n_shards: int) -> DataFrame:
    """Build IBLTs from distinct ``high, low`` items; return ``shard, cell, count, high, low, check`` per used cell."""
    cell_exprs = (
        f"{subtable * _SUBTABLE_CELLS} + (shiftright(low, {subtable * _CELL_BITS}) & {_SUBTABLE_CELLS - 1})"
        for subtable in range(_QUARTERS)
    )
    checksum_sql = f"bigint(conv(left(sha2(concat(high, ':', low), 256), {_CHECK_DIGITS}), 16, 10))"
    return (
        items.selectExpr(
            f"pmod(high, {n_shards}) AS shard",
            "high",
            "low",
            f"{checksum_sql} AS check",
        )
        .selectExpr("*", f"explode(array({', '.join(cell_exprs)})) AS cell")
        .groupBy("shard", "cell")
        .agg(
            F.count("*").alias("count"),
            *(bit_xor(col).alias(col) for col in ("high", "low", "check")),
        )
    )


def difference(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Decode the symmetric difference of two identically sharded IBLTs; return ``shard, high, low, is_ours, estimate``.

    A fully decoded shard yields one row per item present on only one side. A shard that fails to decode yields a
    single row with an ``estimate`` of the number of such items.

    Cells are passed to Python as individual rows, grouped by shard, so a task holds only one batch of cells and one
    shard's tables in memory at a time. With one row per shard, a single batch would contain thousands of tables.
    """

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in itertools.groupby(rows, key=lambda row: row[0]):
            cells = [row[1:] for row in shard_rows]
            items = peel(cells)
            if items is None:
                yield shard, None, None, None, estimate(cells)
            else:
                yield from ((shard, *item, None) for item in items)

    signed_cells = ours.union(theirs.withColumn("count", -F.col("count")))
    shards = signed_cells.groupBy("shard").agg(
        expr("collect_list(struct(cell, count, high, low, check)) AS cells")
    )
    exploded = shards.selectExpr("shard", "inline(cells)")
    return map_partitions(
        exploded,
        decode_partition,
        "shard long, high long, low long, is_ours boolean, estimate double",
    )


def peel(cells: Iterable[Sequence[int]]) -> list[tuple[int, int, bool]] | None:
    """Sum the cells and decode them by peeling. Return ``(high, low, is_ours)`` per item, or None if decoding fails."""
    table = defaultdict(lambda: (0, 0, 0, 0))

    def update_cell(cell: int, count: int, *words: int) -> None:
        current_count, *xor_sums = table[cell]
        table[cell] = current_count + count, *(
            xor_sum ^ word for xor_sum, word in zip(xor_sums, words)
        )

    for cell in cells:
        update_cell(*cell)
    items, pending = [], list(table)
    while pending and len(items) <= CELLS:
        count, high, low, checksum = table[pending.pop()]
        if abs(count) == 1 and checksum == int(
            hashlib.sha256(f"{high}:{low}".encode()).hexdigest()[:_CHECK_DIGITS], 16
        ):
            items.append((high, low, count > 0))
            for subtable in range(_QUARTERS):
                pending.append(
                    subtable * _SUBTABLE_CELLS
                    + (low >> subtable * _CELL_BITS) % _SUBTABLE_CELLS
                )
                update_cell(pending[-1], -count, high, low, checksum)
    return None if any(map(any, table.values())) else items


def estimate(cells: Iterable[Sequence[int]]) -> float:
    """Estimate the item count from the variance of the cell counts, accurate to about 6% even for overloaded tables."""
    counts = Counter()
    for cell, count, *_ in cells:
        counts[cell] += count
    mean = counts.total() / CELLS
    return sum((counts[cell] - mean) ** 2 for cell in range(CELLS)) / (
        _QUARTERS * (1 - 1 / _SUBTABLE_CELLS)
    )
