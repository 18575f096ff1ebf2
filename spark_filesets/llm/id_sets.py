"""Filter wide rows, such as documents, by ID while shuffling as few of them as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitmap_construct_agg, broadcast, expr, struct

from spark_filesets.llm.batches import column
from spark_filesets.workspace import (
    broadcast_bytes,
    scratch_table,
    scratch_table_with_metrics,
)

_ID_BYTES = 32
# Number of bits in one bitmap produced by Spark's bitmap_construct_agg.
_PAGE_BITS = 1 << 15
_BIT_IS_SET = "getbit(int(conv(hex(substring(bitmap, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) <=> 1"


class IdSet:
    """A set of IDs built from a single-column DataFrame, whose column name is the join key for filtering.

    If the IDs fit within ``spark.filesets.broadcastBytes``, they are broadcast and no rows are shuffled. Otherwise
    a bitmap of their hashes, capped at that size, is broadcast as a prefilter, and only rows whose bit is set are
    shuffled for the join. If there are more IDs than bits, all rows are shuffled. The result is always exact, and a
    null ID never matches.
    """

    def __init__(self, ids: DataFrame):
        (self._field,) = ids.schema
        self._ids, metrics = scratch_table_with_metrics(
            ids.toDF("member"), n="count(*)"
        )
        max_broadcast_bytes = broadcast_bytes(ids.sparkSession)
        self._n_pages = 8 * max_broadcast_bytes // _PAGE_BITS
        self._pages = None
        if _ID_BYTES * metrics["n"] <= max_broadcast_bytes:
            self._ids = broadcast(self._ids)
        elif metrics["n"] < self._n_pages * _PAGE_BITS:
            positions_df = self._ids.select(*self._place("member")).repartition("page")
            self._pages = scratch_table(
                positions_df.groupBy("page").agg(
                    bitmap_construct_agg("bit").alias("bitmap")
                )
            )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set (a semi-join)."""
        if self._pages is None:
            return df.join(
                self._ids, df[self._field.name] == self._ids["member"], "left_semi"
            )
        return self._looked_up(df).where("member IS NOT NULL").select("row.*")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in the set (an anti-join)."""
        if self._pages is None:
            return df.join(
                self._ids, df[self._field.name] == self._ids["member"], "left_anti"
            )
        bitmap_misses_df = (
            self._with_pages(df).where(f"NOT {_BIT_IS_SET}").select("row.*")
        )
        return bitmap_misses_df.union(
            self._looked_up(df).where("member IS NULL").select("row.*")
        )

    def _looked_up(self, df: DataFrame) -> DataFrame:
        # Use a left join: Spark would push a semi-join or anti-join below the bitmap filter and shuffle every row.
        return (
            self._with_pages(df)
            .where(_BIT_IS_SET)
            .join(self._ids, expr("id = member"), "left")
        )

    def _with_pages(self, df: DataFrame) -> DataFrame:
        id_col = column(self._field.name).cast(self._field.dataType).alias("id")
        keyed_df = df.select(id_col, struct(*map(column, df.columns)).alias("row"))
        return keyed_df.select("*", *self._place("id")).join(
            broadcast(self._pages), "page", "left"
        )

    def _place(self, column_name: str) -> tuple[Column, Column]:
        position = f"pmod(xxhash64({column_name}), {self._n_pages * _PAGE_BITS})"
        return expr(f"{position} div {_PAGE_BITS} AS page"), expr(
            f"{position} % {_PAGE_BITS} AS bit"
        )
