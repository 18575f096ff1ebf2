"""Helpers for tables of documents or other records keyed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from spark_filesets.llm.batches import column
from spark_filesets.llm.id_sets import IdSet


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the lowest-hash row per id, so the result is deterministic.

    Rows with a unique id avoid the shuffle where :class:`IdSet` allows, and each task shuffles one row per id.
    """
    rows_with_id = df.where(col(id_column).isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    if duplicate_ids.isEmpty():
        return rows_with_id
    duplicate_ids = IdSet(duplicate_ids)
    row_struct = struct(*map(column, df.columns))
    min_hash_row = min_by(row_struct, xxhash64(to_json(row_struct))).alias("row")
    deduplicated = (
        duplicate_ids.among(rows_with_id)
        .groupBy(id_column)
        .agg(min_hash_row)
        .select("row.*")
    )
    return duplicate_ids.others(rows_with_id).union(deduplicated)
