"""Joins that stay balanced when the join key is heavily skewed.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. That is not
the case when one input is aggregated by the join key, so these joins salt the skewed side explicitly. Each
group is replicated only to the salts its rows use, so small groups stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, pmod, xxhash64

from spark_filesets.workspace import lookup_table

SALTS = 1024
_ROWS_PER_SPLIT = 10_000


def salt(spread_by: Sequence[str], n_salts: int = SALTS) -> Column:
    """Return a salt in ``[0, n_salts)``. It is deterministic, so retried tasks compute the same value."""
    return expr(f"int(pmod(xxhash64({', '.join(spread_by)}), {n_salts}))")


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    spread_by: Sequence[str],
    having: str = "true",
    **totals: str,
) -> DataFrame:
    """Add per-group SQL aggregates to each row, like a window, without shuffling a whole group to one task.

    ``spread_by`` lists columns that vary within a group. Groups that fail ``having`` are dropped, as are
    rows with a null in ``group_cols``.
    """
    salted_df = df.withColumn("_salt", salt(spread_by))
    aggregates = [expr(sql).alias(name) for name, sql in totals.items()]
    salted_totals_df = (
        salted_df.groupBy(*group_cols)
        .agg(*aggregates, collect_set("_salt").alias("_salts"))
        .where(having)
        .select(*group_cols, *totals, explode("_salts").alias("_salt"))
    )
    return salted_df.join(salted_totals_df, [*group_cols, "_salt"]).drop("_salt")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a skewed ``left_df`` to ``right_df``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
    salted_df = left_df.withColumn("_salt", salt(spread_by))
    key_salts_df = salted_df.groupBy(*on).agg(collect_set("_salt").alias("_salts"))
    replicated_df = right_df.join(key_salts_df, list(on)).select(
        *right_df.columns, explode("_salts").alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def split_join(
    left_df: DataFrame, right_df: DataFrame, on: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join two large tables, counting ``left_df`` by join key first and salting only the hot keys.

    For a small group, :func:`salted_join` replicates the right side nearly once per left row. Here those rows are
    shuffled only once, which suits a right side with wide rows or many rows per key.
    """
    hot_keys_df = lookup_table(
        left_df.groupBy(xxhash64(on).alias("_value"))
        .agg(expr(f"int(least(ceil(count(*) / {_ROWS_PER_SPLIT}), {SALTS})) AS _parts"))
        .where("_parts > 1")
    )

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, xxhash64(on) == col("_value"), "left").fillna(
            1, ["_parts"]
        )
        return joined_df.select(*df.columns, salt_expr.alias("_part"))

    salted_df = with_salt(left_df, pmod(xxhash64(*spread_by), "_parts").cast("int"))
    replicated_df = with_salt(right_df, expr("explode(sequence(0, _parts - 1))"))
    # Force a sort-merge join: Spark estimates size from compressed files and would broadcast far more than it expects.
    return salted_df.join(replicated_df.hint("merge"), [on, "_part"]).drop("_part")
