"""Running totals, row numbers and as-of joins that scale to groups of any size.

A window function processes an entire group in one task. Here the rows are evenly range-partitioned
by group *and* sort order, so a large group spans many partitions. Each partition is aggregated
independently, then its first group is combined with that group's totals from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc, lit, struct

from spark_filesets.workspace import checkpoint_measuring

AggregateSpec = tuple[Literal["sum", "min", "max"], str]

_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_IS_FIRST_IN_PARTITION = "(monotonically_increasing_id() & 8589934591) = 0"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **totals: AggregateSpec,
) -> DataFrame:
    """Add cumulative aggregates over the current row and all preceding rows in its group.

    Each total is a function name and a SQL expression, e.g. ``running_size=("sum", "size")``. If ``group_cols``
    is empty, the whole DataFrame is one group. Group columns must not contain nulls.
    """
    partitioned_df, metrics = checkpoint_measuring(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_IS_FIRST_IN_PARTITION} AS _first"
        ),
        n_slices="coalesce(max(_slice), 0) + 1",
    )
    partition_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_df = partitioned_df.repartitionById(
        metrics["n_slices"], "_slice"
    ).withColumns(
        {
            name: F.expr(f"{func}({expr})").over(partition_window)
            for name, (func, expr) in totals.items()
        }
    )
    if metrics["n_slices"] > 1:
        carry_in_df = broadcast(_partition_carry_in(partitioned_df, group_cols, totals))
        running_df = running_df.join(
            carry_in_df, ["_slice", *group_cols], "left"
        ).withColumns(
            {
                name: F.expr(_COMBINE[func].format(name, f"_{name}"))
                for name, (func, _) in totals.items()
            }
        )
    return running_df.select(*df.columns, *totals)


def _partition_carry_in(
    df: DataFrame, group_cols: Sequence[str], totals: dict[str, AggregateSpec]
) -> DataFrame:
    """Compute the totals carried into each partition from the preceding partitions.

    A group can span partitions only if it comes first in one of them, so there are at most two rows per partition.
    """
    if group_cols:
        boundary_groups_df = df.where("_first").select(*group_cols)
        df = df.join(broadcast(boundary_groups_df), list(group_cols), "left_semi")
    partition_totals_df = df.groupBy("_slice", *group_cols).agg(
        *(
            F.expr(f"{func}({expr})").alias(name)
            for name, (func, expr) in totals.items()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partition_totals_df.select(
        "_slice",
        *group_cols,
        *(
            F.expr(f"{func}({name})").over(preceding_window).alias(f"_{name}")
            for name, (func, _) in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, group_cols, order, **{name: ("sum", "1L")})


def asof_join_forward(
    df: DataFrame,
    targets_df: DataFrame,
    on: Sequence[str],
    at: Sequence[str],
    *,
    strictly_later: bool = False,
) -> DataFrame:
    """Forward as-of join: add the struct ``next``, the earliest target with the same ``on`` at or after each row.

    Both inputs must have the ``on`` and ``at`` columns. The struct contains ``at`` and the target's other columns,
    which break ties in column order. It is null if there is no match. To avoid a range join, the inputs
    are unioned and scanned in descending order.
    """
    payload_cols = [column for column in targets_df.columns if column not in (*on, *at)]
    union_df = df.withColumn("_is_target", lit(False)).unionByName(
        targets_df.select(
            *on,
            *at,
            lit(True).alias("_is_target"),
            struct(*at, *payload_cols).alias("_target"),
        ),
        allowMissingColumns=True,
    )
    tie_breaker = asc("_is_target") if strictly_later else desc("_is_target")
    running_df = with_running_totals(
        union_df, on, [*map(desc, at), tie_breaker], next=("min", "_target")
    )
    return running_df.where("NOT _is_target").select(*df.columns, "next")
