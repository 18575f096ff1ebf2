"""Find runs that wrote concurrently to the same or nested roots, without a pairwise self-join.

Thousands of runs can be active on one root at once, so there may be too many pairs to enumerate. Instead,
the runs in each family of nested roots are numbered by start time. The runs that started before run *i*
ended then form an index range, excluding *i* itself, which decomposes into a few aligned power-of-two
blocks, as in a segment tree. Each run emits a *data* row for every block that contains it and a *query* row
for every block in its range. A running count within each block, by descending end time, gives each query
the number of those runs that had not yet ended when its run started. The complexity is O(n log n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, expr

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_running_totals
from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.workspace import checkpoint

_MAX_TIME_MS = 2**63 - 1


def find_conflicting_runs(runs_df: DataFrame) -> DataFrame:
    """Return ``run_id, root, n_clashes, first_clash`` for runs that overlapped on the same or nested roots.

    A run's root is its destination, or else its source. Runs with no end time are still active. Dry runs are ignored.
    """
    writers_df = runs_df.where(
        "NOT dry_run AND coalesce(dst_root, src_root) IS NOT NULL"
    ).selectExpr(
        "run_id",
        "trim(TRAILING '/' FROM coalesce(dst_root, src_root)) AS root",
        "started_ms",
        f"coalesce(ended_ms, {_MAX_TIME_MS}) AS ended_ms",
    )
    scoped_df = checkpoint(
        salted_join(
            writers_df, _root_scopes(writers_df), ["root"], spread_by=["run_id"]
        )
    )
    # Count each overlap only in the scope of the outer root: one of the two runs must be rooted there (`owns`).
    overlaps_df = with_running_totals(
        _explode_to_blocks(_number_by_start_time(scoped_df)),
        ["scope", "level", "block"],
        [desc("at_ms"), desc("asks")],
        n_all=("sum", "if(asks, 0, 1)"),
        n_owners=("sum", "if(asks OR NOT owns, 0, 1)"),
        first_of_all=("min", "if(asks, NULL, run_id)"),
        first_owner=("min", "if(asks OR NOT owns, NULL, run_id)"),
    )
    conflicts_df = (
        overlaps_df.where("asks")
        .groupBy("run_id")
        .agg(
            expr("sum(if(owns, n_all, n_owners)) AS n_clashes"),
            expr("min(if(owns, first_of_all, first_owner)) AS first_clash"),
        )
    )
    return writers_df.select("run_id", "root").join(
        conflicts_df.where("n_clashes > 0"), "run_id"
    )


def _root_scopes(writers_df: DataFrame) -> DataFrame:
    """For each root, find the roots at or above it that contain multiple runs; the outermost is its ``family``."""
    ancestors_df = with_group_totals(
        writers_df.groupBy("root")
        .count()
        .withColumn("scope", explode(keys.ancestors("concat(root, '/')"))),
        ["scope"],
        spread_by=["root"],
        having="is_a_root AND n_runs > 1",
        is_a_root="bool_or(scope = concat(root, '/'))",
        n_runs="sum(count)",
    )
    return ancestors_df.groupBy("root").agg(
        collect_list("scope").alias("scopes"),
        F.min("scope").alias("family"),
        expr("length(bin(max(n_runs))) - 1 AS top_level"),
    )


def _number_by_start_time(writers_df: DataFrame) -> DataFrame:
    """Add each run's 0-based ``number`` in its family and ``n_started``, the count of runs started before it ended."""
    events_df = writers_df.selectExpr(
        "*", "stack(2, started_ms, true, ended_ms, false) AS (at_ms, is_start)"
    )
    return (
        with_running_totals(
            events_df,
            ["family"],
            ["at_ms", "is_start", "run_id"],
            starts=("sum", "int(is_start)"),
        )
        .groupBy("run_id", "root", "scopes", "top_level", "started_ms", "ended_ms")
        .agg(
            expr("max(starts) FILTER (WHERE is_start) - 1 AS number"),
            expr("max(starts) FILTER (WHERE NOT is_start) AS n_started"),
        )
    )


def _explode_to_blocks(writers_df: DataFrame) -> DataFrame:
    """Explode each run into one row per scope and block that it belongs to or queries (``asks``).

    The sibling of a maximal block in the query range contains either the run itself or the end of the
    range, so each level has only these two candidates.
    """
    return (
        writers_df.selectExpr("*", "explode(sequence(0, top_level)) AS level")
        .selectExpr(
            "*",
            "shiftright(number, level) AS own",
            "shiftright(n_started, level) AS beyond",
        )
        .selectExpr(
            "*",
            """stack(3, false, ended_ms, own,
                        true, started_ms, own ^ 1,
                        true, started_ms, if(beyond = own, NULL, beyond ^ 1)) AS (asks, at_ms, block)""",
        )
        .where("NOT asks OR (block < beyond AND block <> own)")
        .selectExpr(
            "run_id",
            "root",
            "level",
            "block",
            "asks",
            "at_ms",
            "explode(scopes) AS scope",
        )
        .withColumn("owns", expr("scope = concat(root, '/')"))
        .drop("root")
    )
