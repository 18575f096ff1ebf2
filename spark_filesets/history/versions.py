"""Maintain an SCD Type 2 version table of object states and plan point-in-time restores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from spark_filesets.history.listings import (
    listing_dates,
    get_key_states,
    with_adjacent_states,
)
from spark_filesets.sources.snapshots import (
    Location,
    latest_snapshot,
    load_table,
    save_table,
    table_exists,
)


def versions(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Aggregate the listings for ``dates`` into ``key, valid_from, valid_to, size, mtime_ms, version_no``.

    A version spans consecutive listings in which the key is unchanged. ``valid_to`` is the date of the first
    listing where the key is changed or missing, or null for a current version.
    """
    return (
        with_adjacent_states(history_df, dates)
        .selectExpr(
            "*",
            "sum(if(before <=> state, 0L, 1L)) OVER (PARTITION BY key ORDER BY listed_on) AS version_no",
        )
        .groupBy("key", "version_no", "state.size", "state.mtime_ms")
        .agg(
            F.min("listed_on").alias("valid_from"),
            max_by("next_listing", "listed_on").alias("valid_to"),
        )
        .select("key", "valid_from", "valid_to", "size", "mtime_ms", "version_no")
    )


def update_versions(history_df: DataFrame, path: Location) -> DataFrame:
    """Merge all unprocessed listings into the saved version table and return it.

    A new table is first backfilled in bulk from all listings before the latest.
    """
    spark = history_df.sparkSession
    dates = listing_dates(history_df)
    if not table_exists(spark, path):
        backfill = dates[:-1]
        save_table(
            versions(history_df, backfill),
            path,
            notes={"as_of": max(backfill, default=date.min).isoformat()},
        )
    as_of = date.fromisoformat(latest_snapshot(spark, path).notes["as_of"])
    for listed_on in dates:
        if listed_on > as_of:
            merge_listing(history_df, listed_on, path)
    return load_table(spark, path)


def merge_listing(history_df: DataFrame, listed_on: date, path: Location) -> DataFrame:
    """Incrementally merge one listing into the saved version table, without reading earlier listings.

    Merging the latest listing again is a no-op. An older listing raises ``ValueError``.
    """
    spark = history_df.sparkSession
    snapshot = latest_snapshot(spark, path)
    versions_df = snapshot.read(spark)
    as_of = date.fromisoformat(snapshot.notes["as_of"])
    if listed_on < as_of:
        raise ValueError(
            f"the version table already reaches {as_of}, which is after {listed_on}"
        )
    if listed_on == as_of:
        return versions_df
    date_literal = f"DATE '{listed_on}'"
    listing_df = get_key_states(history_df.where(f"listed_on = {date_literal}")).drop(
        "listed_on"
    )
    joined_df = versions_df.selectExpr(
        "*", "version_no = max(version_no) OVER (PARTITION BY key) AS is_last"
    ).join(listing_df, "key", "full")
    is_unchanged = (
        "valid_to IS NULL AND size <=> state.size AND mtime_ms <=> state.mtime_ms"
    )
    merged_df = joined_df.selectExpr(
        "key",
        f"""stack(2,
                valid_from, if({is_unchanged}, NULL, coalesce(valid_to, {date_literal})), size, mtime_ms, version_no,
                if(is_last IS NOT FALSE AND state IS NOT NULL AND NOT ({is_unchanged}), {date_literal}, NULL),
                NULL, state.size, state.mtime_ms, coalesce(version_no, 0) + 1)""",
    ).toDF(*versions_df.columns)
    return save_table(
        merged_df.where("valid_from IS NOT NULL"),
        path,
        notes={"as_of": listed_on.isoformat()},
    )


def plan_restore(history_df: DataFrame, as_of: date) -> DataFrame:
    """Return the ``create``, ``update`` and ``delete`` actions that roll the latest listing back to ``as_of``.

    ``restore_from`` is the date of the latest listing that contains the target state. The result is empty
    if there is no listing on or before ``as_of``.
    """
    dates = listing_dates(history_df)
    latest_date = max(dates, default=as_of)
    target_date = max((day for day in dates if day <= as_of), default=latest_date)
    key_states_df = (
        get_key_states(history_df.where(f"listed_on >= DATE '{target_date}'"))
        .groupBy("key")
        .agg(
            expr("map_from_entries(collect_list(struct(listed_on, state))) AS by_date")
        )
        .selectExpr(
            "*",
            f"by_date[DATE '{target_date}'] AS wanted",
            f"by_date[DATE '{latest_date}'] AS present",
        )
    )
    return key_states_df.where("NOT wanted <=> present").selectExpr(
        "key",
        "CASE WHEN present IS NULL THEN 'create' WHEN wanted IS NULL THEN 'delete' ELSE 'update' END AS action",
        "wanted.size",
        "wanted.mtime_ms",
        "array_max(map_keys(map_filter(by_date, (day, state) -> state = wanted))) AS restore_from",
    )
