"""Change detection across full listing snapshots with columns ``listed_on, key, size, mtime_ms``.

After deduplication a key has at most one row per listing, so a window partitioned by key is bounded by
the number of listings, regardless of how many duplicates the raw data contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, max_by

from spark_filesets.functions import keys

_KEY_WINDOW = "OVER (PARTITION BY key ORDER BY listed_on)"


def listing_dates(history_df: DataFrame) -> list[date]:
    """Return the sorted listing dates. There is at most one listing per day, so they are safe to collect."""
    return sorted(
        row.listed_on for row in history_df.select("listed_on").distinct().collect()
    )


def get_key_states(history_df: DataFrame) -> DataFrame:
    """Deduplicate to one ``listed_on, key, state`` row per listing and key, by latest mtime, then largest size."""
    return history_df.groupBy("listed_on", "key").agg(
        expr("max(struct(mtime_ms, size)) AS state")
    )


def with_adjacent_states(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Extend :func:`get_key_states` with the state in the listings just ``before`` and ``after``, null if absent.

    Only the listings in ``dates`` are read. Also adds the listing's 1-based ``number``, the
    ``next_listing`` date, and ``seen_again``, the number of the next listing that contains the key.
    """
    dates_sql = _date_array_sql(dates)
    return (
        get_key_states(
            history_df.where(f"listed_on IN ({_date_literals_sql(dates) or 'NULL'})")
        )
        .withColumn("number", expr(f"int(array_position({dates_sql}, listed_on))"))
        .selectExpr(
            "*",
            f"get({dates_sql}, number) AS next_listing",
            f"lead(number) {_KEY_WINDOW} AS seen_again",
            f"if(lag(number) {_KEY_WINDOW} = number - 1, lag(state) {_KEY_WINDOW}, NULL) AS before",
            f"if(lead(number) {_KEY_WINDOW} = number + 1, lead(state) {_KEY_WINDOW}, NULL) AS after",
        )
    )


def diff_listings(history_df: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``modified`` in each listing since the previous one."""
    return (
        with_adjacent_states(history_df, listing_dates(history_df))
        .selectExpr(
            "key",
            """stack(2,
                   if(number > 1, listed_on, NULL),
                   CASE WHEN before IS NULL THEN 'added' WHEN before <> state THEN 'modified' END,
                   before.size, state.size,
                   next_listing, if(after IS NULL, 'removed', NULL), state.size, NULL
               ) AS (changed_on, change, old_size, new_size)""",
        )
        .where("changed_on IS NOT NULL AND change IS NOT NULL")
        .selectExpr("changed_on AS listed_on", "key", "change", "old_size", "new_size")
    )


def find_listing_gaps(history_df: DataFrame) -> DataFrame:
    """Count the keys missing from each listing but present in both adjacent listings, per top-level prefix.

    A prefix missing over 20% of its expected keys is ``suspect``: a sync would treat those keys as deleted.
    """
    dates = listing_dates(history_df)
    return (
        with_adjacent_states(history_df, dates)
        .select(
            keys.top_prefix().alias("prefix"),
            expr("seen_again = number + 2 AS missing"),
            expr(
                "CASE WHEN seen_again = number + 2 THEN next_listing"
                " WHEN before IS NOT NULL AND after IS NOT NULL THEN listed_on END AS expected_on"
            ),
        )
        .where("expected_on IS NOT NULL")
        .groupBy(col("expected_on").alias("listed_on"), "prefix")
        .agg(count("*").alias("n_expected"), count_if("missing").alias("n_missing"))
        .withColumn("suspect", expr("n_missing * 5 > n_expected"))
    )


def growth(history_df: DataFrame) -> DataFrame:
    """Return object and byte counts per listing and top-level prefix, with deltas from the previous listing."""
    prefix_window = "OVER (PARTITION BY prefix ORDER BY listed_on)"
    return _prefix_totals(history_df, listing_dates(history_df)).selectExpr(
        "*",
        f"n_objects - lag(n_objects) {prefix_window} AS delta_objects",
        f"n_bytes - lag(n_bytes) {prefix_window} AS delta_bytes",
    )


def forecast_prefix_bytes(history_df: DataFrame, days_ahead: int) -> DataFrame:
    """Forecast each prefix's bytes ``days_ahead`` days after the last listing, using linear regression."""
    dates = listing_dates(history_df)
    target = f"DATE '{max(dates, default=date.min) + timedelta(days_ahead)}'"
    return (
        _prefix_totals(history_df, dates)
        .groupBy("prefix")
        .agg(
            max_by("n_bytes", "listed_on").alias("last_bytes"),
            expr(f"regr_intercept(n_bytes, datediff(listed_on, {target})) AS on_line"),
        )
        .selectExpr(
            "prefix",
            "last_bytes",
            f"{target} AS forecast_on",
            "if(on_line < 0, 0, on_line) AS forecast_bytes",
        )
    )


def _prefix_totals(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return ``listed_on, prefix, n_objects, n_bytes``, zero-filled where a listing has no objects under a prefix."""
    return (
        get_key_states(history_df)
        .groupBy("listed_on", keys.top_prefix().alias("prefix"))
        .agg(
            expr("struct(count(*) AS n_objects, sum(state.size) AS n_bytes) AS totals")
        )
        .groupBy("prefix")
        .agg(
            expr("map_from_entries(collect_list(struct(listed_on, totals))) AS by_date")
        )
        .selectExpr(
            f"explode({_date_array_sql(dates)}) AS listed_on", "prefix", "by_date"
        )
        .selectExpr(
            "listed_on",
            "prefix",
            "coalesce(by_date[listed_on].n_objects, 0) AS n_objects",
            "coalesce(by_date[listed_on].n_bytes, 0) AS n_bytes",
        )
    )


def _date_array_sql(dates: Sequence[date]) -> str:
    return f"CAST(array({_date_literals_sql(dates)}) AS array<date>)"


def _date_literals_sql(dates: Sequence[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)
