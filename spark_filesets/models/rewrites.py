"""Predict which objects will have changed by the next listing, so that a migration can copy them last."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spark_filesets.functions import keys
from spark_filesets.functions.times import DAY_MS
from spark_filesets.history.listings import (
    listing_dates,
    get_key_states,
    with_adjacent_states,
)
from spark_filesets.models.linear import fit, predict, traits
from spark_filesets.sources.snapshots import Location

_FEATURES = {
    "prefix": "prefix",
    "age": "int(2 * log2(greatest(age_days, 4)))",
    "fresh_in": "(prefix, age_days < 14)",
    "rewrites": "least(n_rewrites, 3)",
    "just_rewritten": "before <> state",
}


def train_rewrite_model(
    history: DataFrame, dates: Sequence[date], model_path: Location
) -> None:
    """Train on every pair of consecutive listings in ``dates``; no other listing is read."""
    train_df = _build_listing_features(history, dates).where("next_listing IS NOT NULL")
    fit(train_df.selectExpr("traits", "changed AS label"), "binomial", model_path)


def predict_rewrites(
    history: DataFrame, dates: Sequence[date], model_path: Location
) -> DataFrame:
    """Return ``key, state, risk`` for every object in the last listing of ``dates``."""
    current = (
        _build_listing_features(history, dates)
        .where("next_listing IS NULL")
        .select("key", "state", "traits")
    )
    return predict(current, model_path).withColumnRenamed("prediction", "risk")


def backtest(history: DataFrame, model_path: Location) -> DataFrame:
    """Train and predict with the latest listing held out, then add each object's actual outcome as ``changed``.

    With fewer than three listings there is no training data, so the result is empty.
    """
    dates = listing_dates(history)
    if len(dates) < 3:
        return history.sparkSession.createDataFrame(
            [], "key string, changed boolean, risk double"
        )
    *train_dates, test_date = dates
    train_rewrite_model(history, train_dates, model_path)
    actual_states = get_key_states(
        history.where(f"listed_on = DATE '{test_date}'")
    ).selectExpr("key", "state AS later")
    return (
        predict_rewrites(history, train_dates, model_path)
        .join(actual_states, "key", "left")
        .selectExpr("key", "coalesce(later <> state, false) AS changed", "risk")
    )


def _build_listing_features(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time features for every key in every listing, with no leakage from later listings."""
    return (
        with_adjacent_states(history, dates)
        .select(
            "*",
            keys.top_prefix().alias("prefix"),
            expr(f"unix_date(listed_on) - state.mtime_ms / {DAY_MS} AS age_days"),
            expr(
                "count_if(before <> state) OVER (PARTITION BY key ORDER BY listed_on) AS n_rewrites"
            ),
            expr("coalesce(after <> state, false) AS changed"),
        )
        .select("key", "state", "next_listing", "changed", traits(_FEATURES))
    )
