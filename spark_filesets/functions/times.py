"""Epoch millisecond arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(day: str) -> int:
    """Convert a ``YYYY-MM-DD`` date to epoch milliseconds at midnight UTC."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_MS


def floor_to(time_ms: str, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``, including timestamps before 1970."""
    return expr(f"{time_ms} - pmod({time_ms}, {step_ms})")


def utc_date(time_ms: str) -> Column:
    return expr(
        f"date_from_unix_date(int(({time_ms} - pmod({time_ms}, {DAY_MS})) DIV {DAY_MS}))"
    )
