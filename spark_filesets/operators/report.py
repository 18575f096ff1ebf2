"""The report saved by every mutating operation: one row per change, with its outcome.

Its columns are ``key, dst_key, op, status, bytes, error``. ``status`` is ``planned`` (in a dry run),
``done``, ``skipped`` or ``failed``. Operations return a DataFrame read from the saved report, so that
running an action on it never re-executes a change.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spark_filesets.sources.snapshots import Location, load_table, save_table

REPORT_COLUMNS = ("key", "dst_key", "op", "status", "bytes", "error")
OUTCOME_SCHEMA = "status string, bytes bigint, error string"
PLANNED = "planned"
DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"


class Outcome(NamedTuple):
    status: str
    bytes: int | None
    error: str | None = None


def reporting_errors(step: Callable[..., Outcome]) -> Callable[..., Outcome]:
    """Convert a storage error in ``step(size, ...)`` to a failed row, so that other objects are still processed."""

    @functools.wraps(step)
    def wrapper(size: int | None, *args) -> Outcome:
        try:
            return step(size, *args)
        except OSError as error:
            return Outcome(FAILED, size, format_error(error))

    return wrapper


def format_error(error: OSError) -> str:
    return f"{type(error).__name__}: {error.strerror or error}"


def save_report(df: DataFrame, folder: str) -> DataFrame:
    """Save the standard report columns, followed by any extra columns in ``df``."""
    extra_columns = [column for column in df.columns if column not in REPORT_COLUMNS]
    return save_table(df.select(*REPORT_COLUMNS, *extra_columns), f"{folder}/report")


def load_report(spark: SparkSession, report_dir: Location) -> DataFrame:
    """Load the report of the last completed job in ``report_dir``."""
    return load_table(spark, f"{report_dir}/report")


def load_plan(spark: SparkSession, report_dir: Location) -> DataFrame:
    """Load the plan that the last move or sync in ``report_dir`` saved before making any changes."""
    return load_table(spark, f"{report_dir}/plan")
