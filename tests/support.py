"""Test helpers for inspecting storage and results independently of the library under test."""

from __future__ import annotations

import os
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spark_filesets.functions.crc import CRCS
from spark_filesets.sources.stores import Store

# File names that other tools skip, decode, expand as globs or treat as compressed.
EDGE_CASE_FILES = {
    "a.txt": b"plain",
    "d/e/deep.txt": b"deep",
    "empty.bin": b"",
    "_SUCCESS": b"1",
    ".hidden": b"2",
    "_tmp/x.txt": b"3",
    "up._COPYING_": b"4",
    "a:b.txt": b"5",
    "g[1].txt": b"6",
    "st*r": b"7",
    "sp ace.txt ": b"8",
    "p%20q.txt": b"9",
    "line\nbreak/tab\t": b"10",
    "back\\slash": b"11",
    "\u00e9.txt": b"composed",
    "e\u0301.txt": b"decomposed",
    "A.txt": b"upper",
    "k=v/part.txt": b"12",
    "x.gz": b"raw",
    "n" * 255: b"13",
    "bytes.bin": bytes(range(256)),
}


def path_of(root: Store | Path) -> Path:
    return Path(root.uri) if isinstance(root, Store) else root


def write_tree(
    root: Store | Path, files: Mapping[str, bytes], mtime_ms: int = 1_000_000
) -> Store | Path:
    path_of(root).mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        file = path_of(root) / key
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ms * 1_000_000,) * 2)
    return root


def read_tree(root: Store | Path) -> dict[str, bytes]:
    files = (
        Path(directory, name)
        for directory, _, names in os.walk(path_of(root))
        for name in names
    )
    return {
        file.relative_to(path_of(root)).as_posix(): file.read_bytes()
        for file in files
        if not file.is_symlink()
    }


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be evaluated without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def as_dict(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    rows = df.select(key_col, *value_cols).collect()
    result = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows), f"{key_col} is not unique"
    return result


def status_by_key(report: DataFrame) -> dict[str, str]:
    return as_dict(report, "key", "status")


def assert_within_rate_limits(
    transfers: Iterable[tuple[int, int, int]], objects_per_s: float, bytes_per_s: float
) -> None:
    """Assert that ``(start_ms, end_ms, bytes)`` transfers meet the rate limits in every window, allowing a one-second burst, and are not over-throttled."""
    starts, ends, sizes = np.array(
        sorted(transfers, key=lambda transfer: transfer[1])
    ).T
    for window_start in np.unique(starts):
        in_window = starts >= window_start
        start_offsets_s = (np.sort(starts[in_window]) - window_start) / 1000
        assert (
            np.arange(1, in_window.sum() + 1)
            <= np.maximum(objects_per_s * (start_offsets_s + 1), 1)
        ).all()
        assert (
            np.cumsum(sizes[in_window])
            <= bytes_per_s * ((ends[in_window] - window_start) / 1000 + 1)
        ).all()
    assert (ends.max() - starts.min()) / 1000 <= 1 + 1.1 * (
        len(sizes) / objects_per_s + sizes.sum() / bytes_per_s
    )


def reference_crc(algorithm: str, content: bytes) -> int:
    """Compute a CRC using bitwise polynomial division."""
    polynomial = CRCS[algorithm].polynomial
    mask = (1 << CRCS[algorithm].width) - 1
    crc = mask
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ polynomial * (crc & 1)
    return crc ^ mask


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written. The DataFrame must already have been collected."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def sql_file(query: Callable) -> Path:
    return (
        Path(sys.modules[query.__module__].__file__).with_name("sql")
        / f"{query.__name__}.sql"
    )


def run_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in data_dir.glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: Path) -> None:
    columns, expected = run_sql(sql_file(query).read_text(encoding="utf-8"), data_dir)
    result_df = query(spark, str(data_dir))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(_comparable, actual))
    expected_counts = Counter(map(_comparable, expected))
    missing = list(expected_counts - actual_counts)[:5]
    unexpected = list(actual_counts - expected_counts)[:5]
    assert (missing, unexpected) == ([], [])


def _comparable(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
