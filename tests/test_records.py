"""Tests for loading JSON Lines records. The malformed lines are synthetic test data."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spark_filesets import FilesetError, open_store
from spark_filesets.operators import records
from spark_filesets.operators.records import iter_range_lines, load_records, read_lines
from tests.faulty_stores import (
    read_recorded_calls,
    record_calls,
    inject_concurrent_write,
)
from tests.support import assert_same_rows, write_tree

RECORD_SCHEMA = "name string, n bigint"


class ChunkedStore:
    def __init__(self, content, chunk_bytes):
        self.content = content
        self.chunk_bytes = chunk_bytes

    def read(self, key, start):
        return (
            self.content[pos : pos + self.chunk_bytes]
            for pos in range(start, len(self.content), self.chunk_bytes)
        )


def make_record(n):
    return b'{"name": "x", "n": %d}\n' % n


@given(st.text("ab\n", max_size=30), st.integers(1, 9), st.integers(1, 9))
def test_every_line_belongs_to_one_range(text, range_bytes, chunk_bytes):
    store = ChunkedStore(text.encode(), chunk_bytes)
    lines = text.encode().splitlines()
    ranges = [
        (start, min(range_bytes, len(text) - start))
        for start in range(0, len(text), range_bytes)
    ]
    offsets = itertools.accumulate((len(line) + 1 for line in lines), initial=0)
    expected = [
        (offset, line if len(line) <= 4 else None)
        for offset, line in zip(offsets, lines)
    ]
    assert [
        line
        for part in ranges
        for line in iter_range_lines(store, "key", *part, max_bytes=4)
    ] == expected


def test_malformed_lines_are_quarantined_with_raw_bytes(spark, tmp_path):
    valid = [
        b' {"n": 1, "name": "\\u00e9", "more": [1.5]}\r',
        b'{"name": "", "n": "x", "n": 9223372036854775807}',
    ]
    invalid_counts = [
        b"-1",
        b"1.0",
        b'"1"',
        b"true",
        b"NaN",
        b"9223372036854775808",
        b"9" * 5000,
        b"1} {",
    ]
    invalid = [b'{"name": "x", "n": %s}' % count for count in invalid_counts]
    invalid += [
        b" ",
        b"{}",
        b"[]",
        b'{"name": "\xff", "n": 1}',
        b'{"name": "\\ud800", "n": 1}',
        b'{"name": 1, "n": 1}',
    ]
    root = write_tree(
        tmp_path / "root",
        {
            "_x/.json": b"\n".join([b"", *valid, *invalid]),
            "empty.json": b"",
            "a.txt": b"1",
        },
    )
    lines = load_records(spark, root, tmp_path / "table", RECORD_SCHEMA, range_bytes=64)
    expected = [(2, "loaded", "é", 1, None), (3, "loaded", "", 2**63 - 1, None)]
    expected += [
        (line_no, "bad", None, None, line) for line_no, line in enumerate(invalid, 4)
    ]
    assert_same_rows(
        lines.select("line_no", "status", "name", "n", "line").collect(), expected
    )
    with pytest.raises(FilesetError, match="other fields"):
        load_records(spark, root, tmp_path / "table", "name string")


def test_load_is_incremental_and_interrupted_load_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def read_loaded_rows():
        return sorted(
            map(tuple, read_lines(spark, table).select("key", "load_no", "n").collect())
        )

    def interrupt_load(*_, **__):
        raise RuntimeError("stopped")

    table = tmp_path / "table"
    names = ["same.json", "grown.json", "gone.json"]
    load_records(
        spark,
        write_tree(tmp_path / "first", dict.fromkeys(names, make_record(1))),
        table,
        RECORD_SCHEMA,
    )
    updated = {
        "same.json": make_record(2),
        "grown.json": make_record(2) + make_record(3),
        "new.json": make_record(4),
    }
    root = record_calls(
        open_store(write_tree(tmp_path / "later", updated)),
        "read",
        lambda key, _: key,
        tmp_path / "reads",
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(records, "checkpoint_measuring", interrupt_load)
        load_records(spark, root, table, RECORD_SCHEMA)
    assert read_loaded_rows() == sorted((name, 1, 1) for name in names)
    for _ in range(2):
        load_records(spark, root, table, RECORD_SCHEMA)
        assert read_loaded_rows() == [
            ("grown.json", 2, 2),
            ("grown.json", 2, 3),
            ("new.json", 2, 4),
            ("same.json", 1, 1),
        ]
    assert (
        read_recorded_calls(tmp_path / "reads") == ["grown.json"] * 2 + ["new.json"] * 2
    )

    file = write_tree(tmp_path / "later", {"new.json": make_record(55)}) / "new.json"
    load_records(
        spark,
        inject_concurrent_write(root, "read", file, make_record(666)),
        table,
        RECORD_SCHEMA,
    )
    assert ("new.json", 2, 4) in read_loaded_rows()
