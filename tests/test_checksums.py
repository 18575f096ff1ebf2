import dataclasses
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spark_filesets import (
    FilesetError,
    checksum_multipart,
    ls,
    open_store,
    save_table,
    sync,
)
from spark_filesets.functions.crc import CRCS
from spark_filesets.operators.verify import verify
from tests.faulty_stores import read_recorded_calls, record_calls
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    assert_same_rows,
    make_df,
    reference_crc,
    read_tree,
    status_by_key,
    write_tree,
)

# The published CRCs of the ASCII digits 1 to 9.
CHECK_VALUES = {
    "crc32": 0xCBF43926,
    "crc32c": 0xE3069283,
    "crc64nvme": 0xAE8B14860A799888,
}

algorithms = st.sampled_from(list(CRCS))


def test_crcs_match_published_check_values():
    assert {name: crc.of(b"123456789") for name, crc in CRCS.items()} == CHECK_VALUES


@given(algorithms, st.binary(), st.binary(max_size=3000))
def test_combined_part_crcs_equal_crc_of_concatenation(name, first, second):
    crc = CRCS[name]
    expected = reference_crc(name, first + second)
    assert (
        crc.shifted(crc.of(first), len(second)) ^ crc.of(second)
        == crc.of(second, crc.of(first))
        == expected
    )


@given(
    algorithms, st.integers(0, 2**32 - 1), st.integers(0, 2**45), st.integers(0, 2**45)
)
def test_crc_shifts_are_additive_at_terabyte_offsets(name, value, first, second):
    crc = CRCS[name]
    assert crc.shifted(crc.shifted(value, first), second) == crc.shifted(
        value, first + second
    )


def test_fallback_crc32_matches_zlib_on_large_chunk():
    content = random.Random(1).randbytes(3_000_005)
    assert dataclasses.replace(CRCS["crc32"], compiled=None).of(
        content, 7
    ) == zlib.crc32(content, 7)


@pytest.mark.parametrize("range_bytes", [1, 1000, 1 << 30])
def test_multipart_checksum_matches_whole_file_for_any_range_size(
    spark, tmp_path, range_bytes
):
    files = {**EDGE_CASE_FILES, "large": random.Random(0).randbytes(5000)}
    listing = ls(spark, write_tree(tmp_path, files))
    checksums_df = checksum_multipart(
        listing.union(listing), tmp_path, range_bytes, list(CRCS)
    )
    expected = [
        (
            key,
            max(-(-len(data) // range_bytes), 1),
            *(f"{reference_crc(name, data):X}" for name in CRCS),
        )
        for key, data in files.items()
    ]
    assert_same_rows(
        checksums_df.select("key", "n_ranges", *map(F.hex, CRCS)).collect(),
        expected * 2,
    )


def test_verify_checks_replica_against_inventory_using_range_reads(spark, tmp_path):
    root = write_tree(
        tmp_path / "root",
        {"ok": b"123456789", "corrupt": b"123456780", "size": b"", "extra": b""},
    )
    inventory = [
        (key, 9, 0, CHECK_VALUES["crc32c"])
        for key in ("ok", "corrupt", "size", "missing")
    ]
    inventory_df = save_table(
        make_df(spark, inventory, "key string, size long, mtime_ms long, crc32c long"),
        tmp_path / "list",
    )
    results = as_dict(
        verify(spark, tmp_path / "list", root, range_bytes=2),
        "key",
        "verdict",
        "actual",
    )
    assert [verdict for verdict, _ in results.values()] == list(results) and len(
        results
    ) == 5
    assert (results["ok"][1], results["size"][1]) == ("e3069283", "00000000")
    save_table(inventory_df.drop("crc32c"), tmp_path / "list")
    with pytest.raises(FilesetError):
        verify(spark, tmp_path / "list", root)


def test_sync_compares_large_files_by_byte_range(spark, tmp_path):
    content = random.Random(2).randbytes(2500)
    edited = {
        f"at {offset}": content[:offset] + b"!" + content[offset + 1 :]
        for offset in (0, 1000, 2499)
    }
    src = write_tree(tmp_path / "src", {**edited, "same": content})
    dst = write_tree(tmp_path / "dst", dict.fromkeys([*edited, "same"], content))
    spy_store = record_calls(
        open_store(dst), "read", lambda key, start, length: start, tmp_path / "reads"
    )
    assert status_by_key(
        sync(spark, src, spy_store, compare="checksum", range_bytes=1000)
    ) == dict.fromkeys(edited, "done")
    assert read_tree(dst) == read_tree(src) and read_recorded_calls(
        tmp_path / "reads"
    ) == sorted(["0", "1000", "2000"] * 4)


@pytest.mark.parametrize("listed", [("a", 3), ("a", 5), ("a", 0), ("gone", 0)])
def test_multipart_checksum_fails_on_size_mismatch_or_missing_object(
    spark, tmp_path, listed
):
    root = write_tree(tmp_path, {"a": b"1234"})
    with pytest.raises(PySparkException, match="listed|No such file"):
        checksum_multipart(
            make_df(spark, [listed], "key string, size long"), root, 2
        ).collect()
