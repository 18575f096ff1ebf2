import hashlib

import pytest
from pyspark.errors import PythonException

from spark_filesets import checksum, cp, get, load_table, ls, open_store
from spark_filesets.operators import packing
from spark_filesets.operators.content import refresh_checksums
from spark_filesets.operators.verify import save_checksum_list, verify
from spark_filesets.sources.stores.base import CHUNK_BYTES
from tests.faulty_stores import read_recorded_calls, record_calls
from tests.support import EDGE_CASE_FILES, as_dict, make_df, read_tree, write_tree


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_get_and_checksum_match_stored_content(spark, tmp_path):
    files = EDGE_CASE_FILES | {"several chunks": b"0123456789" * (CHUNK_BYTES // 4)}
    listing = ls(spark, write_tree(tmp_path, files))
    digests = {key: sha256(content) for key, content in files.items()}
    assert as_dict(checksum(listing, tmp_path), "key", "sha256") == digests
    loaded = as_dict(checksum(get(listing, tmp_path)), "key", "content", "sha256")
    assert loaded == {key: (files[key], digests[key]) for key in files}


def test_missing_and_oversized_objects_fail_job(spark, tmp_path):
    write_tree(tmp_path, {"grown": b"12345"})
    missing_df, oversized_df = (
        make_df(spark, [(key, 1)], "key string, size bigint")
        for key in ("gone", "grown")
    )
    for read_fn in (get, checksum):
        with pytest.raises(PythonException, match="FileNotFoundError"):
            read_fn(missing_df, tmp_path).collect()
    with pytest.raises(PythonException, match="larger than 4 bytes"):
        get(oversized_df, tmp_path, max_bytes=4).collect()


def test_refresh_checksums_reads_only_new_and_changed_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "root", {"same": b"1", "touched": b"2", "renamed": b"3"}
    )
    manifest_path = tmp_path / "manifest"
    refresh_checksums(spark, root, manifest_path)
    (root / "renamed").rename(root / "new")
    write_tree(root, {"touched": b"x"}, mtime_ms=5)
    spy_store = record_calls(
        open_store(root), "read", lambda key: key, tmp_path / "reads"
    )
    assert as_dict(
        refresh_checksums(spark, spy_store, manifest_path), "key", "sha256", "rehashed"
    ) == {
        "same": (sha256(b"1"), False),
        "touched": (sha256(b"x"), True),
        "new": (sha256(b"3"), True),
    }
    refresh_checksums(spark, spy_store, manifest_path)
    assert read_recorded_calls(tmp_path / "reads") == ["new", "touched"]


def test_verify_detects_all_mismatch_types_and_repair_list_restores_files(
    spark, tmp_path
):
    src = write_tree(
        tmp_path / "src", {"ok": b"", "missing": b"1", "size": b"22", "corrupt": b"3"}
    )
    dst = write_tree(
        tmp_path / "dst", {"ok": b"", "extra": b"1", "size": b"2", "corrupt": b"x"}
    )
    save_checksum_list(spark, src, tmp_path / "list")
    verdicts = as_dict(
        verify(spark, tmp_path / "list", dst, tmp_path / "audit"), "key", "verdict"
    )
    assert verdicts == {
        key: key for key in ("ok", "missing", "extra", "size", "corrupt")
    }
    cp(load_table(spark, tmp_path / "audit/repairs"), src, dst, overwrite=True)
    assert read_tree(dst) == read_tree(src) | {"extra": b"1"}


def test_pack_unpack_round_trip(spark, tmp_path):
    small_files = EDGE_CASE_FILES | {f"many/{i:02}": b"x" * i for i in range(11)}
    root = write_tree(tmp_path / "root", small_files | {"large": b"x" * 300})
    index = packing.pack(
        ls(spark, root), root, tmp_path / "packs", below_bytes=300, pack_objects=4
    )
    members = as_dict(
        packing.unpack(index, tmp_path / "packs"), "key", "content", "pack_no", "slot"
    )
    assert {key: member[0] for key, member in members.items()} == small_files
    assert [members[f"many/{i:02}"][1:] for i in range(11)] == [
        divmod(i, 4) for i in range(11)
    ]
    assert len(read_tree(tmp_path / "packs/prefixes/many")) == 3
