"""Tests for decompressing and encrypting file trees. All corrupt files and secrets are synthetic test data."""

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spark_filesets import load_table, ls, open_store
from spark_filesets.operators.decompress import decompress, gunzip
from spark_filesets.operators.vault import SEGMENT_BYTES, decrypt, encrypt
from spark_filesets.sources.stores.base import CHUNK_BYTES
from tests.faulty_stores import read_recorded_calls, record_calls
from tests.support import EDGE_CASE_FILES, as_dict, read_tree, status_by_key, write_tree

SECRET = bytes(range(32))


@given(st.lists(st.binary(max_size=50), min_size=1, max_size=3), st.integers(1, 40))
def test_gunzip_decompresses_members_across_any_chunk_boundary(members, chunk_bytes):
    compressed = b"".join(map(gzip.compress, members))
    chunks = (
        compressed[start : start + chunk_bytes]
        for start in range(0, len(compressed), chunk_bytes)
    )
    assert b"".join(gunzip(chunks)) == b"".join(members)


def test_gunzip_streams_highly_compressed_file_in_bounded_chunks():
    sizes = list(map(len, gunzip([gzip.compress(bytes(10 * CHUNK_BYTES + 1))])))
    assert (sum(sizes), max(sizes)) == (10 * CHUNK_BYTES + 1, CHUNK_BYTES)


def test_decompress_detects_gzip_by_magic_bytes_and_avoids_key_collisions(
    spark, tmp_path
):
    compressed = gzip.compress(b"text")
    preserved_keys = ["no suffix", "taken.gz", "d.gz", ".gz", "x/..gz"]
    plain_files = {"taken": b"", "d/e/fake.gz": b"\x1f"}
    corrupt_files = {
        "cut.gz": compressed[:-1],
        "padded.gz": compressed + b"\0",
        "sum.gz": compressed[:-8] + bytes(8),
        "m": b"\x1f\x8b",
    }
    gzip_files = {
        "a.gz": compressed * 2,
        "twice.gz.gz": gzip.compress(compressed),
        **dict.fromkeys(preserved_keys, compressed),
    }
    src = write_tree(tmp_path / "src", gzip_files | plain_files | corrupt_files)
    report = decompress(ls(spark, src), src, tmp_path / "dst", tmp_path / "job")
    decompressed_files = {
        "a": b"texttext",
        "twice.gz": compressed,
        **dict.fromkeys(preserved_keys, b"text"),
    }
    assert read_tree(tmp_path / "dst") == decompressed_files | plain_files
    files_by_status = {
        "expanded": gzip_files,
        "copied": plain_files,
        "damaged": corrupt_files,
    }
    assert status_by_key(report) == {
        key: status for status, keys in files_by_status.items() for key in keys
    }
    assert set(
        as_dict(load_table(spark, tmp_path / "job/quarantine").dropna(), "key")
    ) == set(corrupt_files)


def test_encryption_hides_plaintext_and_round_trips_only_with_correct_secret(
    spark, tmp_path
):
    files = EDGE_CASE_FILES | {
        "twin": b"plain",
        "full": bytes(SEGMENT_BYTES),
        "long": b"plain" * SEGMENT_BYTES,
    }
    src = write_tree(tmp_path / "src", files)
    vault = tmp_path / "vault"
    encrypt(ls(spark, src), src, vault, SECRET)
    encrypted = read_tree(vault)
    assert len(set(encrypted.values())) == len(files) and not any(
        b"plain" in content for content in encrypted.values()
    )
    assert set(
        status_by_key(
            decrypt(ls(spark, vault), vault, tmp_path / "right", SECRET)
        ).values()
    ) == {"done"}
    assert set(
        status_by_key(
            decrypt(ls(spark, vault), vault, tmp_path / "wrong", bytes(32))
        ).values()
    ) == {"failed"}
    assert (read_tree(tmp_path / "right"), read_tree(tmp_path / "wrong")) == (files, {})
    with pytest.raises(ValueError):
        encrypt(ls(spark, src), src, vault, b"short")


def test_encryption_round_trips_with_different_range_sizes(spark, tmp_path):
    sizes = [SEGMENT_BYTES, 4 * SEGMENT_BYTES, 4 * SEGMENT_BYTES + 1]
    src = write_tree(
        tmp_path / "src",
        {str(size): random.Random(size).randbytes(size) for size in sizes},
    )
    vault = record_calls(
        open_store(tmp_path / "vault"),
        "write_range",
        lambda *args: args[2],
        tmp_path / "writes",
    )
    report = encrypt(ls(spark, src), src, vault, SECRET, range_bytes=2 * SEGMENT_BYTES)
    assert read_recorded_calls(tmp_path / "writes") == ["1", "1", "2", "2", "3"]
    assert as_dict(report, "key", "bytes") == {
        key: len(content) for key, content in read_tree(vault).items()
    }
    decrypt(
        ls(spark, vault), vault, tmp_path / "dst", SECRET, range_bytes=4 * SEGMENT_BYTES
    )
    assert read_tree(tmp_path / "dst") == read_tree(src)


@pytest.mark.parametrize("range_bytes", [SEGMENT_BYTES, 1 << 30])
def test_decrypt_fails_only_for_tampered_files(spark, tmp_path, range_bytes):
    header_size, segment_size = 36, SEGMENT_BYTES + 28
    mutations = {
        "flipped": lambda ciphertext: ciphertext[:-1] + bytes([ciphertext[-1] ^ 1]),
        "cut at a segment": lambda ciphertext: ciphertext[
            : header_size + 2 * segment_size
        ],
        "cut to its header": lambda ciphertext: ciphertext[:header_size],
        "emptied": lambda ciphertext: b"",
        "extended": lambda ciphertext: ciphertext + b"x",
        "first segment dropped": lambda ciphertext: ciphertext[:header_size]
        + ciphertext[header_size + segment_size :],
    }
    content = random.Random(0).randbytes(2 * SEGMENT_BYTES + 5)
    src = write_tree(
        tmp_path / "src", dict.fromkeys([*mutations, "swapped", "intact"], content)
    )
    vault = tmp_path / "vault"
    encrypt(ls(spark, src), src, vault, SECRET)
    encrypted = read_tree(vault)
    write_tree(
        vault,
        {key: mutate(encrypted[key]) for key, mutate in mutations.items()}
        | {"swapped": encrypted["intact"]},
    )
    report = decrypt(
        ls(spark, vault), vault, tmp_path / "dst", SECRET, range_bytes=range_bytes
    )
    assert status_by_key(report) == dict.fromkeys(encrypted, "failed") | {
        "intact": "done"
    }
    assert read_tree(tmp_path / "dst") == {"intact": content}


def test_existing_files_are_skipped_unless_overwrite_is_set(spark, tmp_path):
    src = write_tree(
        tmp_path / "src", {"a.gz": gzip.compress(b"new"), "b": b"new", "c": b"new"}
    )
    dst = write_tree(tmp_path / "expanded", {"a": b"old", "b": b"old"})
    listing = ls(spark, src)
    vault = write_tree(tmp_path / "vault", {"a.gz": b"old"})
    assert status_by_key(decompress(listing, src, dst)) == {
        "a.gz": "skipped",
        "b": "skipped",
        "c": "copied",
    }
    assert status_by_key(encrypt(listing, src, vault, SECRET)) == {
        "a.gz": "skipped",
        "b": "done",
        "c": "done",
    }
    encrypted_listing = listing.where("key = 'b'")
    assert status_by_key(decrypt(encrypted_listing, vault, dst, SECRET)) == {
        "b": "skipped"
    }
    assert (read_tree(dst), read_tree(vault)["a.gz"]) == (
        {"a": b"old", "b": b"old", "c": b"new"},
        b"old",
    )
    decrypt(encrypted_listing, vault, dst, SECRET, overwrite=True)
    decompress(listing.where("key = 'a.gz'"), src, dst, overwrite=True)
    assert read_tree(dst) == dict.fromkeys("abc", b"new")
