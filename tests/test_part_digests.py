import hashlib
import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spark_filesets import etags, load_table, ls, open_store, save_table, tree_hash
from spark_filesets.operators import part_digests
from spark_filesets.operators.verify import save_checksum_list, verify
from tests.faulty_stores import read_recorded_calls, record_calls, with_changing_mtime
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    assert_same_rows,
    make_df,
    write_tree,
)

CONTENT = random.Random(0).randbytes(5000)
FILES = {
    **EDGE_CASE_FILES,
    **{
        f"{size} bytes": CONTENT[:size]
        for size in (100, 101, 400, 401, 1600, 1601, 5000)
    },
}


def reference_tree_hash(content, leaf_bytes):
    """Compute the tree hash top-down, using the largest perfect left subtree that leaves the right one non-empty."""
    if len(content) <= leaf_bytes:
        return hashlib.sha256(content).digest()
    split = max(
        leaf_bytes << level for level in range(20) if leaf_bytes << level < len(content)
    )
    child_hashes = (
        reference_tree_hash(child, leaf_bytes)
        for child in (content[:split], content[split:])
    )
    return hashlib.sha256(b"".join(child_hashes)).digest()


def reference_etag(content, part_bytes=None):
    if part_bytes is None:
        return hashlib.md5(content).hexdigest()
    digests = [
        hashlib.md5(content[pos : pos + part_bytes]).digest()
        for pos in range(0, len(content) or 1, part_bytes)
    ]
    return f"{hashlib.md5(b''.join(digests)).hexdigest()}-{len(digests)}"


@given(st.lists(st.binary(max_size=40)), st.integers(1, 30))
def test_subtree_hash_is_independent_of_chunk_boundaries(chunks, leaf_bytes):
    assert part_digests.compute_tree_hash(chunks, leaf_bytes) == reference_tree_hash(
        b"".join(chunks), leaf_bytes
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "range_bytes, levels_per_pass", [(1, 2), (1, 12), (750, 1), (1 << 30, 12)]
)
def test_tree_hash_is_independent_of_range_size_and_pass_count(
    spark, tmp_path, monkeypatch, range_bytes, levels_per_pass
):
    monkeypatch.setattr(part_digests, "_LEVELS_PER_PASS", levels_per_pass)
    listing = ls(spark, write_tree(tmp_path, FILES))
    result = tree_hash(
        listing.union(listing), tmp_path, range_bytes, leaf_bytes=100
    ).select("key", "sha256_tree")
    assert_same_rows(
        result.collect(),
        [(key, reference_tree_hash(data, 100).hex()) for key, data in FILES.items()]
        * 2,
    )


def test_part_size_doubles_when_object_exceeds_max_parts(spark, tmp_path, monkeypatch):
    def expected_etag(content):
        part_bytes = next(
            100 << step
            for step in itertools.count()
            if len(content) <= 16 * 100 << step
        )
        return reference_etag(content, part_bytes if len(content) > 100 else None)

    monkeypatch.setattr(part_digests, "MAX_PARTS", 16)
    result = etags(ls(spark, write_tree(tmp_path, FILES)), tmp_path, part_bytes=100)
    assert as_dict(result, "key", "etag") == {
        key: expected_etag(content) for key, content in FILES.items()
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_verify_infers_upload_part_size_per_object(spark, tmp_path):
    inventory = {
        "in one piece": (reference_etag(CONTENT), "ok"),
        "in one part": (reference_etag(CONTENT, 8000), "ok"),
        "the smaller of two sizes": (reference_etag(CONTENT, 2500), "ok"),
        "the larger, quoted": (f'"{reference_etag(CONTENT, 4000).upper()}"', "ok"),
        "damaged": (reference_etag(CONTENT[::-1], 4000), "corrupt"),
        "unknown size of part": (reference_etag(CONTENT, 70), "unchecked"),
        "another form": ("0x8D4BCC2E", "unchecked"),
        "none": (None, "unchecked"),
    }
    root = open_store(
        write_tree(
            tmp_path / "root",
            {**dict.fromkeys(inventory, CONTENT), "cut": b"", "extra": b""},
        )
    )
    inventory |= {
        "cut": (reference_etag(CONTENT), "size"),
        "lost": (reference_etag(CONTENT), "missing"),
    }
    rows = [(key, len(CONTENT), 0, etag) for key, (etag, _) in inventory.items()]
    save_table(
        make_df(spark, rows, "key string, size long, mtime_ms long, etag string"),
        tmp_path / "list",
    )
    spy_store = record_calls(root, "read", lambda key, *_: key, tmp_path / "reads")
    result = verify(
        spark,
        tmp_path / "list",
        spy_store,
        tmp_path / "job",
        part_sizes=[2500, 4000, 8000],
    )
    verdicts = as_dict(result, "key", "verdict")
    assert verdicts == {
        "extra": "extra",
        **{key: verdict for key, (_, verdict) in inventory.items()},
    }
    assert set(as_dict(load_table(spark, tmp_path / "job/repairs"), "key")) == {
        "damaged",
        "cut",
        "lost",
    }
    assert set(read_recorded_calls(tmp_path / "reads")) == {
        key for key in verdicts if verdicts[key] in ("ok", "corrupt")
    }


@pytest.mark.parametrize("algorithm", ["sha256_tree", "etag"])
def test_verify_detects_single_byte_corruption_in_large_object(
    spark, tmp_path, algorithm
):
    large_content = CONTENT * 2000
    root = write_tree(
        tmp_path / "root", {"ok": large_content, "corrupt": large_content}
    )
    save_checksum_list(spark, root, tmp_path / "list", algorithm=algorithm)
    write_tree(root, {"corrupt": large_content[:-1] + bytes([large_content[-1] ^ 1])})
    verdicts = verify(spark, tmp_path / "list", root, range_bytes=3 << 20)
    assert as_dict(verdicts, "key", "verdict") == {"ok": "ok", "corrupt": "corrupt"}


@pytest.mark.parametrize(
    "digest", [lambda *args: tree_hash(*args, 2, 2), lambda *args: etags(*args, 2)]
)
def test_digest_fails_on_stale_listing_or_concurrent_modification(
    spark, tmp_path, digest
):
    def collect_digests(rows, store):
        return digest(make_df(spark, rows, "key string, size long"), store).collect()

    root = open_store(write_tree(tmp_path, {"a": b"1234"}))
    assert collect_digests([], root) == []
    for stale_row in [("a", 3), ("a", 5), ("gone", 0)]:
        with pytest.raises(PySparkException, match="listed|No such file"):
            collect_digests([stale_row], root)
    with pytest.raises(PySparkException, match="rewritten"):
        collect_digests([("a", 4)], with_changing_mtime(root))
