import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spark_filesets import (
    UnsafeChangeError,
    apply_plan,
    load_table,
    ls,
    open_store,
    save_table,
    sync,
    sync_plan,
)
from spark_filesets.functions.chunking import chunk_spans, mean_chunk_bytes
from spark_filesets.operators.patches import (
    Patches,
    apply_patches,
    make_patches,
    save_summary,
    sync_by_patches,
)
from spark_filesets.sources.stores import ArrowStore
from tests.faulty_stores import crash_once_after
from tests.support import EDGE_CASE_FILES, as_dict, read_tree, status_by_key, write_tree

LARGE_CONTENT = random.Random(0).randbytes(1_000_000)

places = st.integers(0, 200_000)


@given(
    st.sampled_from([1, 7, 300, 2_000, 200_000]),
    places,
    places,
    st.binary(max_size=9),
    st.integers(),
)
def test_delta_size_is_bounded_even_for_repetitive_content(
    period, start, length, inserted, seed
):
    old = (random.Random(seed).randbytes(period) * (200_000 // period + 1))[:200_000]
    new = old[:start] + inserted + old[start + length :]
    mean_bytes = mean_chunk_bytes(len(new))
    is_reused = bytearray(len(new))
    old_chunks = {old[begin:end] for begin, end in chunk_spans(old, mean_bytes)}
    for begin, end in chunk_spans(new, mean_bytes):
        if new[begin:end] in old_chunks:
            is_reused[begin:end] = b"\1" * (end - begin)
    assert is_reused.count(0) <= len(inserted) + 4096


@pytest.mark.parametrize(
    "kind, range_bytes",
    [(open_store, 1 << 20), (open_store, 300_000), (ArrowStore, 300_000)],
)
def test_small_edits_to_large_files_transfer_few_bytes(
    spark, tmp_path, kind, range_bytes
):
    edited = {
        "inserted": b"!" + LARGE_CONTENT,
        "overwritten": LARGE_CONTENT[:700_000] + b"!" + LARGE_CONTENT[700_001:],
        "rotated": LARGE_CONTENT[650_000:] + LARGE_CONTENT[:650_000],
        "cut": LARGE_CONTENT[:600_000],
        "emptied": b"",
    }
    added = {**EDGE_CASE_FILES, "new": LARGE_CONTENT}
    src = write_tree(
        tmp_path / "src", {**edited, **added, "same": LARGE_CONTENT}, mtime_ms=5000
    )
    dst = write_tree(
        tmp_path / "dst", dict.fromkeys([*edited, "same", "extra"], LARGE_CONTENT)
    )
    report = sync_by_patches(
        spark,
        src,
        kind(dst.as_uri()),
        range_bytes=range_bytes,
        report_dir=tmp_path / "job",
    )
    bytes_sent = as_dict(report.where("status = 'done'"), "key", "bytes_sent")
    assert read_tree(dst) == {**read_tree(src), "extra": LARGE_CONTENT}
    assert {key: bytes_sent.pop(key) for key in added} == {
        key: len(content) for key, content in added.items()
    }
    assert set(bytes_sent) == set(edited) and max(bytes_sent.values()) < 0.03 * len(
        LARGE_CONTENT
    )
    summary_bytes = sum(map(len, read_tree(tmp_path / "job/summary").values()))
    assert summary_bytes < 0.03 * 6 * len(LARGE_CONTENT)
    assert {
        row.key for row in load_table(spark, tmp_path / "job/summary").collect()
    } == set(edited)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sync_reuses_chunks_from_extra_files_before_deleting_them(
    spark, tmp_path, staging
):
    first, second = (random.Random(seed).randbytes(250_000) for seed in (1, 2))
    moved = {
        "renamed": LARGE_CONTENT[:9] + b"!" + LARGE_CONTENT[9:],
        "half": LARGE_CONTENT[500_000:],
        "joined": first + second,
    }
    src = write_tree(
        tmp_path / "src",
        {**moved, "grown": first[::-1] + second, "new": b"new", "empty": b""},
    )
    write_tree(
        staging,
        {
            "old": LARGE_CONTENT,
            "part-1": first,
            "part-2": second,
            "grown": first[::-1],
            "void": b"",
        },
    )
    report = sync(
        spark,
        src,
        staging,
        delete=True,
        via=Patches(reuse_extra=True, range_bytes=400_000),
    )
    bytes_sent = as_dict(report.where("op = 'copy'"), "key", "bytes_sent")
    assert read_tree(staging) == read_tree(src) and set(
        status_by_key(report).values()
    ) == {"done"}
    assert (bytes_sent.pop("new"), bytes_sent.pop("empty")) == (3, 0) and max(
        bytes_sent.values()
    ) < 20_000


def test_apply_plan_sends_current_content_and_only_mtime_for_touched_files(
    spark, tmp_path, staging
):
    src = write_tree(
        tmp_path / "src",
        dict.fromkeys(["touched", "grown", "gone"], LARGE_CONTENT),
        mtime_ms=2_000_000,
    )
    write_tree(staging, dict.fromkeys(["touched", "grown", "extra"], LARGE_CONTENT))
    plan = save_table(sync_plan(ls(spark, src), ls(spark, staging), delete=True))
    (write_tree(src, {"grown": LARGE_CONTENT + b"!"}) / "gone").unlink()
    report = apply_plan(plan, src, staging, via=Patches())
    assert status_by_key(report) == {
        "touched": "done",
        "grown": "done",
        "gone": "failed",
        "extra": "skipped",
    }
    assert as_dict(report, "key", "bytes_sent")["touched"] == 0
    assert (
        read_tree(staging) == {**read_tree(src), "extra": LARGE_CONTENT}
        and sync(spark, src, staging).isEmpty()
    )


def test_new_and_small_files_bypass_patching(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        {"edited": LARGE_CONTENT + b"!", "new": LARGE_CONTENT, "small": b"12"},
    )
    dst = write_tree(tmp_path / "dst", {"edited": LARGE_CONTENT, "small": b"1"})
    bytes_sent = as_dict(
        sync(spark, src, dst, via=Patches(), report_dir=tmp_path / "job"),
        "key",
        "bytes_sent",
    )
    assert read_tree(dst) == read_tree(src) and (
        bytes_sent["new"],
        bytes_sent["small"],
    ) == (len(LARGE_CONTENT), 2)
    assert {
        row.key for row in load_table(spark, tmp_path / "job/patches").collect()
    } == {"edited"}


def test_patch_sync_is_idempotent_across_task_retries_and_reruns(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        {"a": b"!" + LARGE_CONTENT, "directory": b"1", "file/below": b"2"},
        mtime_ms=5000,
    )
    dst = write_tree(
        tmp_path / "dst", {"a": LARGE_CONTENT, "directory/x": b"", "file": b""}
    )
    report = sync_by_patches(
        spark, src, crash_once_after(open_store(dst), "write", "a", tmp_path)
    )
    assert status_by_key(report) == {
        "a": "done",
        "directory": "failed",
        "file/below": "failed",
    }
    assert (read_tree(dst), (dst / "a").stat().st_mtime) == (
        {"a": b"!" + LARGE_CONTENT, "directory/x": b"", "file": b""},
        5,
    )
    assert sync_by_patches(spark, src, dst, include=["a"]).isEmpty()


def test_file_is_replaced_only_if_patched_content_matches_source_digest(
    spark, tmp_path
):
    old = {
        "small": LARGE_CONTENT[:9000],
        "large": LARGE_CONTENT,
        "sound": LARGE_CONTENT,
        "restless": b"old",
    }
    src = write_tree(
        tmp_path / "src", {key: content + b"!" for key, content in old.items()}
    )
    dst = write_tree(tmp_path / "dst", old)
    listing = ls(spark, src)
    save_summary(
        ls(spark, dst), listing, dst, tmp_path / "summary", range_bytes=300_000
    )
    write_tree(src, {"restless": b"changed since the listing"})
    make_patches(listing, src, tmp_path / "summary", tmp_path / "patches")
    write_tree(src, dict.fromkeys(old, b"no longer to be read"))
    concurrent_edits = {key: b"?" + old[key][1:] for key in ("small", "large")}
    report = apply_patches(
        spark, tmp_path / "patches", write_tree(dst, concurrent_edits)
    )
    assert status_by_key(report) == {**dict.fromkeys(old, "failed"), "sound": "done"}
    assert read_tree(dst) == {**old, **concurrent_edits, "sound": LARGE_CONTENT + b"!"}
    tampered_patches = load_table(spark, tmp_path / "patches").replace(
        "sound", "../outside"
    )
    save_table(tampered_patches, tmp_path / "forged", notes={"range_bytes": 300_000})
    with pytest.raises(UnsafeChangeError):
        apply_patches(spark, tmp_path / "forged", dst)
