import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_filesets import cp, ls, mv, open_store, resume_mv, sync
from spark_filesets.operators.grep import grep, scan_range
from spark_filesets.operators.ranges import explode_byte_ranges, concat_parts
from spark_filesets.sources.stores import ArrowStore, MountedStore
from tests.faulty_stores import (
    inject_failure,
    read_recorded_calls,
    record_calls,
    inject_concurrent_write,
)
from tests.support import as_dict, make_df, read_tree, status_by_key, write_tree


def matching_lines(content, text):
    offset = 0
    for line_no, line in enumerate(content.split(b"\n"), 1):
        if text in line:
            yield line_no, offset, line
        offset += len(line) + 1


def test_ranges_cover_objects_of_any_size_without_gap_or_overlap(spark):
    sizes = [0, 1, 10, 11, 81_925]
    ranges = explode_byte_ranges(
        make_df(spark, [(size,) for size in sizes], "size bigint"), 10
    )
    starts = [(size, start) for size in sizes for start in range(0, size or 1, 10)]
    expected = [
        (size, start // 10 + 1, start, min(10, size - start)) for size, start in starts
    ]
    assert sorted(map(tuple, ranges.collect())) == expected


def test_partial_upload_is_not_visible_and_restart_copies_only_missing_ranges(
    spark, tmp_path
):
    files = {
        "big": random.Random(1).randbytes(95),
        "d/also": b"x" * 20,
        "small": b"1",
        "empty": b"",
    }
    src = write_tree(tmp_path / "src", files)
    dst = open_store(tmp_path / "dst")
    listing = ls(spark, src)
    options = {"range_bytes": 10, "report_dir": tmp_path / "job"}

    flaky_store = inject_failure(
        dst,
        "write_range",
        lambda key, upload, part_no, *rest: key == "big" and part_no in (3, 10),
    )
    assert status_by_key(cp(listing, src, flaky_store, **options)) == dict.fromkeys(
        files, "done"
    ) | {"big": "failed"}
    assert "big" not in read_tree(dst)

    spy_store = record_calls(
        dst,
        "write_range",
        lambda key, upload, part_no, *rest: (key, part_no),
        tmp_path / "writes",
    )
    assert status_by_key(cp(listing, src, spy_store, **options)) == dict.fromkeys(
        files, "skipped"
    ) | {"big": "done"}
    assert read_recorded_calls(tmp_path / "writes") == ["('big', 10)", "('big', 3)"]
    assert read_tree(dst) == files


def inject_third_range_failure(store):
    return inject_failure(
        store, "write_range", lambda key, upload, part_no, *rest: part_no == 3
    )


@pytest.mark.parametrize("keeps_progress", [True, False])
@pytest.mark.parametrize("content", [b"b" * 30, b"short"])
def test_restart_recopies_modified_source_and_leaves_no_temp_files(
    spark, tmp_path, keeps_progress, content
):
    src = write_tree(tmp_path / "src", {"big": b"a" * 30})
    dst = open_store(tmp_path / "dst")
    options = {
        "range_bytes": 10,
        "report_dir": tmp_path / "job" if keeps_progress else None,
    }
    cp(ls(spark, src), src, inject_third_range_failure(dst), **options)
    assert (ls(spark, dst).count(), ls(spark, dst, temporaries=True).count()) == (
        0,
        keeps_progress,
    )
    write_tree(src, {"big": content}, mtime_ms=2_000_000)
    cp(ls(spark, src), src, dst, **options)
    assert read_tree(dst) == {"big": content}


def test_whole_and_ranged_copies_both_succeed_with_stale_listed_size(spark, tmp_path):
    src = write_tree(
        tmp_path / "src",
        {"grows": b"a" * 5, "big grows": b"a" * 25, "big shrinks": b"a" * 25},
    )
    listing = ls(spark, src)
    files = {"grows": b"b" * 8, "big grows": b"b" * 41, "big shrinks": b""}
    report = cp(listing, write_tree(src, files), tmp_path / "dst", range_bytes=10)
    assert as_dict(report, "key", "status", "bytes") == {
        key: ("done", len(files[key])) for key in files
    }
    assert read_tree(tmp_path / "dst") == files


@pytest.mark.parametrize("range_bytes", [10, 100])
def test_copy_is_not_committed_if_source_is_concurrently_modified(
    spark, tmp_path, range_bytes
):
    src = write_tree(tmp_path / "src", {"big": b"a" * 30})
    changing_src = inject_concurrent_write(
        open_store(src), "read", src / "big", b"b" * 30
    )
    report = cp(
        ls(spark, src),
        changing_src,
        tmp_path / "dst",
        range_bytes=range_bytes,
        report_dir=tmp_path / "job",
    )
    assert as_dict(report, "status", "error") == {
        "failed": "OSError: the source changed during the copy"
    }
    assert read_tree(tmp_path / "dst") == {}


def test_move_by_copy_uses_ranges_and_resumes_only_missing_range(
    spark, staging, tmp_path
):
    files = {"big": random.Random(2).randbytes(45), "fits": b"x" * 20, "small": b"1"}
    dst = open_store(tmp_path / "dst")
    job_dir = tmp_path / "job"
    listing = ls(spark, write_tree(staging, files))
    mv(
        listing,
        staging,
        inject_third_range_failure(dst),
        by_copy=True,
        range_bytes=10,
        report_dir=job_dir,
    )
    assert set(read_tree(staging)) == {"big"}
    spy_store = record_calls(
        dst,
        "write_range",
        lambda key, upload, part_no, *rest: part_no,
        tmp_path / "writes",
    )
    assert status_by_key(
        resume_mv(spark, staging, spy_store, job_dir)
    ) == dict.fromkeys(files, "done")
    assert (
        read_recorded_calls(tmp_path / "writes"),
        read_tree(staging),
        read_tree(dst),
    ) == (["3"], {}, files)


def test_sync_copies_large_objects_in_ranges_and_preserves_mtime(spark, tmp_path):
    src = write_tree(
        tmp_path / "src", {"big": b"0123456789" * 2 + b"!", "small": b"1"}, mtime_ms=77
    )
    dst = open_store(write_tree(tmp_path / "dst", {"big": b"old"}))
    spy_store = record_calls(
        dst,
        "write_range",
        lambda key, upload, part_no, *rest: part_no,
        tmp_path / "writes",
    )
    assert status_by_key(sync(spark, src, spy_store, range_bytes=10)) == {
        "big": "done",
        "small": "done",
    }
    assert read_recorded_calls(tmp_path / "writes") == ["1", "2", "3"]
    assert read_tree(dst) == read_tree(src)
    assert dst.stat("big").mtime_ms == 77


@pytest.mark.usefixtures("as_on_a_cluster")
def test_concat_requires_success_marker_and_orders_parts_by_key(spark, tmp_path):
    files = {f"crowded/part-{number}": b"%d," % number for number in range(40)}
    files |= {
        "crowded/_SUCCESS": b"",
        "crowded/sub/part-0": b"no",
        "crowded/other": b"no",
        "open/part-0": b"no",
    }
    files |= {"_SUCCESS": b"", "part-a": b"", "marker only/_SUCCESS": b""}
    src = write_tree(tmp_path / "src", files)
    report = concat_parts(ls(spark, src), src, tmp_path / "dst")
    assert as_dict(report, "dst_key", "status", "n_parts") == {
        "crowded/merged": ("done", 40),
        "merged": ("done", 1),
    }
    concatenated = b"".join(b"%d," % number for number in sorted(range(40), key=str))
    assert read_tree(tmp_path / "dst") == {
        "crowded/merged": concatenated,
        "merged": b"",
    }


@pytest.mark.parametrize("has_ranges", [True, False])
def test_concat_packs_small_parts_into_ranges_or_falls_back_to_sequential_write(
    spark, tmp_path, has_ranges
):
    rng = random.Random(3)
    parts = {
        f"out/part-{number}": rng.randbytes(size)
        for number, size in enumerate([0, 3, 7, 0, 1, 26, 2, 5, 0])
    }
    src = write_tree(tmp_path / "src", parts | {"out/_SUCCESS": b""})
    spy_store = record_calls(
        open_store(tmp_path / "dst"),
        "write_range",
        lambda *args: args[2:4],
        tmp_path / "writes",
    )
    dst = spy_store if has_ranges else ArrowStore((tmp_path / "dst").as_uri())
    assert status_by_key(concat_parts(ls(spark, src), src, dst, range_bytes=10)) == {
        "out/": "done"
    }
    assert read_tree(tmp_path / "dst") == {"out/merged": b"".join(parts.values())}
    assert read_recorded_calls(tmp_path / "writes") == [
        str((number + 1, 10 * number)) for number in range(5 * has_ranges)
    ]


def test_failed_concat_leaves_no_partial_output(spark, tmp_path):
    src = write_tree(tmp_path / "src", {"part-0": b"x" * 40, "_SUCCESS": b""})
    report = concat_parts(
        ls(spark, src),
        src,
        inject_third_range_failure(open_store(tmp_path / "dst")),
        range_bytes=10,
    )
    assert (status_by_key(report), read_tree(tmp_path / "dst")) == ({"": "failed"}, {})


@pytest.mark.parametrize("threads", [1, 4])
def test_grep_numbers_lines_across_ranges(spark, tmp_path, threads):
    files = {
        "log": b"ok\nERROR one\r\n\n\xffERRORERROR\n"
        + b"long " * 20
        + b"ERROR\nerror\nERROR",
        "empty": b"",
        "twice": b"ERROR\nERROR\n",
    }
    matches = grep(
        ls(spark, write_tree(tmp_path, files)),
        MountedStore(tmp_path, threads),
        b"ERROR",
        range_bytes=7,
    )
    assert sorted(map(tuple, matches.collect())) == sorted(
        (key, line_no, offset, line.count(b"ERROR"), line)
        for key, content in files.items()
        for line_no, offset, line in matching_lines(content, b"ERROR")
    )


class SingleObjectStore:
    def __init__(self, content, chunk_bytes):
        self.content = content
        self.chunk_bytes = chunk_bytes

    def read(self, key, start=0, length=None):
        stream = io.BytesIO(self.content[start:][:length])
        return iter(lambda: stream.read(self.chunk_bytes), b"")


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"aba", b"\n"])).map(b"".join),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_scan_results_are_independent_of_range_and_chunk_boundaries(
    content, range_bytes, chunk_bytes
):
    store, matches, n_prior_lines = SingleObjectStore(content, chunk_bytes), [], 0
    for start in range(0, len(content) or 1, range_bytes):
        *lines, (n_lines, _, _) = scan_range(
            store, "key", start, min(start + range_bytes, len(content)), b"aba"
        )
        matches += [
            (n_prior_lines + line_no, offset, line) for line_no, offset, line in lines
        ]
        n_prior_lines += n_lines
    assert matches == list(matching_lines(content, b"aba"))
