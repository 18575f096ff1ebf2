import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_filesets import UnsafeChangeError, ls, match, open_store, open_tree, sync
from spark_filesets.functions.globs import key_pattern
from spark_filesets.sources.scope import Scope
from spark_filesets.sources.stores import BucketStore
from spark_filesets.sources.stores.base import DIRECTORY, OBJECT, RANGE, Entry
from tests.faulty_stores import inject_failure, read_recorded_calls, record_calls
from tests.support import (
    EDGE_CASE_FILES,
    as_dict,
    make_df,
    read_tree,
    status_by_key,
    write_tree,
)

KEYS = [
    "home/a/x.csv",
    "home/a/old/y.csv",
    "home/b/z.txt",
    "logs/1.log",
    "logs/tmp/2.log",
    "other/3.log",
    "top",
]
GLOBS = {"include": ["home/*/*.csv", "logs/**"], "exclude": ["**/tmp/**"]}
GLOB_FRAGMENTS = ["a", "b", "/", "\n", "😀", ".", "*", "?", "**", "**/"]

keys = st.lists(st.text("ab\n", min_size=1, max_size=2), min_size=1, max_size=4).map(
    "/".join
)
glob_lists = st.lists(
    st.lists(st.sampled_from(GLOB_FRAGMENTS), max_size=5).map("".join), max_size=2
)


@settings(max_examples=1000)
@given(glob_lists, glob_lists, st.lists(keys, min_size=5))
def test_ancestors_of_matching_keys_are_never_pruned(include, exclude, sample_keys):
    def matches(globs, key):
        return any(re.fullmatch(key_pattern(glob), key, re.DOTALL) for glob in globs)

    scope = Scope(include, exclude)
    for key in sample_keys:
        if matches(include or ["**"], key) and not matches(exclude, key):
            parents = ["", *(key[: slash.end()] for slash in re.finditer("/", key))]
            assert all(scope.admits(Entry(DIRECTORY, parent)) for parent in parents)
            for store in (open_store("/"), BucketStore("bucket")):
                assert (
                    sum(
                        key.startswith(start.key)
                        for start in scope.starts(store, key[:1])
                    )
                    == 1
                )


def test_scope_and_match_select_the_same_keys(spark):
    rng = random.Random(0)
    sample_keys = {
        "".join(rng.choices(GLOB_FRAGMENTS[:6], k=rng.randrange(1, 6)))
        for _ in range(600)
    }
    manifest = make_df(spark, zip(sample_keys), "key string")
    for glob in ("".join(rng.choices(GLOB_FRAGMENTS, k=3)) for _ in range(40)):
        scope = Scope([glob])
        in_scope_keys = {key for key in sample_keys if scope.admits(Entry(OBJECT, key))}
        assert in_scope_keys == set(
            as_dict(match(manifest, include=[glob]), "key")
        ), glob


@pytest.mark.parametrize("listing", [ls, open_tree])
def test_listing_does_not_scan_out_of_scope_directories_or_files(
    spark, tmp_path, listing
):
    root = open_store(write_tree(tmp_path / "root", dict.fromkeys(KEYS, b"")))
    spy_store = record_calls(root, "scan", lambda entry: entry.key, tmp_path / "scans")
    expected_keys = {"home/a/x.csv", "logs/1.log"}
    assert set(as_dict(listing(spark, spy_store, **GLOBS), "key")) == expected_keys
    assert set(read_recorded_calls(tmp_path / "scans")) == {
        "home/",
        "home/a/",
        "home/b/",
        "logs/",
        *expected_keys,
    }


@pytest.mark.parametrize("prefix", ["", "d/e", "zz"])
def test_overlapping_globs_list_each_object_once_across_passes(spark, tmp_path, prefix):
    globs = {
        "include": ["d/**", "d/e/*", "*.txt", "g[1].txt", "line\n*/**", "../*"],
        "exclude": ["?.txt"],
    }
    expected = match(
        ls(spark, write_tree(tmp_path, EDGE_CASE_FILES)), prefix=prefix, **globs
    )
    assert as_dict(
        ls(spark, tmp_path, prefix, budget=2, **globs), "key", "size"
    ) == as_dict(expected, "key", "size")


def test_bucket_listing_starts_at_literal_prefixes_and_prunes_excluded_ranges():
    scope = Scope(["logs/2024*", "logs/2024-05/**", "home/**"], ["**/tmp/**"])
    assert scope.starts(BucketStore("bucket")) == [
        Entry(RANGE, "home/"),
        Entry(RANGE, "logs/2024"),
    ]
    assert not scope.admits(
        Entry(RANGE, "home/", after="home/tmp/a", until="home/tmp/m")
    )
    assert scope.admits(Entry(RANGE, "home/", after="home/tmp/a", until="home/u"))
    assert scope.admits(Entry(RANGE, "home/", after="home/tmp/a"))


def test_sync_does_not_require_access_to_out_of_scope_directories(
    spark, tmp_path, staging
):
    src = open_store(write_tree(tmp_path / "src", dict.fromkeys(KEYS, b"new")))
    write_tree(
        staging,
        {
            "logs/gone": b"",
            "logs/tmp/mine": b"",
            f"home/b/{staging._temporary_name()}": b"",
        },
    )
    restricted_src = inject_failure(
        src, "scan", lambda entry: entry.key in ("other/", "logs/tmp/", "home/a/old/")
    )
    dst = inject_failure(staging, "scan", lambda entry: entry.key == "logs/tmp/")
    sync(spark, restricted_src, dst, delete=True, sweep_all=False, **GLOBS)
    assert read_tree(staging) == {
        "home/a/x.csv": b"new",
        "logs/1.log": b"new",
        "logs/tmp/mine": b"",
    }


def test_empty_source_check_counts_out_of_scope_objects(spark, tmp_path, staging):
    src = write_tree(tmp_path / "src", {})
    dst = write_tree(staging, {"logs/gone": b""})
    with pytest.raises(UnsafeChangeError):
        sync(spark, src, dst, delete=True, **GLOBS)
    assert status_by_key(
        sync(spark, write_tree(src, {"top": b""}), dst, delete=True, **GLOBS)
    ) == {"logs/gone": "done"}


def test_scope_rejects_bare_string_glob():
    with pytest.raises(TypeError):
        Scope("*.log")
