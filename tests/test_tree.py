import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spark_filesets import RootError, open_store, open_tree
from spark_filesets.functions.key_ranges import KeyRanges
from spark_filesets.sources import tree as tree_source
from spark_filesets.sources.stores import BucketStore
from tests.faulty_stores import inject_failure, read_recorded_calls, record_calls
from tests.support import EDGE_CASE_FILES, as_dict, write_tree
from tests.test_stores import FakeS3Client

FILES = {
    "home/a/x": b"1",
    "home/b/y": b"22",
    "home/b/z": b"ERROR",
    "homer/w": b"",
    "logs/v": b"333",
    "top": b"",
}

texts = st.text("a/\0é😀", max_size=3)


def collect_keys(df):
    return sorted(key for (key,) in df.select("key").collect())


@given(texts, texts, st.lists(texts), texts)
def test_key_range_membership_matches_equivalent_predicate(
    prefix, bound, exact_keys, key
):
    ranges = KeyRanges.starting_with(prefix) & ~KeyRanges.above(
        bound
    ) | KeyRanges.among(exact_keys)
    is_member = (key.startswith(prefix) and key <= bound) or key in exact_keys
    assert ranges.meets(KeyRanges.among([key])) == is_member
    assert not is_member or key.startswith(ranges.common_prefix())


def test_open_tree_reflects_current_files_and_excludes_symlinks(spark, tmp_path):
    root = write_tree(tmp_path / "root", {})
    tree = open_tree(spark, root)
    assert tree.select("*").collect() == []
    write_tree(root, EDGE_CASE_FILES, mtime_ms=1234)
    (root / "link").symlink_to(root / "d")
    (root / "alias").symlink_to(root / "a.txt")
    assert as_dict(tree, *tree.columns) == {
        key: (len(data), 1234, data) for key, data in EDGE_CASE_FILES.items()
    }
    with pytest.raises(RootError):
        open_tree(spark, tmp_path / "missing")


@pytest.mark.parametrize(
    "condition, keys, opened",
    [
        ("key LIKE 'home/b%' AND size > 2", ["home/b/z"], ["home/", "home/b/"]),
        (
            "key IN ('home/a/x', 'top', 'none')",
            ["home/a/x", "top"],
            ["", "home/", "home/a/"],
        ),
        ("NOT startswith(key, 'home/') AND key < 'logs'", ["homer/w"], ["", "homer/"]),
    ],
)
def test_predicate_pushdown_prunes_directories(
    spark, tmp_path, condition, keys, opened
):
    root = open_store(write_tree(tmp_path / "root", FILES))
    spy_store = record_calls(root, "scan", lambda entry: entry.key, tmp_path / "scans")
    assert collect_keys(open_tree(spark, spy_store).where(condition)) == keys
    assert sorted(set(read_recorded_calls(tmp_path / "scans")) - set(FILES)) == opened


def test_content_is_read_only_for_files_matching_metadata_filters(spark, tmp_path):
    root = open_store(write_tree(tmp_path / "root", FILES))
    tree = open_tree(
        spark, record_calls(root, "read_all", lambda key, _: key, tmp_path / "reads")
    )
    assert (collect_keys(tree), read_recorded_calls(tmp_path / "reads")) == (
        sorted(FILES),
        [],
    )
    assert collect_keys(
        tree.where("contains(content, binary('RR')) AND size >= 2").where("key < 'l'")
    ) == ["home/b/z"]
    assert set(read_recorded_calls(tmp_path / "reads")) == {"home/b/y", "home/b/z"}


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    base_df = open_tree(spark, write_tree(tmp_path, FILES)).drop("content")
    logs_df = base_df.where("key LIKE 'logs/%'")
    homer_df = base_df.where("key LIKE 'homer/%'")
    assert collect_keys(logs_df.union(homer_df)) == ["homer/w", "logs/v"]
    assert collect_keys(base_df) == sorted(FILES)


def test_unreadable_directory_fails_only_queries_that_scan_it(spark, tmp_path):
    failing_store = inject_failure(
        open_store(write_tree(tmp_path, FILES)),
        "scan",
        lambda entry: entry.key == "logs/",
    )
    tree = open_tree(spark, failing_store)
    assert collect_keys(tree.where("key LIKE 'homer%'")) == ["homer/w"]
    with pytest.raises(PySparkException, match="Permission denied"):
        tree.count()


@pytest.mark.parametrize("in_a_bucket", [False, True])
def test_large_directories_and_deep_subtrees_are_split_across_partitions(
    tmp_path, monkeypatch, in_a_bucket
):
    monkeypatch.setattr(tree_source, "_CROWD", 10)
    monkeypatch.setattr(tree_source, "_PLANNING_BUDGET", 200)
    keys = sorted(
        [
            *(f"flat/{n}" for n in range(100)),
            *(f"deep/{n % 8}/{n % 3}/{n}" for n in range(100)),
        ]
    )
    store = (
        BucketStore("bucket", connect=FakeS3Client, pause_s=0)
        if in_a_bucket
        else open_store(tmp_path)
    )
    for key in keys:
        store.write(key, [])
    reader = tree_source._ListingReader(
        store, 4, store, ~KeyRanges.starting_with("deep/3")
    )
    keys_per_partition = [
        [key for key, *_ in reader.read(partition)] for partition in reader.partitions()
    ]
    assert sorted(sum(keys_per_partition, [])) == [
        key for key in keys if not key.startswith("deep/3")
    ]
    assert in_a_bucket or max(map(len, keys_per_partition)) < 40
