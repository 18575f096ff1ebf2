import errno
import io
import itertools
import os
import sys
from datetime import UTC, datetime
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from spark_filesets import RootError, ls, open_store
from spark_filesets.sources.stores import ArrowStore, BucketStore, MountedStore
from spark_filesets.sources.stores.base import DIRECTORY, OBJECT, Entry
from spark_filesets.sources.stores.bucket import key_between
from tests.support import EDGE_CASE_FILES, as_dict, path_of, read_tree, write_tree

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceError(Exception):
    def __init__(self, code):
        self.response = {"Error": {"Code": code}}


class FakeS3Client:
    """In-memory S3 client that lists three keys per page and throttles every fourth request."""

    def __init__(self):
        self.objects = {}
        self.uploads = {}
        self.n_requests = 0

    def __getattr__(self, operation):
        handler = getattr(type(self), f"_{operation}")

        def request(Bucket, **kwargs):
            self.n_requests += 1
            if self.n_requests % 4 == 0:
                raise ServiceError("SlowDown")
            try:
                return handler(self, **kwargs)
            except KeyError:
                raise ServiceError("404") from None

        return request

    def _head_object(self, Key):
        size = len(self.objects[Key])
        return {
            "Key": Key,
            "Size": size,
            "ContentLength": size,
            "LastModified": datetime.fromtimestamp(1.5, UTC),
        }

    def _list_objects_v2(self, Prefix, StartAfter="", MaxKeys=3):
        keys = sorted(
            key for key in self.objects if key.startswith(Prefix) and key > StartAfter
        )
        return {
            "Contents": [self._head_object(key) for key in keys[:MaxKeys]],
            "IsTruncated": len(keys) > MaxKeys,
        }

    def _get_object(self, Key, Range="bytes=0-"):
        first, last = Range.removeprefix("bytes=").split("-")
        body = self.objects[Key][int(first) : int(last) + 1 if last else None]
        return {"Body": io.BytesIO(body), "ContentLength": len(body)}

    def _put_object(self, Key, Body):
        self.objects[Key] = Body

    def _copy_object(self, Key, CopySource):
        self.objects[Key] = self.objects[CopySource["Key"]]

    def _delete_object(self, Key):
        self.objects.pop(Key, None)

    def _create_multipart_upload(self, Key):
        self.uploads[str(self.n_requests)] = {}
        return {"UploadId": str(self.n_requests)}

    def _upload_part(self, Key, UploadId, PartNumber, Body):
        self.uploads[UploadId][PartNumber] = Body

    def _upload_part_copy(self, Key, UploadId, PartNumber, CopySource, CopySourceRange):
        self.uploads[UploadId][PartNumber] = self._get_object(
            CopySource["Key"], CopySourceRange
        )["Body"].read()

    def _list_parts(self, Key, UploadId, PartNumberMarker=0, MaxParts=1):
        numbers = sorted(
            number for number in self.uploads[UploadId] if number > PartNumberMarker
        )
        parts = [{"PartNumber": number, "ETag": "tag"} for number in numbers[:MaxParts]]
        return {
            "Parts": parts,
            "IsTruncated": len(numbers) > MaxParts,
            "NextPartNumberMarker": max(numbers[:1] or [0]),
        }

    def _complete_multipart_upload(self, Key, UploadId, MultipartUpload):
        bodies = self.uploads.pop(UploadId)
        self.objects[Key] = b"".join(
            bodies[part["PartNumber"]] for part in MultipartUpload["Parts"]
        )

    def _abort_multipart_upload(self, Key, UploadId):
        self.uploads.pop(UploadId)


def make_bucket_store(client, **options):
    return BucketStore("bucket", "root", lambda: client, pause_s=0, **options)


@pytest.fixture(params=["mounted", "arrow", "bucket"])
def store(request, tmp_path):
    stores = {
        "mounted": MountedStore(tmp_path),
        "arrow": ArrowStore(tmp_path.as_uri()),
        "bucket": make_bucket_store(FakeS3Client()),
    }
    return stores[request.param].make_staging_root()


def list_all_objects(store):
    pending, objects = [Entry(DIRECTORY, "")], {}
    while pending:
        for entry in store.scan(pending.pop()):
            if entry.kind == OBJECT:
                assert entry.key not in objects and store.stat(entry.key) == (
                    entry.size,
                    entry.mtime_ms,
                )
                objects[entry.key] = b"".join(store.read(entry.key))
            else:
                pending.append(entry)
    return objects


def test_edge_case_objects_round_trip(store):
    for key, content in EDGE_CASE_FILES.items():
        assert store.write(key, [content[:1], content[1:]]) == len(content)
    assert list_all_objects(store) == EDGE_CASE_FILES
    assert b"".join(store.read("bytes.bin", 250, 3)) == bytes([250, 251, 252])


def test_copy_and_remove(store):
    payload = b"0123456789" * 2_000_000
    store.write(
        "a",
        (
            payload[start : start + 3_000_000]
            for start in range(0, len(payload), 3_000_000)
        ),
    )
    assert store.copy_from(store, "a", "d/b") == len(payload)
    store.remove("a")
    store.remove("a")
    assert list_all_objects(store) == {"d/b": payload}
    assert store.stat("a") is None and store.find("d") is None
    with pytest.raises(FileNotFoundError):
        store.copy_from(store, "a", "c")


@pytest.mark.parametrize("size", [1, 9 << 20])
def test_interrupted_write_preserves_existing_object_and_leaves_no_temp_files(
    store, size
):
    def failing_chunks():
        yield b"x" * size
        raise OSError(errno.EIO, "broken")

    store.write("a", [b"old"])
    with pytest.raises(OSError, match="broken"):
        store.write("a", failing_chunks())
    assert list_all_objects(store) == {"a": b"old"}


@pytest.mark.parametrize("key", [None, "", "/a", "a/", "a//b", "../a", "a/./b", "a\0"])
def test_write_rejects_invalid_keys(store, key):
    with pytest.raises(OSError, match="not a valid key"):
        store.write(key, [b""])


def test_rename_is_supported_only_within_a_filesystem(store):
    store.write("a", [b"1"])
    assert store.renames_to(store) != isinstance(store, BucketStore)
    if store.renames_to(store):
        store.rename("a", store, "d/b")
        assert list_all_objects(store) == {"d/b": b"1"}


def test_mounted_store_supports_keys_longer_than_path_max(tmp_path):
    store = MountedStore(tmp_path)
    key = "/".join(["n" * 250] * 31)
    store.write(key, [b"1"])
    assert list_all_objects(store) == {key: b"1"}


@pytest.mark.skipif(
    not os.path.isdir("/proc/self/fd"),
    reason="needs the real paths of open directories",
)
def test_mounted_store_opens_one_directory_regardless_of_key_depth(tmp_path):
    store = MountedStore(write_tree(tmp_path, {"a/b/c/d/e/f": b"1"}))
    with mock.patch("os.open", wraps=os.open) as mock_open:
        assert store.stat("a/b/c/d/e/f").size == 1
    assert mock_open.call_count == 1


def test_mounted_store_resolves_keys_when_readlink_fails(tmp_path):
    store = MountedStore(write_tree(tmp_path, EDGE_CASE_FILES))
    with mock.patch("os.readlink", side_effect=FileNotFoundError):
        assert list_all_objects(store) == EDGE_CASE_FILES


@pytest.mark.parametrize("target", ["../outside", "inside", "nowhere", "link"])
@pytest.mark.parametrize("key", ["link/a", "link/d/a", "link/d/new/a"])
def test_mounted_store_does_not_traverse_symlinks(tmp_path, target, key):
    store = MountedStore(tmp_path).make_staging_root()
    files = {"a": b"1", "d/a": b"2"}
    trees = [
        write_tree(directory, files)
        for directory in (tmp_path / "outside", path_of(store) / "inside")
    ]
    (path_of(store) / "link").symlink_to(target)
    for operation in (
        store.stat,
        store.read_all,
        store.remove,
        lambda key: store.write(key, [b"new"]),
    ):
        with pytest.raises(NotADirectoryError):
            operation(key)
    assert list(map(read_tree, trees)) == [files, files]


@pytest.mark.parametrize(
    "key",
    [
        None,
        "",
        "/d/a",
        "d//a",
        "d/../d/a",
        "d/a\0",
        "d/a/b",
        "d",
        "d/" + "\u00e9" * 128,
    ],
)
def test_mounted_store_find_returns_none_for_invalid_or_non_object_keys(tmp_path, key):
    assert MountedStore(write_tree(tmp_path, {"d/a": b""})).find(key) is None


def test_unmounted_root_raises_and_is_not_recreated(tmp_path):
    (tmp_path / "mount").mkdir()
    store = MountedStore(tmp_path / "mount/new")
    (tmp_path / "mount").rename(tmp_path / "elsewhere")
    for operation in (
        lambda: list_all_objects(store),
        lambda: store.stat("a"),
        lambda: store.write("a", []),
    ):
        with pytest.raises(RootError):
            operation()
    assert not (tmp_path / "mount").exists()


def test_open_store_dispatches_on_uri_scheme(tmp_path):
    assert open_store(f"file://{tmp_path}/p%20q").uri == f"{tmp_path}/p%20q"
    assert isinstance(open_store("hdfs://namenode.example/data"), ArrowStore)
    assert open_store("s3a://bucket/a/b/").uri == "s3://bucket/a/b"
    assert open_store("s3://bucket/a").holds("s3://bucket/a/b")
    assert not open_store("s3://bucket/a").holds("s3://bucket/ab")


def test_throttling_raises_os_error_when_retries_are_exhausted():
    store = make_bucket_store(FakeS3Client(), attempts=1)
    with pytest.raises(OSError, match="SlowDown"):
        for i in itertools.count():
            store.write(str(i), [])


class LostConnection(Exception):
    """Simulated client network error. Like the real ones, it has no service error code and is not an ``OSError``."""


def test_connection_error_is_retried_then_raised_as_os_error():
    client, calls = FakeS3Client(), []

    def head_object(**request):
        calls.append(request)
        raise LostConnection("no route")

    client.head_object = head_object
    with pytest.raises(OSError, match="LostConnection: no route"):
        make_bucket_store(client, attempts=3).stat("a")
    assert len(calls) == 3


def test_interrupted_download_resumes_from_last_offset():
    class FlakyBody(io.BytesIO):
        def read(self, size):
            if self.tell():
                raise LostConnection("reset")
            return super().read(3)

    def get_object(Bucket, **request):
        response = client._get_object(**request)
        return response | {"Body": FlakyBody(response["Body"].read())}

    client = FakeS3Client()
    client.objects, client.get_object = {"root/a": b"0123456789"}, get_object
    assert b"".join(make_bucket_store(client).read("a")) == b"0123456789"
    assert b"".join(make_bucket_store(client).read("a", 2, 7)) == b"2345678"


def test_copy_range_uses_server_side_copy_within_one_service():
    client = FakeS3Client()
    client.objects, client.get_object = {"root/a": b"0123456789"}, None
    store = make_bucket_store(client)
    upload_id = store.start_upload("b")
    aborted_upload_id = store.start_upload("c")
    assert [
        store.copy_range("b", upload_id, i + 1, store, "a", 5 * i, 5) for i in (1, 0)
    ] == [5, 5]
    store.finish_upload("b", upload_id)
    store.abort_upload("c", aborted_upload_id)
    assert (client.objects["root/b"], client.uploads) == (b"0123456789", {})


def test_non_utf8_filename_is_reported_in_error_message(tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / os.fsdecode(b"bad\xff")).touch()
    with pytest.raises(RootError, match=rf"bad\\xff' in {tmp_path}/d/"):
        list_all_objects(MountedStore(tmp_path))


def test_paginated_bucket_is_listed_in_parallel_key_ranges(spark):
    files = EDGE_CASE_FILES | {f"flat/{i:03}": b"x" for i in range(150)}
    client = FakeS3Client()
    client.objects = {f"root/{key}": content for key, content in files.items()} | {
        "root/marker/": b"",
        "root2/a": b"",
    }
    listing = as_dict(
        ls(spark, make_bucket_store(client), budget=60), "key", "size", "mtime_ms"
    )
    assert listing == {key: (len(content), 1500) for key, content in files.items()}


def test_prefix_is_pushed_down_to_bucket():
    client = FakeS3Client()
    client.objects = {
        f"root/{name}{i}": b"" for name in ("a", "log", "z") for i in range(3)
    }
    store = make_bucket_store(client)
    assert [
        entry.key for start in store.starts("lo") for entry in store.scan(start)
    ] == ["log0", "log1", "log2"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(), min_size=2, max_size=2, unique=True).map(sorted), st.booleans()
)
def test_key_between_is_strictly_within_bounds_and_utf8_encodable(bounds, is_unbounded):
    low = bounds[0]
    high = None if is_unbounded else bounds[1]
    split_key = key_between(low, high)
    assert split_key is None or (
        low.encode() < split_key.encode() and (is_unbounded or split_key < high)
    )


def test_mounted_store_handles_short_reads_and_writes(tmp_path, monkeypatch):
    real_write = os.write
    real_pread = os.pread
    store = MountedStore(tmp_path)
    monkeypatch.setattr(os, "write", lambda fd, data: real_write(fd, data[:3]))
    monkeypatch.setattr(
        os, "pread", lambda fd, length, offset: real_pread(fd, min(length, 3), offset)
    )
    assert store.write("d/file", [b"0123456", b"", bytearray(b"789")]) == 10
    assert (
        (tmp_path / "d/file").read_bytes() == store.read_all("d/file") == b"0123456789"
    )
    assert [b"".join(store.read("d/file", 2, length)) for length in (5, 99)] == [
        b"23456",
        b"23456789",
    ]


def test_draft_write_fails_on_existing_file_but_regular_write_overwrites(tmp_path):
    root = MountedStore(tmp_path)
    assert root.for_drafts().write("d/a", [b"first"], 7000) == 5
    with pytest.raises(FileExistsError):
        root.for_drafts().write("d/a", [b"second"])
    assert (list_all_objects(root), root.stat("d/a")) == ({"d/a": b"first"}, (5, 7000))
    root.write("d/a", [b"third"])
    assert list_all_objects(root) == {"d/a": b"third"}
