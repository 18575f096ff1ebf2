"""Storage backend for an S3-compatible prefix, with paginated listings, retries on throttling and no rename."""

from __future__ import annotations

import errno
import itertools
import os
import random
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, suppress
from datetime import UTC, datetime, timedelta
from typing import Any

from spark_filesets.sources.stores.base import (
    OBJECT,
    RANGE,
    Entry,
    RangedStore,
    Stat,
    Store,
    read_chunks,
    split_key,
)

# S3 error codes for retryable failures and for missing resources.
_RETRY_CODES = {
    "SlowDown",
    "Throttling",
    "RequestTimeout",
    "InternalError",
    "ServiceUnavailable",
    "500",
    "503",
}
_NOT_FOUND_CODES = {"NoSuchKey", "NoSuchUpload", "NotFound", "404"}
# Client exceptions without an error code are treated as connection failures, except for these.
_PROGRAMMING_ERRORS = (
    AssertionError,
    AttributeError,
    LookupError,
    NameError,
    TypeError,
    ValueError,
)

_PART_BYTES = 8 << 20
_PARTS_PER_DOUBLING = 1000
_MAX_SERVER_COPY_BYTES = 5 << 30
_MAX_BACKOFF_S = 20
_EPOCH = datetime.fromtimestamp(0, UTC)
_CLIENT_LOCK = threading.Lock()


def _default_client() -> Any:
    try:
        import boto3
    except ImportError as error:
        raise ImportError(
            "s3:// roots need boto3, or a BucketStore with its own connect function"
        ) from error
    return boto3.client("s3")


class BucketStore(RangedStore):
    """An S3-compatible store. ``connect`` is called once per task and returns a boto3-compatible S3 client.

    Requests are tried up to ``attempts`` times on throttling or connection failures. Retries use exponential
    backoff from ``pause_s`` with full jitter, so that thousands of tasks do not retry at the same time.
    """

    reads_one_version = True

    def __init__(
        self,
        bucket: str,
        prefix: str = "",
        connect: Callable[[], Any] = _default_client,
        *,
        threads: int = 16,
        attempts: int = 10,
        pause_s: float = 0.1,
    ) -> None:
        super().__init__(f"s3://{bucket}/{prefix}".rstrip("/"), threads)
        self.bucket = bucket
        self._connect = connect
        self._attempts = attempts
        self._pause_s = pause_s
        self._client = None

    def __getstate__(self) -> dict[str, Any]:
        return {**self.__dict__, "_client": None}

    @property
    def _prefix(self) -> str:
        return f"{self.uri}/".removeprefix(f"s3://{self.bucket}/")

    def exists(self) -> bool:
        """Return whether the prefix contains an object. Staging roots and bucket roots exist even when empty."""
        page = self._call("list_objects_v2", Prefix=self._prefix, MaxKeys=1)
        return self._made_by_this_run or not self._prefix or bool(page.get("Contents"))

    def starts(self, prefix: str) -> list[Entry]:
        return [Entry(RANGE, prefix)]

    def scan(self, entry: Entry) -> Iterator[Entry]:
        """List one page, then split the remaining keys into up to two ranges that tasks can list in parallel."""
        prefix = self._prefix
        after = entry.after or ""
        until = entry.until
        request = {"Prefix": prefix + entry.key, "StartAfter": prefix + after}
        page = self._call("list_objects_v2", **request)
        while page["IsTruncated"] and not page.get("Contents"):
            page = self._call(
                "list_objects_v2",
                ContinuationToken=page["NextContinuationToken"],
                **request,
            )
        for item in page.get("Contents", ()):
            after = item["Key"].removeprefix(prefix)
            if until is not None and after > until:
                return
            is_directory_marker = item["Key"].endswith("/")
            if not is_directory_marker:
                yield Entry(
                    OBJECT, after, item["Size"], _epoch_ms(item["LastModified"])
                )
        if page["IsTruncated"] and after != until:
            midpoint = key_between(after, until)
            for low, high in itertools.pairwise(
                [after, midpoint, until] if midpoint else [after, until]
            ):
                yield Entry(RANGE, entry.key, after=low, until=high)

    def stat(self, key: str) -> Stat | None:
        try:
            head = self._call("head_object", Key=self._name(key))
        except FileNotFoundError:
            return None
        return Stat(head["ContentLength"], _epoch_ms(head["LastModified"]))

    def read(
        self, key: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        """Stream an object, resuming interrupted downloads from the last offset of the same object version."""
        stop = None if length is None else start + length
        precondition = {}
        failures = 0
        while start != stop:
            byte_range = (
                {"Range": f"bytes={start}-{'' if stop is None else stop - 1}"}
                if start or stop
                else {}
            )
            response = self._call(
                "get_object", Key=self._name(key), **byte_range, **precondition
            )
            stop = start + response["ContentLength"]
            precondition = {"IfMatch": response["ETag"]} if "ETag" in response else {}
            try:
                with closing(response["Body"]) as body:
                    for chunk in read_chunks(body, stop - start):
                        start, failures = start + len(chunk), 0
                        yield chunk
                if start != stop:
                    raise ConnectionResetError("the response ended early")
            except Exception as error:
                failures += 1
                self._pause_or_raise(error, failures, key)

    def write(
        self, key: str, chunks: Iterable[bytes], mtime_ms: int | None = None
    ) -> int:
        """Write directly to the final key, since an object only becomes visible once it is complete."""
        parts = _iter_upload_parts(chunks)
        first_part = next(parts, b"")
        if len(first_part) < _PART_BYTES:
            self._call("put_object", Key=self._name(key), Body=first_part)
            return len(first_part)
        upload_id, size = self.start_upload(key), 0
        try:
            for part_no, part in enumerate(itertools.chain([first_part], parts), 1):
                size += self.write_range(key, upload_id, part_no, size, [part])
            self.finish_upload(key, upload_id)
        except BaseException:
            with suppress(OSError):
                self.abort_upload(key, upload_id)
            raise
        return size

    def copy_from(
        self, source: Store, key: str, dst_key: str, keep_time: bool = False
    ) -> int:
        """Prefer a server-side copy within the same service, to avoid streaming the data through the task."""
        if self._shares_service_with(source):
            src_stat = source.stat(key)
            if src_stat and src_stat.size <= _MAX_SERVER_COPY_BYTES:
                copy_source = {"Bucket": source.bucket, "Key": source._name(key)}
                self._call(
                    "copy_object", Key=self._name(dst_key), CopySource=copy_source
                )
                return src_stat.size
        return super().copy_from(source, key, dst_key)

    def start_upload(self, key: str) -> str:
        return self._call("create_multipart_upload", Key=self._name(key))["UploadId"]

    def has_upload(self, key: str, upload_id: str) -> bool:
        try:
            self._call(
                "list_parts", Key=self._name(key), UploadId=upload_id, MaxParts=1
            )
        except FileNotFoundError:
            return False
        return True

    def write_range(
        self,
        key: str,
        upload_id: str,
        part_no: int,
        start: int,
        chunks: Iterable[bytes],
    ) -> int:
        body = b"".join(chunks)
        self._call(
            "upload_part",
            Key=self._name(key),
            UploadId=upload_id,
            PartNumber=part_no,
            Body=body,
        )
        return len(body)

    def copy_range(
        self,
        key: str,
        upload_id: str,
        part_no: int,
        source: Store,
        src_key: str,
        start: int,
        length: int,
    ) -> int:
        if not (
            self._shares_service_with(source) and 0 < length <= _MAX_SERVER_COPY_BYTES
        ):
            return super().copy_range(
                key, upload_id, part_no, source, src_key, start, length
            )
        self._call(
            "upload_part_copy",
            Key=self._name(key),
            UploadId=upload_id,
            PartNumber=part_no,
            CopySource={"Bucket": source.bucket, "Key": source._name(src_key)},
            CopySourceRange=f"bytes={start}-{start + length - 1}",
        )
        return length

    def finish_upload(
        self, key: str, upload_id: str, mtime_ms: int | None = None
    ) -> None:
        request = {"Key": self._name(key), "UploadId": upload_id}
        parts, page = [], {"IsTruncated": True, "NextPartNumberMarker": 0}
        while page["IsTruncated"]:
            page = self._call(
                "list_parts", PartNumberMarker=page["NextPartNumberMarker"], **request
            )
            parts += [
                {"PartNumber": part["PartNumber"], "ETag": part["ETag"]}
                for part in page.get("Parts", ())
            ]
        self._call(
            "complete_multipart_upload", MultipartUpload={"Parts": parts}, **request
        )

    def abort_upload(self, key: str, upload_id: str) -> None:
        with suppress(FileNotFoundError):
            self._call(
                "abort_multipart_upload", Key=self._name(key), UploadId=upload_id
            )

    def _shares_service_with(self, other: Store) -> bool:
        return isinstance(other, BucketStore) and other._connect == self._connect

    def _create(self) -> None:
        """Do nothing, since S3 prefixes are implicit."""

    def _unlink(self, key: str) -> None:
        self._call("delete_object", Key=self._name(key))

    def _name(self, key: str) -> str:
        return self._prefix + "/".join(split_key(key))

    def _call(self, operation: str, **request: Any) -> dict[str, Any]:
        with _CLIENT_LOCK:
            self._client = self._client or self._connect()
        for attempt in itertools.count(1):
            try:
                return getattr(self._client, operation)(Bucket=self.bucket, **request)
            except Exception as error:
                self._pause_or_raise(error, attempt, request.get("Key"))

    def _pause_or_raise(self, error: Exception, attempt: int, key: str | None) -> None:
        if isinstance(error, _PROGRAMMING_ERRORS):
            raise error
        code = (getattr(error, "response", None) or {}).get("Error", {}).get("Code")
        if code not in (None, *_RETRY_CODES) or attempt >= self._attempts:
            os_errno = errno.ENOENT if code in _NOT_FOUND_CODES else errno.EIO
            raise OSError(
                os_errno, code or f"{type(error).__name__}: {error}", key
            ) from error
        time.sleep(
            random.uniform(0, min(self._pause_s * 2 ** (attempt - 1), _MAX_BACKOFF_S))
        )


def key_between(low: str, high: str | None) -> str | None:
    """Return an approximate lexicographic midpoint of two keys, if one is found. ``high=None`` means unbounded."""
    prefix_len = len(os.path.commonprefix([low, high])) if high else 0
    for index in range(prefix_len, len(low)):
        low_codepoint = ord(low[index])
        # Stay within ASCII where the key does, and always below the Unicode surrogate range.
        high_codepoint = 0x7F if low_codepoint < 0x7F else 0xD7FF
        if high and index == prefix_len:
            high_codepoint = min(high_codepoint, ord(high[index]))
        if high_codepoint - low_codepoint > 1:
            return low[:index] + chr((low_codepoint + high_codepoint) // 2)
    return None


def _iter_upload_parts(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Buffer chunks into upload parts of increasing size, so multi-terabyte objects fit the 10,000-part limit."""
    buffer, n_parts = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _PART_BYTES << (n_parts // _PARTS_PER_DOUBLING):
            yield bytes(buffer)
            buffer, n_parts = bytearray(), n_parts + 1
    if buffer:
        yield bytes(buffer)


def _epoch_ms(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)
