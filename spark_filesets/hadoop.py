"""Small-file I/O through the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with the scheme and authority of the file system Spark would use for it."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if ``path`` already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def literal(path: object) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match ``pattern`` in descending order."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path) or []
    for index in reversed(range(len(matches))):
        yield matches[index].getPath().toString()
