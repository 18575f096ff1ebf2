"""Compact many small objects into ZIP archives to reduce listing and copy overhead."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame

from spark_filesets.functions import keys
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.functions.tasks import map_partitions, read_ahead, spread
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.sources.stores import Root, open_store

_INDEX_SCHEMA = "archive string, slot bigint, key string, prefix string, pack_no bigint, mtime_ms bigint, size bigint"
_INDEX_COLUMNS = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]


def pack(
    manifest: DataFrame,
    root: Root,
    archive_root: Root,
    index_path: Location | None = None,
    *,
    below_bytes: int = 4096,
    pack_objects: int = 1000,
) -> DataFrame:
    """Archive objects smaller than ``below_bytes``, then save and return the key-to-archive index.

    Each top-level prefix is packed separately in key order, with up to ``pack_objects`` objects per archive, to
    preserve key locality. Existing archives with the same name are overwritten. The source root is not modified.
    """
    source, target = open_store_pair(root, archive_root)
    index_path = resolve_job_dir(manifest.sparkSession, index_path, source, target)
    small_objects = manifest.where(f"size < {below_bytes}").select(
        "key", "size", "mtime_ms", keys.top_prefix().alias("prefix")
    )
    assignments = with_row_number(
        small_objects, ["prefix"], ["key"], "number"
    ).selectExpr(
        "*",
        f"(number - 1) DIV {pack_objects} AS pack_no",
        f"(number - 1) % {pack_objects} AS slot",
        "concat(if(prefix = '', 'top/', 'prefixes/'), prefix, format_string('%08d.zip', pack_no)) AS archive",
    )

    def read_object(member: tuple) -> bytes:
        return b"".join(source.read(member[_INDEX_COLUMNS.index("key")]))

    def write_archives(members: Iterator[tuple]) -> Iterator[tuple]:
        prefetched = read_ahead(
            read_object, members, lambda member: below_bytes, source.threads
        )
        for archive_key, group in itertools.groupby(
            prefetched, key=lambda pair: pair[0][0]
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for (_, slot, key, *metadata, _), content in group:
                    archive.writestr(zipfile.ZipInfo(key), content)
                    yield archive_key, slot, key, *metadata, len(content)
            target.write(archive_key, [buffer.getvalue()])

    return save_table(
        map_partitions(
            _partition_by_archive(assignments), write_archives, _INDEX_SCHEMA
        ),
        index_path,
    )


def unpack(index: DataFrame, archive_root: Root) -> DataFrame:
    """Add a ``content`` column to the rows of a pack index, reading each referenced archive once."""
    store = open_store(archive_root)

    def read_archives(members: Iterator[tuple]) -> Iterator[tuple]:
        for archive_key, group in itertools.groupby(
            members, key=lambda member: member[0]
        ):
            with zipfile.ZipFile(
                io.BytesIO(b"".join(store.read(archive_key)))
            ) as archive:
                for _, slot, key, *metadata in group:
                    yield archive_key, slot, key, *metadata, archive.read(key)

    return map_partitions(
        _partition_by_archive(index), read_archives, f"{_INDEX_SCHEMA}, content binary"
    )


def _partition_by_archive(index: DataFrame) -> DataFrame:
    return spread(
        index.select(*_INDEX_COLUMNS), together=["archive"]
    ).sortWithinPartitions("archive", "slot")
