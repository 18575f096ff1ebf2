"""Incrementally load a directory tree of JSON Lines files into a table, reading each file version once.

Each load saves the lines it read as a separate table, then replaces the ``files`` table, which maps every file to the
load that holds its rows. That replacement commits the load atomically: readers see either a file's old rows or its new
ones, and a load interrupted before the commit has no effect.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from spark_filesets import hadoop
from spark_filesets.errors import FilesetError
from spark_filesets.functions import strict_json
from spark_filesets.functions.tasks import map_partitions, spread
from spark_filesets.operators.ranges import RANGE_BYTES, explode_byte_ranges
from spark_filesets.operators.selection import match
from spark_filesets.sources.listing import ls
from spark_filesets.sources.roots import resolve_job_dir, open_existing_store
from spark_filesets.sources.snapshots import (
    Location,
    latest_snapshot,
    save_table,
    iter_snapshots,
)
from spark_filesets.sources.stores import Root, Store
from spark_filesets.sources.stores.base import MAX_OBJECT_BYTES, Stat
from spark_filesets.workspace import (
    checkpoint,
    checkpoint_measuring,
    lookup_table,
    scratch_table,
)

LOADED, BAD = "loaded", "bad"

# Each range ends with a trailer row that has one of these statuses and the range's line count in ``line_no``.
_READ, _OVERTAKEN = "read", "overtaken"
_LINE_SCHEMA = "key string, part_no long, line_no long, status string, start_byte long, line binary"
_MAX_COUNT_DIGITS = 19


def _parse_count(value: object) -> int | None:
    digits = strict_json.get_digits(value)
    return (
        int(digits)
        if digits and len(digits) <= _MAX_COUNT_DIGITS and int(digits) < 2**63
        else None
    )


_FIELD_PARSERS = {
    StringType(): strict_json.text,
    LongType(): _parse_count,
    BooleanType(): lambda value: value if isinstance(value, bool) else None,
}


def load_records(
    spark: SparkSession,
    root: Root,
    table_dir: Location,
    fields: str,
    *,
    include: Sequence[str] = ("**.json",),
    range_bytes: int = RANGE_BYTES,
    max_line_bytes: int = MAX_OBJECT_BYTES,
) -> DataFrame:
    """Load new files and those whose size or mtime changed, drop deleted files, and return :func:`read_lines`.

    ``fields`` is the DDL schema of the required fields: strings, booleans, and counts as ``bigint``. Other fields are
    ignored. Lines are LF-delimited; empty lines are counted but produce no row. Large files are read in parallel
    ranges. A file that is modified while being read keeps its previous rows until the next load.
    """
    store = open_existing_store(root)
    schema = StructType.fromDDL(fields)
    job_dir = resolve_job_dir(spark, table_dir, store)
    reserved_names = {"load_no", *StructType.fromDDL(_LINE_SCHEMA).names}
    if any(
        field.dataType not in _FIELD_PARSERS or field.name.lower() in reserved_names
        for field in schema
    ):
        raise ValueError(
            f"fields must be string, boolean or bigint, and be named unlike {sorted(reserved_names)}"
        )
    listing = match(ls(spark, store), include=include)
    version_columns = ["key", "size", "mtime_ms"]
    if snapshot := next(iter_snapshots(spark, f"{job_dir}/files"), None):
        tracked = snapshot.read(spark)
        notes = snapshot.notes
    else:
        tracked = listing.limit(0).selectExpr("*", "0L AS load_no")
        notes = {"fields": fields, "load_no": 0, "loads": {}}
    if StructType.fromDDL(notes["fields"]) != schema:
        raise FilesetError(
            f"the table in {table_dir} has other fields: {notes['fields']}"
        )
    load_no = notes["load_no"] + 1

    pending = checkpoint(listing.join(tracked, version_columns, "left_anti"))
    parsed = scratch_table(
        _parse_ranges(
            spread(explode_byte_ranges(pending, range_bytes), "n_bytes"),
            store,
            schema,
            max_line_bytes,
        )
    )
    save_table(
        _with_line_numbers(parsed).withColumn("load_no", lit(load_no).cast("long")),
        f"{job_dir}/loads/{load_no}",
    )
    loaded = pending.join(parsed.where(f"status = '{_OVERTAKEN}'"), "key", "left_anti")
    retained = tracked.join(listing, "key", "left_semi").join(
        loaded, "key", "left_anti"
    )
    files, metrics = checkpoint_measuring(
        retained.unionByName(loaded.selectExpr("*", f"{load_no}L AS load_no")),
        in_use="collect_set(load_no)",
    )
    load_paths = notes["loads"] | {
        str(load_no): latest_snapshot(spark, f"{job_dir}/loads/{load_no}").folder
    }
    active_loads = {
        str(number): load_paths[str(number)] for number in {load_no, *metrics["in_use"]}
    }
    save_table(
        files,
        f"{job_dir}/files",
        notes={"fields": fields, "load_no": load_no, "loads": active_loads},
    )
    return read_lines(spark, job_dir)


def read_lines(spark: SparkSession, table_dir: Location) -> DataFrame:
    """Return the current lines of all files: ``key, line_no, load_no, status``, the fields, ``start_byte, line``.

    Rows with status ``loaded`` are valid records. Rows with status ``bad`` are quarantined: their fields are null, and
    ``line`` holds the raw bytes unless the line exceeded the size limit.
    """
    snapshot = latest_snapshot(spark, f"{table_dir}/files")
    fields = snapshot.notes["fields"]
    schema = f"key string, line_no long, load_no long, status string, {fields}, start_byte long, line binary"
    lines = spark.read.schema(schema).parquet(
        *map(hadoop.literal, snapshot.notes["loads"].values())
    )
    current = snapshot.read(spark)
    return lines.join(
        current,
        (lines["key"] == current["key"]) & (lines["load_no"] == current["load_no"]),
        "left_semi",
    )


def _parse_ranges(
    ranges: DataFrame, store: Store, schema: StructType, max_line_bytes: int
) -> DataFrame:
    parsers = [(field.name, _FIELD_PARSERS[field.dataType]) for field in schema]
    null_values = [None] * len(schema)

    def parse_line(line: bytes | None) -> list | None:
        record = strict_json.parse_object(line or b"")
        values = (
            null_values
            if record is None
            else [parser(record.get(name)) for name, parser in parsers]
        )
        return None if None in values else values

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, size, mtime_ms, part_no, start, length in rows:
            line_no = 0
            try:
                for line_no, (offset, line) in enumerate(
                    iter_range_lines(store, key, start, length, max_line_bytes), 1
                ):
                    if values := parse_line(line):
                        yield key, part_no, line_no, LOADED, offset, None, *values
                    elif line != b"":
                        yield key, part_no, line_no, BAD, offset, line, *null_values
                is_unchanged = store.find(key) == Stat(size, mtime_ms)
            except FileNotFoundError:
                is_unchanged = False
            yield key, part_no, line_no, (
                _READ if is_unchanged else _OVERTAKEN
            ), None, None, *null_values

    inputs = ranges.select(
        "key", "size", "mtime_ms", "part_no", "start_byte", "n_bytes"
    )
    return map_partitions(inputs, parse_partition, f"{_LINE_SCHEMA}, {schema.toDDL()}")


def _with_line_numbers(parsed: DataFrame) -> DataFrame:
    """Make line numbers file-relative. The offset lookup has one row per range, so it is small even for terabytes."""
    preceding_ranges = (
        Window.partitionBy("key")
        .orderBy("part_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.sum("line_no").over(preceding_ranges).alias("_before")
    counts = parsed.where(f"status = '{_READ}'").select("key", "part_no", lines_before)
    offsets = lookup_table(
        counts.where("part_no > 1"), row_bytes="32 + octet_length(key)"
    )
    lines = parsed.where(col("status").isin(LOADED, BAD)).join(
        offsets, ["key", "part_no"], "left"
    )
    return lines.withColumn("line_no", expr("line_no + coalesce(_before, 0)")).drop(
        "part_no", "_before"
    )


def iter_range_lines(
    store: Store, key: str, start: int, length: int, max_bytes: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and bytes of each line that starts in a range, with None for lines longer than ``max_bytes``."""
    # Start one byte early, so that the first line read is always the tail of a line from an earlier range.
    offset = max(start - 1, 0)
    fragments = []
    n_bytes = 0
    for chunk in itertools.chain(store.read(key, offset), [b"\n"]) if length else ():
        *terminated, remainder = chunk.split(b"\n")
        for fragment in terminated:
            n_bytes += len(fragment)
            if offset >= start:
                yield offset, (
                    b"".join([*fragments, fragment]) if n_bytes <= max_bytes else None
                )
            offset = offset + n_bytes + 1
            fragments = []
            n_bytes = 0
            if offset >= start + length:
                return
        n_bytes += len(remainder)
        if offset < start and offset + n_bytes >= start + length:
            return
        if n_bytes <= max_bytes:
            fragments.append(remainder)
