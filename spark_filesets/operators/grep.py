"""Search objects for lines that contain a literal byte string."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spark_filesets.functions.tasks import map_partitions, read_ahead
from spark_filesets.operators.ranges import RANGE_BYTES, distribute_ranges
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.sources.stores.base import CHUNK_BYTES
from spark_filesets.workspace import scratch_table_with_metrics

_MATCH_SCHEMA = "key string, part_no bigint, line_in_part bigint, start_byte bigint, n_matches bigint, line binary"


def grep(
    manifest: DataFrame, root: Root, text: bytes, *, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``key, line_no, start_byte, n_matches, line`` for every line that contains ``text``.

    Lines are delimited by LF (byte 10) and are not decoded. Large files are split into byte ranges that are searched
    in parallel. A line belongs to the range it starts in, and line numbers are derived from per-range line counts.
    """
    if not text or b"\n" in text:
        raise ValueError("the text must be non-empty and lie within one line")
    store = open_store(root)

    def scan_part(part: tuple) -> Iterable[tuple]:
        """Scan small ranges eagerly during read-ahead, and large ranges lazily as their lines are consumed."""
        key, _, _, start, length = part
        lines = scan_range(store, key, start, start + length, text)
        return list(lines) if length <= CHUNK_BYTES else lines

    def search_partition(ranges: Iterator[tuple]) -> Iterator[tuple]:
        scanned = read_ahead(scan_part, ranges, lambda part: part[-1], store.threads)
        for (key, size, part_no, start, length), lines in scanned:
            for line_in_part, offset, line in lines:
                if line is not None:
                    yield key, part_no, line_in_part, offset, line.count(text), line
                elif start + length < size:
                    yield key, part_no, line_in_part, None, None, None

    ranges = distribute_ranges(manifest, range_bytes)
    results, metrics = scratch_table_with_metrics(
        map_partitions(ranges, search_partition, _MATCH_SCHEMA),
        counts="count_if(line IS NULL)",
    )
    matches = results.where("line IS NOT NULL")
    if metrics["counts"]:
        # Each key has one count per range, so a window partition is only a few thousand rows even for terabyte files.
        line_offsets = results.where("line IS NULL").select(
            "key",
            expr("part_no + 1 AS part_no"),
            F.sum("line_in_part")
            .over(Window.partitionBy("key").orderBy("part_no"))
            .alias("before"),
        )
        matches = matches.join(line_offsets, ["key", "part_no"], "left")
        matches = matches.withColumn(
            "line_in_part", expr("line_in_part + coalesce(before, 0)")
        )
    return matches.selectExpr(
        "key", "line_in_part AS line_no", "start_byte", "n_matches", "line"
    )


def scan_range(
    store: Store, key: str, start: int, end: int, text: bytes
) -> Iterator[tuple]:
    """Yield ``(line number, offset, line)`` for each matching line that starts in the range, numbering from 1.

    The last item is ``(line count, None, None)``. For a line that spans chunks, only a short tail is buffered
    and the line is reread if it matches, so scanning a file without newlines needs no extra memory.
    """
    position = max(start - 1, 0)
    # line_start is the offset of the current line, or None if that line belongs to an earlier range.
    line_start = None if start else 0
    n_lines = 0
    matched = False
    tail = b""
    for chunk in store.read(key, position):
        first_newline = chunk.find(b"\n")
        rest_of_line = tail + (chunk if first_newline < 0 else chunk[:first_newline])
        matched = matched or text in rest_of_line
        tail = rest_of_line[-len(text) :]
        if first_newline >= 0:
            if line_start is not None:
                n_lines += 1
                if matched:
                    yield n_lines, line_start, b"".join(
                        store.read(
                            key, line_start, position + first_newline - line_start
                        )
                    )
            last_newline = chunk.find(b"\n", max(end - 1 - position, 0))
            last_newline = chunk.rfind(b"\n") if last_newline < 0 else last_newline
            cursor = first_newline + 1
            while (match_pos := chunk.find(text, cursor, last_newline)) >= 0:
                begin = chunk.rfind(b"\n", 0, match_pos) + 1
                stop = chunk.find(b"\n", match_pos)
                n_lines += chunk.count(b"\n", cursor, stop + 1)
                cursor = stop + 1
                yield n_lines, position + begin, chunk[begin:stop]
            n_lines += chunk.count(b"\n", cursor, last_newline + 1)
            partial_line = chunk[last_newline + 1 :]
            line_start = position + last_newline + 1
            matched = text in partial_line
            tail = partial_line[-len(text) :]
        position += len(chunk)
        if (position if line_start is None else line_start) >= end:
            break
    else:
        if line_start is not None and matched:
            yield n_lines + 1, line_start, b"".join(store.read(key, line_start))
    yield n_lines, None, None
