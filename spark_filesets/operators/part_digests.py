"""Compute object digests from per-part digests so that many tasks can hash a large object in parallel.

Unlike a CRC, a *tree hash* also detects deliberate tampering. An *ETag* is often the only content checksum in an
object store's inventory. In both cases only the part digests are shuffled.
"""

from __future__ import annotations

import errno
import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    sequence,
    sha2,
    split,
    transform,
    unhex,
    when,
)

from spark_filesets.functions.tasks import largest, spread, map_rows
from spark_filesets.operators.ranges import RANGE_BYTES, read_exactly, distribute_ranges
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.workspace import checkpoint_measuring

LEAF_BYTES = 1 << 20
PART_BYTES = 8 << 20
# Part sizes used by common multipart upload tools.
COMMON_PART_BYTES = tuple(
    mebibytes << 20 for mebibytes in (5, 8, 15, 16, 32, 64, 100, 128, 256, 512, 1024)
)
# Object store limit on parts per object. It also bounds the number of digests collected into one row.
MAX_PARTS = 10_000

# Tree levels merged per shuffle. With the default range size, one pass covers 1 TiB.
_LEVELS_PER_PASS = 12
_ETAG_PATTERN = r"\A[0-9a-f]{32}(-[1-9][0-9]{0,4})?\z"


def tree_hash(
    manifest: DataFrame,
    root: Root,
    range_bytes: int = RANGE_BYTES,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Add ``sha256_tree``, the root of a binary SHA-256 Merkle tree over each object's blocks of ``leaf_bytes``.

    Each parent is the SHA-256 of its two children, and an unpaired node is promoted unchanged. A single-leaf object
    therefore gets its plain SHA-256, and a hash identifies content only in combination with the size. Each task reads
    a complete subtree of at most ``range_bytes``, but at least one leaf; the range size does not affect the hash. The
    job fails if an object is missing, differs from its listed size, or has its mtime change between range reads.
    """
    if leaf_bytes < 1:
        raise ValueError("a leaf must hold at least one byte")
    subtree_bytes = leaf_bytes << max(range_bytes // leaf_bytes, 1).bit_length() - 1
    distinct_objects = manifest.select("key", "size").dropDuplicates(["key"])
    objects, metrics = checkpoint_measuring(distinct_objects, largest=largest("size"))
    nodes = _with_part_digests(
        distribute_ranges(objects, subtree_bytes),
        open_store(root),
        lambda chunks: compute_tree_hash(chunks, leaf_bytes),
    )
    while subtree_bytes < metrics["largest"]:
        parent_part_no = expr(
            f"shiftright(part_no - 1, {_LEVELS_PER_PASS}) + 1 AS part_no"
        )
        siblings = _collect_digests(nodes, ["key", parent_part_no], order="part_no")
        nodes = siblings.withColumn("digest", _merkle_root(col("digests")))
        subtree_bytes = subtree_bytes << _LEVELS_PER_PASS
    return manifest.drop("sha256_tree").join(
        nodes.selectExpr("key", "lower(hex(digest)) AS sha256_tree"), "key"
    )


def etags(manifest: DataFrame, root: Root, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add each object's expected ``etag``, using ``part_bytes`` as both the multipart threshold and the part size.

    Objects up to the threshold get their MD5. Larger objects get the MD5 of their concatenated part MD5s, followed by
    a dash and the part count. The part size is doubled until there are at most :data:`MAX_PARTS` parts. The job fails
    under the same conditions as :func:`tree_hash`.
    """
    _check_part_sizes([part_bytes])
    candidate_sizes = lit(
        [part_bytes << shift for shift in range(63 - part_bytes.bit_length())]
    ).cast("array<bigint>")
    min_part_size = array_min(
        F.filter(candidate_sizes, lambda part_size: _n_parts(part_size) <= MAX_PARTS)
    )
    distinct_objects = manifest.select("key", "size").dropDuplicates(["key"])
    layouts = distinct_objects.withColumn(
        "part_bytes", when(col("size") > part_bytes, min_part_size)
    )
    return manifest.drop("etag").join(_compute_etags(layouts, open_store(root)), "key")


def reproduce_etags(
    manifest: DataFrame,
    root: Root,
    inventory: DataFrame,
    part_sizes: Sequence[int] = COMMON_PART_BYTES,
) -> DataFrame:
    """Add each object's ``etag``, inferring the upload part size from the matching ``inventory`` entry.

    An ETag encodes the part count but not the part size. The object is therefore read once for each of ``part_sizes``
    that yields that count, and gets the inventory's ETag if any candidate reproduces it. If no size yields that count,
    or the inventory has no MD5-style ETag for the object's key and size, the object is not read and ``etag`` is null.
    """
    _check_part_sizes(part_sizes)
    n_parts = get(split("wanted", "-"), 1).try_cast("int")
    candidate_sizes = lit(sorted(set(part_sizes))).cast("array<bigint>")
    matching_sizes = F.filter(
        candidate_sizes,
        lambda part_size: (_n_parts(part_size) == n_parts) & (n_parts <= MAX_PARTS),
    )
    non_multipart = array(lit(None).cast("bigint"))
    expected_etags = (
        inventory.select("key", "size", normalise_etag().alias("wanted"))
        .where(col("wanted").rlike(_ETAG_PATTERN))
        .join(manifest, ["key", "size"], "left_semi")
    )
    part_bytes = explode(
        when(n_parts.isNull(), non_multipart).otherwise(matching_sizes)
    ).alias("part_bytes")
    candidate_etags = _compute_etags(
        expected_etags.select("key", "size", part_bytes).distinct(), open_store(root)
    )
    best_matches = (
        candidate_etags.join(expected_etags, "key")
        .groupBy("key")
        .agg(expr("min(struct(etag <> wanted, etag)).etag AS etag"))
    )
    return manifest.drop("etag").join(best_matches, "key", "left")


def normalise_etag() -> Column:
    """Return the ``etag`` column lowercased and stripped of the quotes that object stores add."""
    return lower(btrim("etag", lit('"')))


def compute_tree_hash(chunks: Iterable[bytes], leaf_bytes: int) -> bytes:
    """Return the tree hash of a byte stream, independent of its chunk boundaries."""
    level = list(_iter_leaf_digests(chunks, leaf_bytes))
    while len(level) > 1:
        pairs = itertools.zip_longest(level[::2], level[1::2])
        level = [
            hashlib.sha256(left + right).digest() if right else left
            for left, right in pairs
        ]
    return level[0]


def _iter_leaf_digests(chunks: Iterable[bytes], leaf_bytes: int) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    bytes_needed = leaf_bytes
    for pending in map(memoryview, chunks):
        while pending:
            if not bytes_needed:
                yield hasher.digest()
                hasher = hashlib.sha256()
                bytes_needed = leaf_bytes
            segment = pending[:bytes_needed]
            pending = pending[bytes_needed:]
            hasher.update(segment)
            bytes_needed -= len(segment)
    yield hasher.digest()


def _merkle_root(nodes: Column) -> Column:
    def build_parent_level(level: Column, _: Column) -> Column:
        def hash_pair(left_index: Column) -> Column:
            return coalesce(
                unhex(sha2(concat(level[left_index], get(level, left_index + 1)), 256)),
                level[left_index],
            )

        return transform(sequence(lit(0), F.size(level) - 1, lit(2)), hash_pair)

    return aggregate(
        array_repeat(lit(0), F.length(F.bin(F.size(nodes) - 1))),
        nodes,
        build_parent_level,
    )[0]


def _compute_etags(layouts: DataFrame, store: Store) -> DataFrame:
    """Return ``key, etag`` per distinct ``key, size, part_bytes``. Null ``part_bytes`` means a non-multipart upload."""

    def compute_md5(chunks: Iterable[bytes]) -> bytes:
        hasher = hashlib.md5(usedforsecurity=False)
        for chunk in chunks:
            hasher.update(chunk)
        return hasher.digest()

    offsets_sql = "explode(sequence(0L, greatest(size - 1, 0), coalesce(part_bytes, size + 1))) AS start_byte"
    parts = layouts.selectExpr("*", offsets_sql).selectExpr(
        "*",
        "least(part_bytes, size - start_byte) AS n_bytes",
        "array(part_bytes, start_byte) AS part_no",
    )
    uploads = _collect_digests(
        _with_part_digests(spread(parts, "n_bytes"), store, compute_md5),
        ["key", "part_bytes"],
        order="start_byte",
    )
    hex_digests_sql = "array_join(transform(digests, digest -> lower(hex(digest))), '')"
    return uploads.selectExpr(
        "key",
        f"if(part_bytes IS NULL, {hex_digests_sql}, concat(md5(unhex({hex_digests_sql})), '-', size(digests))) AS etag",
    )


def _n_parts(part_bytes: Column) -> Column:
    return call_function("div", greatest(col("size") - 1, lit(0)), part_bytes) + 1


def _check_part_sizes(part_sizes: Sequence[int]) -> None:
    if min(part_sizes, default=0) < 1:
        raise ValueError("a part must hold at least one byte")


def _with_part_digests(
    parts: DataFrame, store: Store, hash_fn: Callable[[Iterable[bytes]], bytes]
) -> DataFrame:
    """Add each part's ``digest`` and ``seen_ms``, the object's modification time after the part was read."""

    def hash_part(key: str, size: int, start: int, length: int) -> tuple[bytes, int]:
        digest = hash_fn(read_exactly(store, key, start, length))
        file_info = store.describe(key)
        if file_info.size != size:
            raise OSError(errno.ESTALE, "the size is not the one listed", key)
        return digest, file_info.mtime_ms

    input_cols = ["key", "size", "start_byte", "n_bytes"]
    return map_rows(
        parts, hash_part, input_cols, "digest binary, seen_ms long", store.threads
    )


def _collect_digests(
    parts: DataFrame, group_cols: Sequence[Column | str], order: str
) -> DataFrame:
    """Return each group's ordered part ``digests`` and its ``seen_ms``, which must be the same for all its parts."""
    modified_error_sql = "raise_error(concat(key, ' was rewritten while it was read'))"
    ordered_digests_sql = f"sort_array(collect_list(struct({order}, digest))).digest"
    return parts.groupBy(*group_cols).agg(
        expr(
            f"if(min(seen_ms) = max(seen_ms), {ordered_digests_sql}, {modified_error_sql}) AS digests"
        ),
        F.min("seen_ms").alias("seen_ms"),
    )
