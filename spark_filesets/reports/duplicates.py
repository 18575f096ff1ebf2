"""Detect duplicate content: identical objects, and identical, similar or linked directories."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, explode, expr

from spark_filesets.functions import keys
from spark_filesets.functions.directories import union_manifests
from spark_filesets.functions.graphs import connected_components
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.workspace import checkpoint

# Empty objects all match and unhashed objects cannot be compared, so neither is evidence of duplication.
_HASHED_AND_NON_EMPTY = "sha256 IS NOT NULL AND size > 0"


def find_redundant_copies(manifest: DataFrame) -> DataFrame:
    """Find every object that duplicates the content of an older object, reported as its ``keeper``."""
    return (
        with_group_totals(
            manifest.where(_HASHED_AND_NON_EMPTY),
            ["sha256", "size"],
            spread_by=["key"],
            having="n_copies > 1",
            keeper="min(struct(mtime_ms, key)).key",
            n_copies="count(*)",
        )
        .where("key <> keeper")
        .select("key", "size", "sha256", "keeper", "n_copies")
    )


def find_identical_trees(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Find directories on either side with the same relative keys, sizes and digests as another directory.

    A tree is identified by its totals and a 128-bit fingerprint, the XOR of the hashes of its entries.
    This is a plain aggregation, so directory entries are never collected or sorted. Trees containing an
    unhashed object never match.
    """
    hash_parts = ("low", "high")
    direct_totals = (
        union_manifests(src, dst)
        .withColumn("name", keys.name())
        .groupBy("side", keys.directory().alias("holder"))
        .agg(
            count("*").alias("n_objects"),
            count("sha256").alias("n_hashed"),
            F.sum("size").alias("n_bytes"),
            *(
                expr(f"bit_xor(xxhash64('{part}', name, size, sha256)) AS {part}")
                for part in hash_parts
            ),
        )
    )
    trees = (
        direct_totals.withColumn("directory", explode(keys.ancestors("holder")))
        .withColumn("way_down", expr("substring(holder, length(directory) + 1)"))
        .groupBy("side", "directory")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_objects", "n_hashed", "n_bytes")),
            *(
                expr(f"bit_xor(xxhash64({part}, way_down)) AS {part}")
                for part in hash_parts
            ),
        )
        .where("n_hashed = n_objects")
    )
    return with_group_totals(
        trees,
        [*hash_parts, "n_objects", "n_bytes"],
        spread_by=["directory"],
        having="n_twins > 1",
        n_twins="count(*)",
        first="min(struct(side <> 'src' AS later, side, directory))",
    ).selectExpr(
        "side",
        "directory",
        "n_objects",
        "n_bytes",
        "n_twins",
        "first.side AS first_side",
        "first.directory AS first_directory",
    )


def group_linked_directories(manifest: DataFrame) -> DataFrame:
    """Group directories that share content, directly or transitively.

    Directories containing the same content are linked only to the first of them, which yields the same connected
    components as linking every pair. Each group's key is its lexicographically smallest directory.
    """
    objects = manifest.select(
        "key", keys.directory().alias("directory"), "size", "sha256"
    )
    shared_objects = with_group_totals(
        objects.where(_HASHED_AND_NON_EMPTY),
        ["sha256", "size"],
        spread_by=["key"],
        having="first <> last",
        first="min(directory)",
        last="max(directory)",
    )
    edges = (
        shared_objects.where("directory <> first")
        .selectExpr("directory AS a", "first AS b")
        .distinct()
    )
    directory_components = (
        objects.groupBy("directory")
        .agg(F.sum("size").alias("size"))
        .join(
            connected_components(edges).toDF("directory", "component"),
            "directory",
            "left",
        )
        .withColumn("component", coalesce("component", "directory"))
    )
    return with_group_totals(
        checkpoint(directory_components),
        ["component"],
        spread_by=["directory"],
        group_key="min(directory)",
        n_directories="count(*)",
        group_bytes="sum(size)",
    ).drop("component", "size")


def find_similar_directory_pairs(manifest: DataFrame, threshold: float) -> DataFrame:
    """Find all directory pairs whose digest sets have a Jaccard ``similarity`` of at least ``threshold``.

    The result is exact. Candidates come from prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008):
    with digests ordered by ascending frequency, two similar sets must share a digest with enough elements remaining
    in both. A digest present in every directory sorts last, so it generates no candidates on its own. Directories
    with fewer than two digests are excluded. Directories with identical sets are deduplicated to one representative
    for comparison, and expanded into pairs only at the end.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    digests = checkpoint(
        manifest.where(_HASHED_AND_NON_EMPTY)
        .select(keys.directory().alias("directory"), "sha256")
        .distinct()
    )
    fingerprint = [
        expr(f"bit_xor(xxhash64('{part}', sha256)) AS {part}")
        for part in ("low", "high")
    ]
    sets = (
        digests.groupBy("directory")
        .agg(count("*").alias("n"), *fingerprint)
        .where("n > 1")
    )
    groups = checkpoint(
        with_group_totals(
            sets, ["low", "high", "n"], spread_by=["directory"], first="min(directory)"
        )
    )
    representatives = groups.where("directory = first").select("directory", "n")
    distinct_sets = checkpoint(
        salted_join(digests, representatives, ["directory"], spread_by=["sha256"])
    )
    pairs = _similar_sets(distinct_sets, threshold).union(
        representatives.selectExpr("directory", "directory", "n", "1D")
    )
    left_expanded = checkpoint(
        pairs.join(groups.selectExpr("first AS small", "directory AS a"), "small")
    )
    return (
        salted_join(
            left_expanded,
            groups.selectExpr("first AS large", "directory AS b"),
            ["large"],
            spread_by=["a"],
        )
        .where("small <> large OR a < b")
        .selectExpr(
            "least(a, b) AS directory_a",
            "greatest(a, b) AS directory_b",
            "n_shared",
            "similarity",
        )
    )


def _similar_sets(sized: DataFrame, threshold: float) -> DataFrame:
    """Return ``small, large, n_shared, similarity`` for the pairs of sets that meet ``threshold``.

    ``sized`` has one ``directory, sha256`` row per set element, with the set size in ``n``.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    shared_digests = checkpoint(
        with_group_totals(
            sized,
            ["sha256"],
            spread_by=["directory"],
            having="holders > 1",
            holders="count(*)",
        )
    )
    # Ranking by descending frequency gives the suffix length at each digest in rarest-first order.
    ranked = with_row_number(
        shared_digests, ["directory"], [desc("holders"), "sha256"], "rest"
    ).select("sha256", "directory", "n", "rest")
    small_prefixes = ranked.where(
        f"rest * {numerator + denominator} >= {2 * numerator} * n"
    ).toDF("sha256", "small", "n_small", "rest_small")
    large_prefixes = ranked.where(f"rest * {denominator} >= {numerator} * n").toDF(
        "sha256", "large", "n_large", "rest_large"
    )
    min_overlap_sql = (
        f"* {numerator + denominator} >= {numerator} * (n_small + n_large)"
    )
    candidates = (
        salted_join(large_prefixes, small_prefixes, ["sha256"], spread_by=["large"])
        .where(
            f"(n_small, small) < (n_large, large) AND least(rest_small, rest_large) {min_overlap_sql}"
        )
        .select("small", "large", "n_small", "n_large")
        .distinct()
    )
    return (
        candidates.join(
            shared_digests.selectExpr("directory AS small", "sha256"), "small"
        )
        .join(
            shared_digests.selectExpr("directory AS large", "sha256"),
            ["large", "sha256"],
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .where(f"n_shared {min_overlap_sql}")
        .selectExpr(
            "small",
            "large",
            "n_shared",
            "n_shared / (n_small + n_large - n_shared) AS similarity",
        )
    )
