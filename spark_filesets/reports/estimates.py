"""Approximate reports based on mergeable sketches and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    concat,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    row_number,
    sha2,
    substring,
)

from spark_filesets.functions import keys
from spark_filesets.functions.directories import union_manifests
from spark_filesets.sources.snapshots import Location, latest_snapshot, save_table

_QUANTILE_ACCURACY = 10_000
_HLL_BITS = 14
_HASH_PREFIX_DIGITS = 3

_FILTER_BITS_PER_KEY = 24
_FILTER_PROBES = 8
_WORDS_PER_SHARD = 4096


def size_quantiles(manifest: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 object sizes per top-level prefix and overall, within 0.01% rank error.

    The total row ``*`` is always present, with null percentiles if the manifest is empty.
    """
    return (
        manifest.select(keys.top_prefix_and_total().alias("prefix"), "size")
        .union(manifest.sparkSession.sql("SELECT '*', bigint(NULL)"))
        .groupBy("prefix")
        .agg(
            count("size").alias("n_objects"),
            percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
        .selectExpr(
            "prefix",
            "n_objects",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def build_content_sketches(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KiB) of the digests for each side and top-level prefix."""
    return (
        union_manifests(src, dst)
        .groupBy("side", keys.top_prefix().alias("prefix"))
        .agg(
            count("sha256").alias("n_hashed"),
            hll_sketch_agg("sha256", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_contents(sketches: DataFrame) -> DataFrame:
    """Merge sketches from :func:`build_content_sketches` into distinct counts with a 0.8% standard error."""
    side_filters = {
        "src_distinct": "side = 'src'",
        "dst_distinct": "side = 'dst'",
        "all_distinct": "true",
    }
    estimates = (
        expr(
            f"coalesce(hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {predicate})), 0)"
        ).alias(name)
        for name, predicate in side_filters.items()
    )
    return (
        sketches.withColumn("prefix", keys.top_prefix_and_total("prefix"))
        .unionByName(
            sketches.sparkSession.sql("SELECT '*' AS prefix, 0L AS n_hashed"),
            allowMissingColumns=True,
        )
        .groupBy("prefix")
        .agg(F.sum("n_hashed").alias("n_hashed"), *estimates)
    )


def save_bloom_filter(manifest: DataFrame, path: Location) -> None:
    """Build a Bloom filter of the manifest's keys, using three bytes per key, and save it as a table.

    All bits for a key fall in one 64-bit word. This makes building the filter an aggregation and probing
    it an equi-join, so it never has to fit on one machine.
    """
    n_words = max(math.ceil(manifest.count() * _FILTER_BITS_PER_KEY / 64), 1)
    zero_words = manifest.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    shards = (
        manifest.selectExpr(*_bloom_position_sql(n_words))
        .union(zero_words)
        .withColumn("shard", expr(f"word_no DIV {_WORDS_PER_SHARD}"))
        .repartition("shard")
        .groupBy("shard", "word_no")
        .agg(bit_or("bits").alias("word"))
        .groupBy("shard")
        .agg(expr("sort_array(collect_list(struct(word_no, word))).word AS words"))
    )
    save_table(shards, path, notes={"n_words": n_words})


def find_definitely_missing(manifest: DataFrame, filter_path: Location) -> DataFrame:
    """Return objects whose keys are not in a saved Bloom filter. False positives hide about 0.1% of missing keys."""
    snapshot = latest_snapshot(manifest.sparkSession, filter_path)
    words = (
        snapshot.read(manifest.sparkSession)
        .selectExpr("shard", "posexplode(words) AS (slot, word)")
        .selectExpr(f"shard * {_WORDS_PER_SHARD} + slot AS word_no", "word")
    )
    probes = manifest.selectExpr(
        "key", "size", *_bloom_position_sql(snapshot.notes["n_words"])
    )
    return (
        probes.join(words, "word_no")
        .where("(word & bits) <> bits")
        .select("key", "size")
    )


def _bloom_position_sql(n_words: int) -> tuple[str, str]:
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, key), {6 * probe}) & 63))"
        for probe in range(_FILTER_PROBES)
    )
    return f"pmod(xxhash64(key), {n_words}) AS word_no", f"{' | '.join(bits)} AS bits"


def stratified_sample(manifest: DataFrame, one_in: int, seed: str) -> DataFrame:
    """Sample one in ``one_in`` objects (at least one) per top-level prefix and add a sampling ``weight``.

    Objects with the lowest SHA-256 hash of ``seed`` plus key are selected, so the sample is reproducible
    anywhere. A histogram of the leading hash digits identifies the candidate buckets, and only those
    buckets are ranked, each independently.
    """
    hashed = manifest.select(
        "key",
        keys.top_prefix().alias("prefix"),
        "size",
        sha2(concat(lit(seed), "key"), 256).alias("ticket"),
    ).withColumn("bucket", substring("ticket", 1, _HASH_PREFIX_DIGITS))
    buckets = (
        hashed.groupBy("prefix", "bucket")
        .count()
        .selectExpr(
            "prefix",
            "bucket",
            "sum(count) OVER (PARTITION BY prefix) AS n",
            "sum(count) OVER (PARTITION BY prefix ORDER BY bucket) - count AS before",
        )
        .withColumn("k", expr(f"(n + {one_in - 1}) DIV {one_in}"))
        .where("before < k")
    )
    return (
        hashed.join(buckets, ["prefix", "bucket"])
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("prefix", "bucket").orderBy("ticket")),
        )
        .where("before + place <= k")
        .selectExpr("key", "prefix", "size", "n / k AS weight")
    )
