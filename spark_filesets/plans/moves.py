"""Plan bulk renames so that no object overwrites another."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower

from spark_filesets.functions import keys, times
from spark_filesets.functions.graphs import resolve_chains
from spark_filesets.functions.ordered import with_row_number
from spark_filesets.functions.skew import with_group_totals
from spark_filesets.functions.tasks import map_rows
from spark_filesets.workspace import checkpoint


def plan_date_folder_moves(manifest: DataFrame) -> DataFrame:
    """Plan moves to keys like ``2024-03-05/2-a.txt``, where ``seq`` disambiguates duplicate names within a UTC day."""
    objects = manifest.select(
        "key", times.utc_date("mtime_ms").alias("day"), keys.name().alias("name")
    )
    return with_row_number(objects, ["day", "name"], ["key"], "seq").selectExpr(
        "key", "seq", "concat(string(day), '/', string(seq), '-', name) AS dst_key"
    )


def find_colliding_keys(manifest: DataFrame) -> DataFrame:
    """Find keys that collide on storage that ignores case and Unicode form. The newest in each group is the ``keeper``.

    Spark has no Unicode normalisation, so the few non-ASCII keys are normalised and lowercased in Python.
    """
    objects = manifest.select("key", "mtime_ms")
    is_ascii = "length(key) = octet_length(key)"
    non_ascii = map_rows(
        objects.where(f"NOT {is_ascii}"),
        lambda key: (unicodedata.normalize("NFC", key).lower(),),
        ["key"],
        "folded string",
    )
    normalised = (
        objects.where(is_ascii)
        .withColumn("folded", lower("key"))
        .unionByName(checkpoint(non_ascii))
    )
    return with_group_totals(
        normalised,
        ["folded"],
        spread_by=["key"],
        having="n_keys > 1",
        n_keys="count(*)",
        keeper="min(struct(~mtime_ms AS age, key)).key",
    ).select("key", "folded", "n_keys", "keeper")


def unambiguous_moves(requests: DataFrame) -> DataFrame:
    """Return the distinct, valid ``key, dst_key`` pairs of ``move`` requests with a unique source and destination."""
    valid_moves = requests.where("op = 'move'").where(
        keys.is_valid() & keys.is_valid("dst_key")
    )
    pairs = valid_moves.select("key", "dst_key").distinct()
    return _filter_unique_on(pairs, "key", "dst_key").join(
        _filter_unique_on(pairs, "dst_key", "key"), ["key", "dst_key"]
    )


def order_chains(moves: DataFrame) -> DataFrame:
    """Order :func:`unambiguous_moves` into sequential waves. Moves within a wave can safely run in parallel.

    Each move depends on the move that frees its destination. Moves in a cycle, such as a swap, are not assigned a wave.
    ``group_key`` and ``group_size`` describe the chain or cycle that a move belongs to.
    """
    moves = checkpoint(moves)
    edges = moves.join(moves.selectExpr("key AS next"), expr("dst_key = next"), "left")
    resolved = resolve_chains(edges.selectExpr("key AS node", "next"))
    chains = with_group_totals(
        resolved,
        ["last"],
        spread_by=["node"],
        group_key="min(node)",
        group_size="count(*)",
    )
    return moves.join(
        chains.selectExpr(
            "node AS key", "in_cycle", "hops AS wave", "group_key", "group_size"
        ),
        "key",
    )


def _filter_unique_on(
    pairs: DataFrame, unique_column: str, other_column: str
) -> DataFrame:
    """Return the pairs whose ``unique_column`` value occurs exactly once."""
    counts = pairs.groupBy(unique_column).agg(
        F.min(other_column).alias(other_column), count("*").alias("n")
    )
    return counts.where("n = 1").drop("n")
