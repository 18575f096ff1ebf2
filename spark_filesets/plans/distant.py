"""Compute an exact diff against a remote replica's listing, with traffic proportional to the number of differences.

The sites communicate through one folder per message, which holds the source's ``request`` table and then the replica's
``reply`` table. The source first requests one small lookup table of the replica's entire listing. If the listings
differ too much to decode it, the table still yields an estimate of the number of differences, which determines how many
shards to request next. Only shards that fail to decode again are split further. Finally, the source requests the rows
for the fingerprints that it does not have.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from spark_filesets import hadoop
from spark_filesets.errors import FilesetError
from spark_filesets.functions.lookup_tables import (
    CELLS,
    COMFORTABLE_LOAD,
    difference,
    build_lookup_tables,
)
from spark_filesets.sources.snapshots import (
    Location,
    latest_snapshot,
    load_table,
    save_table,
)
from spark_filesets.workspace import fits_broadcast, scratch_table_with_metrics

_MAX_ATTEMPTS = 12
_ROWS_PER_FILE = 2_000_000
_REQUEST_ROW_BYTES = 32

_VERDICT_SQL = """CASE
    WHEN in_dst IS NULL THEN 'missing'
    WHEN in_src IS NULL THEN 'extra'
    WHEN NOT src_size <=> dst_size THEN 'size'
    WHEN src_sha256 IS NULL OR dst_sha256 IS NULL THEN 'no_digest'
    ELSE 'checksum' END AS verdict"""


def remote_diff(
    listing: DataFrame,
    exchange_dir: Location,
    deliver: Callable[[str], object],
    out_dir: Location | None = None,
) -> DataFrame:
    """Save ``key, verdict, src_size, dst_size, exchanged_bytes`` for every key that differs. Runs at the source.

    ``deliver`` receives a message folder and blocks until the replica's :func:`answer` has been written to it. The
    verdict is the first match among ``missing``, ``extra``, ``size``, ``no_digest`` (one side has no digest) and
    ``checksum``. Modification times are not compared. ``exchanged_bytes`` is the stored size of all requests and
    replies. The result is never partial: the job fails if duplicate rows or concurrent changes in a listing prevent
    the exchange from completing.
    """
    exchange = Exchange(listing.sparkSession, exchange_dir, deliver)
    diff_df = compute_differences(listing, exchange)
    return save_table(
        diff_df.selectExpr("*", f"{exchange.n_bytes}L AS exchanged_bytes"), out_dir
    )


def compute_differences(listing: DataFrame, exchange: Exchange) -> DataFrame:
    """Return ``key, verdict, src_size, dst_size`` as in :func:`remote_diff`. The exchange can be reused afterwards."""
    local_df = _with_fingerprints(listing)
    fingerprint_diff, n_local, n_remote = _symmetric_difference(local_df, exchange)
    remote_only = exchange.ask(
        fingerprint_diff.where("NOT is_ours").select("high", "low"),
        n_remote,
        wanted="rows",
    )
    if remote_only.count() != n_remote:
        raise FilesetError("the replica's listing changed during the exchange")

    def alias_columns(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            "key",
            f"true AS in_{side}",
            f"size AS {side}_size",
            f"sha256 AS {side}_sha256",
        )

    local_only = _filter_requested_rows(
        local_df, fingerprint_diff.where("is_ours").select("high", "low"), n_local
    )
    joined = alias_columns(local_only, "src").join(
        alias_columns(remote_only, "dst"), "key", "full"
    )
    return joined.selectExpr("key", _VERDICT_SQL, "src_size", "dst_size")


def answer(listing: DataFrame, message_dir: Location) -> None:
    """Save the reply to the request in ``message_dir``. Runs at the replica and keeps no state between messages."""
    request = latest_snapshot(listing.sparkSession, f"{message_dir}/request")
    request_df = request.read(listing.sparkSession)
    notes = request.notes
    local_df = _with_fingerprints(listing)
    if notes["wanted"] == "tables":
        reply = _split_shards(
            local_df, request_df, notes["n_rows"], notes["n_shards"], notes["factor"]
        )
        save_message(
            reply, f"{message_dir}/reply", notes["n_rows"] * notes["factor"] * CELLS
        )
    else:
        reply = _filter_requested_rows(local_df, request_df, notes["n_rows"]).select(
            "key", "size", "sha256"
        )
        save_message(reply, f"{message_dir}/reply", notes["n_rows"])


class Exchange:
    """Source-side client for the request/reply protocol. Tracks the total bytes exchanged."""

    def __init__(
        self, spark: SparkSession, folder: Location, deliver: Callable[[str], object]
    ) -> None:
        self._spark, self._deliver = spark, deliver
        self._messages = (f"{folder}/message-{number}" for number in itertools.count(1))
        self.n_bytes = 0

    def ask(self, df: DataFrame, n_rows: int, **notes: object) -> DataFrame:
        """Send ``df`` with ``notes`` as the request metadata, and return the reply rows."""
        return load_table(
            self._spark, self.post(lambda path: save_message(df, path, n_rows, **notes))
        )

    def post(self, save_request: Callable[[str], object]) -> str:
        """Call ``save_request`` with the next request path, deliver the message, and return the reply path."""
        message_dir = next(self._messages)
        save_request(f"{message_dir}/request")
        self._deliver(message_dir)
        request, reply = (
            latest_snapshot(self._spark, f"{message_dir}/{name}")
            for name in ("request", "reply")
        )
        self.n_bytes += hadoop.size(self._spark, request.folder) + hadoop.size(
            self._spark, reply.folder
        )
        return f"{message_dir}/reply"


def _symmetric_difference(
    local_df: DataFrame, exchange: Exchange
) -> tuple[DataFrame, int, int]:
    """Return ``high, low, is_ours`` for fingerprints present at only one site, plus their local and remote counts."""
    pending_shards = local_df.sparkSession.range(1).toDF("shard")
    n_pending = 1
    n_shards = 1
    factor = 1
    results = None
    n_local = 0
    n_remote = 0
    for _ in range(_MAX_ATTEMPTS):
        remote_tables = exchange.ask(
            pending_shards, n_pending, wanted="tables", n_shards=n_shards, factor=factor
        )
        diff_df, metrics = scratch_table_with_metrics(
            difference(
                _split_shards(local_df, pending_shards, n_pending, n_shards, factor),
                remote_tables,
            ),
            n_ours="count_if(is_ours)",
            n_theirs="count_if(NOT is_ours)",
            n_unread="count(estimate)",
            load="avg(estimate)",
        )
        results = diff_df if results is None else results.union(diff_df)
        n_local = n_local + metrics["n_ours"]
        n_remote = n_remote + metrics["n_theirs"]
        n_pending = metrics["n_unread"]
        if not n_pending:
            return results.where("estimate IS NULL"), n_local, n_remote
        pending_shards = diff_df.where("estimate IS NOT NULL").select("shard")
        n_shards = n_shards * factor
        factor = max(math.ceil(metrics["load"] / COMFORTABLE_LOAD), 2)
    raise FilesetError(
        "the listings could not be told apart; one of them may hold a row twice"
    )


def _with_fingerprints(listing: DataFrame) -> DataFrame:
    sha256 = "sha256" if "sha256" in listing.columns else "string(NULL) AS sha256"
    # xxhash64 skips nulls, so include explicit null indicators.
    hash_inputs = "key, size, size IS NULL, sha256, sha256 IS NULL"
    return listing.selectExpr("key", "bigint(size) AS size", sha256).selectExpr(
        "*",
        f"xxhash64('high', {hash_inputs}) AS high",
        f"xxhash64('low', {hash_inputs}) AS low",
    )


def _split_shards(
    df: DataFrame, shards: DataFrame, n_rows: int, n_shards: int, factor: int
) -> DataFrame:
    """Split each of ``shards`` (out of ``n_shards`` total) into ``factor`` new shards and build their lookup tables."""
    if n_rows < n_shards:
        df = _filter_requested_rows(
            df.selectExpr("high", "low", f"pmod(high, {n_shards}) AS shard"),
            shards,
            n_rows,
        )
    return build_lookup_tables(df, n_shards * factor)


def _filter_requested_rows(
    df: DataFrame, request_df: DataFrame, n_rows: int
) -> DataFrame:
    """Return the rows that match a request. Small requests are broadcast to avoid shuffling the listing."""
    can_broadcast = fits_broadcast(df.sparkSession, n_rows * _REQUEST_ROW_BYTES)
    return df.join(
        broadcast(request_df) if can_broadcast else request_df,
        request_df.columns,
        "left_semi",
    )


def save_message(df: DataFrame, path: str, n_rows: int, **notes: object) -> None:
    """Save a message in a small number of files, since each file adds transfer overhead."""
    save_table(
        df.repartition(n_rows // _ROWS_PER_FILE + 1),
        path,
        notes={"n_rows": n_rows, **notes},
    )
