"""Write a DataFrame's rows as files using an all-or-nothing commit protocol.

Tasks first write every object to a staging root, with a separate directory per task attempt. Spark passes one
successful attempt per task to the data source's ``commit``, which records them in a single decision file. Writing that
file is the commit point. A failure before it deletes the staged files and leaves the root unchanged. After it, tasks
move the committed attempts' files to their final keys, and :func:`resume_put` can always complete that step.

Readers of the root may see partial output while files are being moved. Readers that need the complete set should
wait for the job's report.
"""

from __future__ import annotations

import errno
import json
import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from spark_filesets.errors import FilesetError, RootError, UnsafeChangeError
from spark_filesets.functions.tasks import (
    map_partitions,
    spread,
    task_count,
    total_cost,
    map_rows,
)
from spark_filesets.operators.report import (
    DONE,
    OUTCOME_SCHEMA,
    PLANNED,
    Outcome,
    reporting_errors,
    save_report,
)
from spark_filesets.operators.transfer import put
from spark_filesets.session import register_source
from spark_filesets.sources.listing import list_roots
from spark_filesets.sources.roots import resolve_job_dir, open_store_pair
from spark_filesets.sources.snapshots import (
    Location,
    load_table,
    save_table,
    table_exists,
)
from spark_filesets.sources.stores import Root, Store, open_store, staging_root
from spark_filesets.workspace import checkpoint

_DECISION_FILE = "committed.json"
_FILES_PER_FOLDER = 1000


def put_atomically(
    df: DataFrame,
    root: Root,
    job_dir: Location | None = None,
    *,
    overwrite: bool = False,
    staging: Root | None = None,
) -> DataFrame:
    """Write each row's ``content`` to its ``key`` like ``put``, but publish only if every write succeeds.

    The job is rejected if any key is blocked, or already exists and ``overwrite`` is not set. Files are staged in a new
    directory under ``staging`` (default: ``job_dir``), then renamed if they are on the root's file system and copied
    otherwise. The ``commit`` table, with one row per key, is saved in ``job_dir``, which can be used for only one
    successful job. Returns the report; use :func:`resume_put` to retry its ``failed`` rows.
    """
    spark, store = df.sparkSession, open_store(root)
    job_path = resolve_job_dir(spark, job_dir, store)
    job_store = open_store(job_path)
    if job_store.find(_DECISION_FILE):
        raise FilesetError(
            f"the job in {job_path} has been committed; resume it, or name another folder"
        )
    plan = put(df, store, overwrite=overwrite, dry_run=True)
    conflict_sql = f"min(if(status = '{PLANNED}', NULL, concat(key, ': ', coalesce(error, 'exists'))))"
    cost, conflict = plan.selectExpr(total_cost("bytes"), conflict_sql).first()
    if conflict:
        raise UnsafeChangeError(
            f"nothing was changed, because not every row can be written; {conflict}"
        )
    if store.holds(open_store(staging or job_store).uri):
        raise RootError(f"files must be staged outside the root {store.uri}")
    staging_store = staging_root(spark, staging or job_store)
    mtime_sql = "bigint(mtime_ms)" if "mtime_ms" in df.columns else "bigint(NULL)"
    contents = df.selectExpr(
        "key", "binary(content) AS content", f"{mtime_sql} AS mtime_ms"
    )
    writer = _StagingWriter(
        staging_store.for_drafts(),
        job_store,
        store.uri,
        f"closed-{secrets.token_hex(8)}",
    )
    sink = register_source(spark, _Sink, stager=writer)
    try:
        contents.repartition(task_count(spark, cost), "key").write.format(sink).mode(
            "append"
        ).save()
    finally:
        if not job_store.find(_DECISION_FILE):
            _remove_files(list_roots(spark, [staging_store])[0], staging_store)
    commit_table = _build_commit_table(spark, job_path, staging_store)
    _remove_files(
        list_roots(spark, [staging_store])[0].join(
            commit_table.selectExpr("staged AS key"), "key", "left_anti"
        ),
        staging_store,
    )
    return _publish(commit_table, staging_store, store, job_path)


def resume_put(spark: SparkSession, root: Root, job_dir: Location) -> DataFrame:
    """Publish a committed job's remaining files and return the same report as an uninterrupted run.

    Staged files that must be copied rather than renamed are left in place for their owner to expire.
    """
    store = open_store(root)
    job_path = resolve_job_dir(spark, job_dir, store)
    if (
        not open_store(job_path).find(_DECISION_FILE)
        or _read_decision(job_path)["root"] != store.uri
    ):
        raise RootError(f"{job_dir} holds no committed job for {store.uri}")
    staging_store, store = open_store_pair(_read_decision(job_path)["staging"], store)
    return _publish(
        _build_commit_table(spark, job_path, staging_store),
        staging_store,
        store,
        job_path,
    )


@dataclass
class _TaskAttempt(WriterCommitMessage):
    index: str


@dataclass
class _StagingWriter(DataSourceArrowWriter):
    """Stage each task attempt's files. ``closed`` is the key of the marker written to ``job`` on commit or abort."""

    staged: Store
    job: Store
    root: str
    closed: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> _TaskAttempt:
        attempt_id, index = secrets.token_hex(8), []
        for batch in batches:
            for key, content, mtime_ms in zip(*batch.columns):
                staged_key = (
                    f"{attempt_id}/{len(index) // _FILES_PER_FOLDER}/{len(index)}"
                )
                index.append(
                    (
                        key.as_py(),
                        staged_key,
                        self._stage(staged_key, content.as_py(), mtime_ms.as_py()),
                    )
                )
        self._stage(f"{attempt_id}/index", json.dumps(index).encode(), None)
        return _TaskAttempt(f"{attempt_id}/index")

    def commit(self, attempts: list[_TaskAttempt]) -> None:
        decision = {
            "root": self.root,
            "staging": self.staged.uri,
            "indexes": [attempt.index for attempt in attempts],
        }
        self.job.write(_DECISION_FILE, [json.dumps(decision).encode()])
        self.job.write(self.closed, [])

    def abort(self, attempts: list[_TaskAttempt | None]) -> None:
        self.job.write(self.closed, [])

    def _stage(self, staged_key: str, content: bytes, mtime_ms: int | None) -> int:
        """Stage one file. A task that outlives its job must delete the file, as cleanup may have already run."""
        size = self.staged.write(staged_key, [content], mtime_ms)
        if self.job.find(self.closed):
            self.staged.remove(staged_key)
            raise FilesetError("the job has ended")
        return size


class _Sink(DataSource):
    stager: _StagingWriter

    def writer(self, schema: object, overwrite: bool) -> _StagingWriter:
        return self.stager


def _read_decision(job_path: str) -> dict:
    return json.loads(open_store(job_path).read_all(_DECISION_FILE))


def _build_commit_table(
    spark: SparkSession, job_path: str, staging_store: Store
) -> DataFrame:
    """Load the ``commit`` table (``key, staged, bytes``), or build it from the committed attempts' indexes."""
    path = f"{job_path}/commit"
    if table_exists(spark, path):
        return load_table(spark, path)

    def read_indexes(rows: Iterator[tuple]) -> Iterator[list]:
        return (
            entry
            for (index_key,) in rows
            for entry in json.loads(b"".join(staging_store.read(index_key)))
        )

    indexes = spark.createDataFrame(
        pa.table({"index": pa.array(_read_decision(job_path)["indexes"], pa.string())})
    )
    entries = map_partitions(
        indexes.repartition(task_count(spark)),
        read_indexes,
        "key string, staged string, bytes long",
    )
    return save_table(entries, path)


def _remove_files(files: DataFrame, staging_store: Store) -> None:
    def remove_file(key: str) -> tuple[bool]:
        staging_store.remove(key)
        return (True,)

    partitioned = files.select("key").repartition(task_count(files.sparkSession))
    checkpoint(
        map_rows(
            partitioned, remove_file, ["key"], "removed boolean", staging_store.threads
        )
    )


def _publish(
    commit_table: DataFrame, staging_store: Store, dst_store: Store, job_path: str
) -> DataFrame:
    can_rename = staging_store.renames_to(dst_store)

    @reporting_errors
    def publish_file(size: int, key: str, staged_key: str) -> Outcome:
        if staging_store.find(staged_key) is None:
            if dst_store.describe(key).size != size:
                raise OSError(
                    errno.ESTALE,
                    "the staged file is gone, and another is at its key",
                    key,
                )
        elif can_rename:
            staging_store.rename(staged_key, dst_store, key)
        else:
            dst_store.copy_from(staging_store, staged_key, key, keep_time=True)
            if staging_store.may_remove(staged_key):
                staging_store.remove(staged_key)
        return Outcome(DONE, size)

    partitioned = spread(commit_table, "0" if can_rename else "bytes")
    threads = max(staging_store.threads, dst_store.threads)
    published = map_rows(
        partitioned,
        publish_file,
        ["bytes", "key", "staged"],
        OUTCOME_SCHEMA,
        threads,
        drop=["staged"],
    )
    return save_report(
        published.withColumns({"dst_key": col("key"), "op": lit("put")}), job_path
    )
