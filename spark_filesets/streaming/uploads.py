"""Write a stream of uploads to files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from spark_filesets.functions import keys
from spark_filesets.functions.tasks import task_count, total_cost, map_rows
from spark_filesets.session import ship_package
from spark_filesets.sources.roots import resolve_job_dir
from spark_filesets.sources.stores import Root, Store, open_store
from spark_filesets.streaming.changes import ChangeLog
from spark_filesets.streaming.job import StreamJob
from spark_filesets.workspace import checkpoint, checkpoint_measuring, scratch_table


class UploadWriter(StreamJob):
    """Write the content with the highest ``upload_id`` to each key, regardless of arrival order.

    Spark's state store holds one row per path, with its latest upload and whether any key is nested under it. A batch
    writes only uploads that are the latest for their key, so an interrupted batch is safe to replay. Directories take
    precedence: an upload to a key with descendants is dropped, and a file that conflicts with a later upload's path is
    deleted, but only if its write receipts show that this same process created it and no other writer modified it.
    Any other file is kept, and the later upload is quarantined as ``blocked``.
    """

    @cached_property
    def _writes(self) -> ChangeLog:
        return self._log(
            "writes",
            "key string, upload_id bigint, found string, receipt string",
            ["key"],
        )

    @cached_property
    def _quarantine(self) -> ChangeLog:
        return self._log(
            "quarantine", "upload_id bigint, key string, problem string", ["upload_id"]
        )

    def start(self, uploads: DataFrame, root: Root) -> StreamingQuery:
        store = open_store(root)
        resolve_job_dir(self._spark, self._job_dir, store)
        ship_package(self._spark)
        is_valid_key = keys.is_valid() & keys.is_valid_filesystem_key()
        reject_reason = when(~is_valid_key, "invalid_key").when(
            isnull("content"), "null_content"
        )
        validated = uploads.select(
            "upload_id", "key", "content", "mtime_ms", reject_reason.alias("problem")
        )
        combined = validated.unionByName(
            _path_states(validated.where("problem IS NULL")), allowMissingColumns=True
        )
        return self._start(
            combined,
            lambda batch, batch_id: self._write(scratch_table(batch), batch_id, store),
        )

    def result(self) -> DataFrame:
        """Return ``key, upload_id`` for every file the job has written."""
        return (
            self._writes.current()
            .where("upload_id IS NOT NULL")
            .select("key", "upload_id")
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.current()

    def _write(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        """Write one micro-batch, which contains the uploads and the updated state of each affected path."""

        def write_file(
            key: str, content: bytes, mtime_ms: int | None
        ) -> tuple[bool, str | None]:
            try:
                store.write(key, [content], mtime_ms)
            except (IsADirectoryError, NotADirectoryError):
                return True, None
            return False, store.receipt(key)

        states = batch.where("newest IS NOT NULL").selectExpr(
            "key", "newest AS upload_id", "is_directory", "size"
        )
        repartitioned = states.repartition(task_count(self._spark))
        states, metrics = checkpoint_measuring(
            map_rows(
                repartitioned,
                lambda key: (store.receipt(key),),
                ["key"],
                "found string",
                store.threads,
            ),
            cost=total_cost("size"),
            in_the_way="count_if(is_directory AND found IS NOT NULL)",
        )
        if metrics["in_the_way"]:
            self._take_back(states.where("is_directory"), store)
        join_keys = ["key", "upload_id"]
        n_tasks = task_count(self._spark, metrics["cost"])
        contents = batch.where("problem IS NULL AND upload_id IS NOT NULL").select(
            *join_keys, "content", "mtime_ms"
        )
        latest = (
            states.where("NOT is_directory")
            .hint("shuffle_hash")
            .join(contents.dropDuplicates(join_keys), join_keys)
        )
        input_cols = ["key", "content", "mtime_ms"]
        result_schema = "blocked boolean, receipt string"
        results = checkpoint(
            map_rows(
                latest.repartition(n_tasks, "key"),
                write_file,
                input_cols,
                result_schema,
                store.threads,
                drop=["content"],
            )
        )
        rejected = batch.where("problem IS NOT NULL").select(
            "upload_id", "key", "problem"
        )
        blocked = results.where("blocked").selectExpr(
            "upload_id", "key", "'blocked' AS problem"
        )
        self._quarantine.append(blocked.union(rejected), batch_id)
        tombstones = states.where("is_directory").select("key")
        self._writes.append(
            results.where("NOT blocked").unionByName(
                tombstones, allowMissingColumns=True
            ),
            batch_id,
        )

    def _take_back(self, conflicts: DataFrame, store: Store) -> None:
        """Delete conflicting files that this job created and that no other writer modified between its writes."""

        def delete_file(key: str, receipt: str) -> tuple[bool]:
            store.take_back(key, receipt)
            return (True,)

        is_owned = "bool_or(found IS NULL) AND size(array_except(collect_set(found), collect_set(receipt))) = 0"
        owned_files = (
            self._writes.history()
            .where(col("receipt").startswith(f"{store.run}:"))
            .join(conflicts, "key", "left_semi")
            .groupBy("key")
            .agg(
                expr(f"{is_owned} AS is_own"), collect_set("receipt").alias("receipts")
            )
            .where("is_own")
            .select("key", explode("receipts").alias("receipt"))
        )
        checkpoint(
            map_rows(owned_files, delete_file, ["key", "receipt"], "tried boolean")
        )


def _path_states(valid_uploads: DataFrame) -> DataFrame:
    """Return ``key, newest, size, is_directory`` for each upload key and its ancestor directories."""
    is_upload_key = "length(path) > length(upload_key)"
    return (
        valid_uploads.selectExpr(
            "upload_id", "key AS upload_key", "bigint(length(content)) AS size"
        )
        .withColumn("path", explode(keys.ancestors("concat(upload_key, '/')")))
        .groupBy(expr("substring(path, 1, length(path) - 1) AS key"))
        .agg(
            expr(f"max(if({is_upload_key}, upload_id, NULL)) AS newest"),
            expr(f"max(if({is_upload_key}, size, 0)) AS size"),
            expr(f"NOT bool_and({is_upload_key}) AS is_directory"),
        )
    )
