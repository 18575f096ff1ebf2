"""Base class and file source for streaming jobs. Each job stores its checkpoint and tables in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spark_filesets.session import session_settings
from spark_filesets.sources.snapshots import Location, save_table
from spark_filesets.sources.tables import SCHEMAS
from spark_filesets.streaming.changes import ChangeLog

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides these settings.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession, path: Location, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the schema of the given input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(path))
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``job_dir`` and resumes from there on restart.

    Without a trigger ``interval``, such as ``"1 minute"``, it processes all available data and then stops.
    ``partitions`` overrides the session's shuffle partition count, which Spark pins when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: Location,
        *,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        self._spark = spark
        self._job_dir = job_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._settings = {
            name: value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(partitions)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch, computed from the change logs."""

    def publish(self) -> DataFrame:
        """Materialize :meth:`result` as the ``result`` table in the job directory, for frequent reads."""
        return save_table(self.result(), f"{self._job_dir}/result")

    def _log(self, name: str, schema: str, key: Sequence[str]) -> ChangeLog:
        return ChangeLog(self._spark, f"{self._job_dir}/{name}", schema, key)

    def _start(
        self, stream_df: DataFrame, handle_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        # A streaming query snapshots the session configuration when it starts.
        with session_settings(self._spark, self._settings):
            return (
                stream_df.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self._job_dir}/progress")
                .trigger(**self._trigger)
                .foreachBatch(handle_batch)
                .start()
            )
