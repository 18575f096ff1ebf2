"""Append-only change log for streaming jobs: each micro-batch writes its changed rows as plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from spark_filesets import hadoop


@dataclass(frozen=True)
class ChangeLog:
    """A log whose rows hold the full value for their ``key``, so a replayed batch only adds harmless duplicates."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.selectExpr(
            *StructType.fromDDL(self.schema).names, f"{batch_id}L AS batch"
        )
        batch_df.write.mode("append").parquet(self.path)

    def history(self) -> DataFrame:
        """Return all appended rows, with their ``batch`` ID."""
        schema = f"{self.schema}, batch bigint"
        if not hadoop.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(hadoop.literal(self.path))

    def current(self) -> DataFrame:
        return self.latest(self.history())

    def latest(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row per key, by batch ID, from all or part of the :meth:`history`."""
        latest_row = max_by(struct(*StructType.fromDDL(self.schema).names), "batch")
        return (
            history_df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        )
