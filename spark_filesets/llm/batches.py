"""Helpers for passing texts and grouped rows to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spark_filesets.session import ship_package

# Vectorised text processing needs many times the input size in memory, so slice batches to about this many bytes.
SLICE_BYTES = 1 << 20

_OFF_HEAP_SETTINGS = {
    # Several copies of a batch are in memory at once, so Spark's 64 MiB default uses a few hundred MB per core.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # On a mounted file system, each vectored read thread keeps a buffer as large as a row group's text data.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_OUTPUT_BYTES = 1 << 20
_OUTPUT_PARTS = 1024

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str = "text") -> Column:
    """Normalise a text column for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and apply settings that limit off-heap memory, unless already configured.

    The settings must persist after this call because Spark reads them at execution time.
    """
    ship_package(spark)
    for name, value in _OFF_HEAP_SETTINGS.items():
        if not (
            spark.conf.get(name, None) or spark.conf.get(f"spark.hadoop.{name}", None)
        ):
            spark.conf.set(name, value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's non-empty batches through ``func``, which yields columns matching ``schema``."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for columns in func(filter(len, batches)):
            buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
            n_bytes += buffer[-1].nbytes
            if n_bytes >= _OUTPUT_BYTES or len(buffer) == _OUTPUT_PARTS:
                yield pa.concat_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def flat_map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    result_ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Map each full ``text`` to zero or more rows with ``keep_cols`` and the columns defined in ``result_ddl``.

    ``func`` takes an array of texts and returns the source text index of each output row, followed by the
    result columns. A result column replaces a passthrough column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_names = [
        name for name in keep_cols if name.lower() not in result_schema.names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_batch(batch, "text"):
                source_indices, columns = func(chunk["text"])
                yield [
                    *(values.take(source_indices) for values in chunk.columns[1:]),
                    *columns,
                ]

    passthrough_cols = (
        column(name).alias(f"kept_{index}")
        for index, name in enumerate(passthrough_names)
    )
    schema = StructType(
        [docs_df.schema[name] for name in passthrough_names] + result_schema.fields
    )
    return map_batches(
        docs_df.select(clean_text_column().alias("text"), *passthrough_cols),
        process_partition,
        schema,
    )


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like :func:`flat_map_texts`, but ``func`` returns result columns with one value per text."""
    return flat_map_texts(
        docs_df,
        lambda texts: (np.arange(len(texts)), func(texts)),
        result_ddl,
        keep_cols,
    )


def slice_batch(
    batch: pa.RecordBatch, col_name: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices whose ``col_name`` values, excluding the last, fit in ``n_bytes``."""
    sizes = pc.binary_length(batch[col_name]).to_numpy().astype(np.int64)
    for start, stop in runs((np.cumsum(sizes) - sizes) // n_bytes):
        yield batch.slice(start, stop - start)


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of consecutive rows with equal ``keys``."""
    boundaries = (
        np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
    )
    return itertools.pairwise(
        [0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else []
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``func`` to each group. The caller must bound group size.

    Multiple groups are sent to Python in one batch, which is more efficient than ``applyInArrow`` for tiny groups.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, stop in runs(*key_arrays):
                yield tuple(array[start] for array in key_arrays), batch.slice(
                    start, stop - start
                )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in itertools.groupby(
            split_by_key(batches), key=lambda item: item[0]
        ):
            yield from func(pa.concat_batches([batch for _, batch in group]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )
