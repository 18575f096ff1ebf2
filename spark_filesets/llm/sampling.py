"""Size-bounded sampling for model fitting and pivot selection."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Collect a deterministic, hash-based sample of up to ``max_rows`` of the ``n_rows`` rows in ``df``.

    Rows are prefiltered before the limit. Otherwise every partition would send ``max_rows`` rows to a single task.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.where(pmod(row_hash, lit(max(n_rows, 1))) < 2 * max_rows + 100)
    return candidates.orderBy(row_hash).limit(max_rows).toArrow()
