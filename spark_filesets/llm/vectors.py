"""Helpers for working with embeddings as Spark rows and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spark_filesets.llm.documents import deduplicate_by_id


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id, embedding`` as ``id, vector``, deduplicate by id, and keep only fully finite vectors."""
    return deduplicate_by_id(
        df.selectExpr("bigint(vec_id) AS id", "embedding AS vector"), "id"
    ).where("forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padding those shorter than ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))
