"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelward.llm.arrays import list_offsets


def all_finite(vector_col: str) -> Column:
    """Return whether every component of a vector is finite. Never true if any is null."""
    return F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < float("inf")
    )


def to_padded_matrix(
    vectors: pa.Array, dtype: type = np.float64, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
