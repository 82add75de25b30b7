"""Embeddings as integer vectors, and numpy arrays over their Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, vec_id: str, vector: str, scale: int, limit: int) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``scale``, rounded down.

    Rows without vector, or with a component that is null, not a number or beyond
    ``limit`` after scaling, are left out."""
    v = F.col(vector)

    def usable(c: Column) -> Column:  # NaN is greater than any number
        return c.isNotNull() & (F.abs(c.cast("double")) < limit / scale)

    return (vectors.where(v.isNotNull() & F.forall(v, usable))
            .select(F.col(vec_id).alias("vec_id"),
                    F.transform(v, lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("x")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The arrays of a column, all of one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def arrays(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))
