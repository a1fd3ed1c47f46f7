"""Embedding vectors in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(name: str) -> Column:
    """Whether a vector is there and has only finite components."""
    largest = F.lit(float(np.finfo(np.float64).max))
    finite = F.forall(name, lambda x: F.coalesce(x.cast("double").between(-largest, largest), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
