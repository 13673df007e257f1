"""Embedding vectors as whole numbers, so that sums, distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components are kept within this limit, far outside any embedding. Squares and products of
# vectors with up to a thousand components then fit a 64-bit integer, a hundred times over.
LIMIT = 1 << 23


def whole_vectors(vectors: DataFrame, vector: str, scale: int, *columns: Column, size: int | None = None) -> DataFrame:
    """The given columns and ``vector`` with each component x as floor(scale * x), x in double precision.

    Rows take no part whose vector is NULL, holds a NULL or non-finite component, or has another
    number of components than ``size`` (any number, if None).
    """
    values = F.col(vector).cast("array<double>")
    fit = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    if size is not None:
        fit = fit & (F.size(values) == size)
    scaled = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return vectors.filter(fit).select(*columns, scaled.alias("vector"))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """List values of one length as the rows of an integer matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
