"""Vectors of whole numbers, for searches whose scores must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers. True for empty vectors."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def scaled(vector: Column, scale: int, limit: int) -> Column:
    """The components floor(scale * x) as long integers. A magnitude above ``limit``, which
    would make later sums overflow, is an error."""
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) <= limit, value).otherwise(
            F.raise_error(F.lit(f"a vector component times {scale} exceeds {limit}")).cast("long"))

    return F.transform(vector, whole)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long integer lists as a matrix with one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)
