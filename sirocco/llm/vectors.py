"""Vectors as rows of a table and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` for the vectors that are neither null nor empty and have only finite components.

    Where widths differ, only vectors of the commonest one stay, of equally common ones the smallest.
    """
    v = F.col(vector).cast("array<double>")
    good = (vectors.select(F.col(key).cast("long").alias("id"), v.alias("v"))
            .where((F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    common = good.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    return good.where(F.size("v") == (common["width"] if common else 0))


def matrix_of(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)
