"""Reading columns of embedding vectors as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector is there, has entries, and every entry is a finite number."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the greater one on a tie; 0 without vectors."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    top = lengths.agg(F.max(F.struct("rows", "length")).alias("top")).first()["top"]
    return top["length"] if top else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column, all lists ``length`` long, as a float64 matrix with one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
