"""Vectors in columns: which can be computed with, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_grid(rows: DataFrame, vector_col: str, steps: int, offset: int = 0) -> DataFrame:
    """The rows with a usable vector, which becomes whole numbers ``x``: floor(steps * entry) + offset.

    Vectors are left out if they are null or empty, if they hold a null, an entry that isn't
    finite or one too large for exact whole numbers, or if their length isn't the most
    frequent one (of equally frequent ones, the longest).
    """
    limit = 2**50 / steps
    vector = F.col(vector_col).cast("array<double>")
    fine = rows.where(F.size(vector) > 0).where(F.forall(vector, lambda c: F.coalesce(F.abs(c) < limit, F.lit(False))))
    lengths = fine.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fine.where(F.size(vector) == (lengths["length"] if lengths else 0)).withColumn("x", F.transform(vector, lambda c: F.floor(c * steps) + F.lit(offset).cast("long")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as a matrix of 64-bit integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
