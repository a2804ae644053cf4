"""Vectors that can be computed with, as columns and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str,
                   size: int | None = None) -> tuple[DataFrame, int]:
    """(id, vector) of all rows with a usable vector, as doubles, and the vectors' length.

    A vector is usable if all its entries are finite and its length is ``size``, by
    default the most common length (of equally common ones the largest). The length
    is 0 if no row has one.
    """
    vector = F.transform(vector_col, lambda c: c.cast("double"))
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    rows = rows.filter((F.size("vector") > 0) & finite)
    if size is None:
        lengths = rows.groupBy(F.size("vector").alias("size")).count()
        common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
        size = common["size"] if common else 0
    return rows.filter(F.size("vector") == size), size


def matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, size)
