"""Joins against small tables, broadcast only after their size is checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side that is expected to be small.

    The small side (usually an aggregate with one row per group) is computed
    first. When it has at most ``max_rows`` rows it is rebuilt from those rows
    and broadcast, so ``big`` is not shuffled; otherwise the join falls back to
    a regular shuffle join on the keys.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        local = big.sparkSession.createDataFrame(rows, small.schema)
        return big.join(F.broadcast(local), on, how)
    return big.join(small, on, how)
