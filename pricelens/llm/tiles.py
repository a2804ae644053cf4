"""Comparison of rows that share a tile, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def compare_in_tiles(members: DataFrame, payload: DataFrame, compare: Callable, schema: str,
                     keep: dict | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hand every pair of rows that share a tile to ``compare`` exactly once per tile.

    ``members`` has (tile, id), ``payload`` one row per id. A tile with more than
    ``block_rows`` rows is split into blocks by a hash of the id, and each pair
    of blocks is a unit of its own, so a very large tile is spread over many
    tasks and none holds more than two blocks of it. ``compare(rows, left, right)``
    gets the unit's Arrow table and the row numbers of both blocks (the same
    array when a block meets itself) and returns an Arrow table or None. ``keep``
    names expressions over ``tile`` that the table should hold too.
    """
    sizes = members.groupBy("tile").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    units = (members.join(sizes, "tile")
             .select("tile", "id", blocks.alias("blocks"),
                     F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int").alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "block", *[c.alias(n) for n, c in (keep or {}).items()], F.xxhash64(
                         "tile", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))
    rows = units.join(payload, "id").repartition("unit").sortWithinPartitions("unit")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in rows_of_units(batches):
            if len(unit) > 1:
                block = unit["block"].to_numpy()
                left = np.flatnonzero(block == block[0])
                right = np.flatnonzero(block != block[0])
                found = compare(unit, left, right if len(right) else left)
                if found is not None and len(found):
                    yield from found.to_batches()

    return rows.mapInArrow(work, schema)


def rows_of_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, from batches sorted by unit."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        units = table["unit"].to_numpy()
        edges = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if held and held[0]["unit"][0].as_py() != units[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
