"""Small pieces of Arrow batches, for tasks that make many values of every text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text in a piece.
PIECE_BYTES = 1 << 20


def pieces(batches: Iterable[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, cut so that ``text`` fills little more than ``size`` in each piece.

    A batch may hold thousands of texts. What is made of one piece can be
    handed on before the next is touched, so a task's memory depends neither
    on the batch nor on the table. Texts are never cut.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
