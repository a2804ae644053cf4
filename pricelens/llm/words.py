"""Columnar word hashing: words of many documents at once, without Python strings.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Words, word runs and word sets are compared
by 64-bit hashes; two different ones collide with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of documents; document d owns words first[d]:first[d + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into (first row, rows) slices of about ``limit`` bytes.

    A text is never cut, so one longer than the limit is a slice of its own.
    Null texts become empty ones.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, texts.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words of a slice from ``text_slices``; ``lower`` folds A-Z first."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64),
                     np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[int(ends[0]):int(ends[-1])]
    bounds = ends - ends[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, first)
    spans = np.diff(starts, append=size)
    place = np.arange(starts[0], size) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = np.where(inside[starts[0]:], _BYTE[data[starts[0]:]], np.uint64(0)) * powers[place]
    return Words(mix(np.add.reduceat(values, starts - starts[0])), starts, first)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every run of ``size`` neighbouring words in the slice."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total)
