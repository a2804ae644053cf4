"""Stretches of text that repeat a short sequence of words over and over.

Every task finds the runs of its own documents with an enhanced suffix array.
Suffixes that agree on exactly p words meet at one split of an LCP interval of
depth p. If two such suffixes start p words apart, a square (a sequence of p
words, twice) stands there. Only the smaller side of a split is walked, and the
inverse suffix array tells whether the partner lies on the other side, so no
tree is built. Squares are then moved left as far as they go, which merges all
squares of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import gram_hashes, mix, text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
STEP = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def window_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the windows of 1, 2, 4, ... symbols at every position, until all differ.

    A window that the end cuts off sorts first. Each array has an extra last
    entry that equals no rank.
    """
    ranks = np.unique(symbols, return_inverse=True)[1]
    levels, width = [np.append(ranks, -1).astype(np.int32)], 1
    while ranks.max(initial=0) < len(symbols) - 1:
        follow = np.zeros(len(symbols), np.int64)
        follow[:-width] = ranks[width:] + 1
        key = ranks.astype(np.int64) * (len(symbols) + 1) + follow
        order = np.argsort(key)
        ranks = np.empty(len(symbols), np.int64)
        ranks[order] = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        levels.append(np.append(ranks, -1).astype(np.int32))
        width *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of symbols that the suffixes at ``a`` and ``b`` share."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        total += np.where(levels[level][a + total] == levels[level][b + total], 1 << level, 0)
    return total


def splits(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the interval that each LCP value splits: suffix ranks left .. right - 1.

    Of equal values the last one splits first, so every pair of suffixes is
    parted at one value only.
    """
    values = depths.tolist()
    left, right, open_at = [0] * len(values), [len(values)] * len(values), []
    for k, depth in enumerate(values):
        while open_at and values[open_at[-1]] >= depth:
            right[open_at.pop()] = k
        left[k] = open_at[-1] if open_at else 0
        open_at.append(k)
    return np.array(left, np.int64), np.array(right, np.int64)


def squares(suffixes: np.ndarray, ranks: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """(start, period) of every square that the word after it doesn't continue."""
    left, right = splits(depths)
    at = np.arange(len(depths))
    smaller_left = at - left <= right - at
    size = np.where(depths > 0, np.where(smaller_left, at - left, right - at), 0)
    ends, found, node = np.cumsum(size), [np.zeros((0, 2), np.int64)], 0
    while node < len(size):
        done = ends[node - 1] if node else 0
        stop = max(node + 1, int(np.searchsorted(ends, done + STEP, "right")))
        k = np.repeat(at[node:stop], size[node:stop])
        place = np.arange(len(k)) - np.repeat(ends[node:stop] - size[node:stop] - done, size[node:stop])
        suffix, period = suffixes[np.where(smaller_left[k], left[k], k) + place], depths[k]
        low, high = np.where(smaller_left[k], k, left[k]), np.where(smaller_left[k], right[k], k)
        for first, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            inside = (partner >= 0) & (partner < len(suffixes))
            rank = ranks[np.where(inside, partner, 0)]
            hit = inside & (rank >= low) & (rank < high)
            found.append(np.stack([first[hit], period[hit]], 1))
        node = stop
    return np.concatenate(found)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in a sequence, by start, then period."""
    if len(symbols) < MIN_WORDS:
        return np.zeros((0, 3), np.int64)
    levels = window_ranks(symbols)
    ranks = levels[-1][:-1]
    suffixes = np.empty(len(ranks), np.int64)
    suffixes[ranks] = np.arange(len(ranks))
    depths = np.append(0, common_prefixes(levels, suffixes[:-1], suffixes[1:]))
    found = squares(suffixes, ranks, depths)
    start, period = found[:, 0].copy(), found[:, 1]
    end = start + 2 * period
    for level in range(len(levels) - 1, -1, -1):  # move left while the words a period apart agree
        moved = np.maximum(start - (1 << level), 0)
        same = (start >= 1 << level) & (levels[level][moved] == levels[level][moved + period])
        start = np.where(same, moved, start)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end - start, period], 1)[order]
    # The same stretch is also found with multiples of its smallest period.
    new = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_parts(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a sequence that can hold a run, and where their symbols stood.

    A run shifted by its period overlaps itself on at least 16 words, so all of
    it is covered by 16-word windows that occur twice. A unique symbol ends
    each part.
    """
    window = -(-MIN_WORDS * (MIN_PERIODS - 1) // MIN_PERIODS)
    grams = gram_hashes(mix(symbols.view(np.uint64)), window)
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.minimum(np.flatnonzero(twice) + window + 1, len(symbols)), -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]))
    part = symbols[kept]
    last = np.flatnonzero(np.diff(kept, append=len(symbols) + 1) != 1)
    part[last] = -len(symbols) - 1 - np.arange(len(last))
    return part, kept


def document_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts of a slice of documents."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.not_equal(words, "")
    words, owner = words.filter(full), owner.filter(full).to_numpy()
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # A symbol of its own ends every document.
    symbols = np.insert(codes, first[1:], -1 - np.arange(len(texts)))
    part, kept = repeated_parts(symbols)
    runs = find_runs(part)
    place = kept[runs[:, 0]]
    doc = np.searchsorted(first[1:] + np.arange(1, len(texts) + 1), place, "right")
    runs[:, 0] = place - first[doc] - doc
    drop = np.zeros(len(words) + 1, np.int64)
    np.add.at(drop, first[doc] + runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, first[doc] + runs[:, 0] + runs[:, 1], -1)
    stay = np.cumsum(drop[:-1]) == 0
    ends = np.append(0, np.cumsum(stay))[first].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(stay))), " ")
    bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
    fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))
    return pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, fields), collapsed


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every document, and its text with each run cut to its first period.

    Words are separated by blanks, tabs and line ends. A run is a stretch of at
    least 24 words and three periods in which words one period apart are equal
    and that no neighbouring word extends; period is the smallest possible one.

    Returns (id_col, n_words, runs, collapsed), one row per input row: runs holds
    (start, length, period) by start, then period, counting words from 0;
    collapsed has the words that are left, joined by blanks. A word is left out
    if any run contains it after that run's first period. Null and blank texts
    have no words, no runs and an empty collapsed text. Rows are handled one by
    one, so repeated rows and ids change nothing; other columns are not read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(texts)), *document_runs(texts)],
                    ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(work, SCHEMA).withColumnRenamed("id", id_col)
