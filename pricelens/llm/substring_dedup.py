"""Removal of long word passages that an earlier document already has.

Documents are recompressed: runs of one word and then neighbouring pairs get
names that depend on their content alone, so equal passages get equal names
inside, wherever they stand. Each 13-word window picks one named symbol whose
surroundings lie inside the window; equal windows pick equal symbols. Symbols
that several documents share reveal possible repeats, and only there are whole
windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.words import gram_hashes, mix, split_words, text_slices
from pricelens.session import materialize

WINDOW = 13
# So many adjacent symbols make up what windows pick: more are rarer by chance.
ADJACENT = 4
_BASE = np.uint64(0xD6E8FEB86659FD93)
MESSAGE = "bucket int, known boolean, keys binary, ids binary, counts binary"


def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _BASE + b)


def recompress(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, starts and ends of the symbols after naming word runs and then pairs.

    A pair is two neighbouring runs, the first of a word in the left half of
    the alphabet (odd hash), the second in the right half. A symbol is settled
    by its own words and one word on either side.
    """
    edge = np.zeros(len(words) + 1, bool)
    edge[first] = True
    starts = np.flatnonzero(edge[:-1] | (np.diff(words, prepend=words[:1]) != 0))
    ends = np.append(starts[1:], len(words))
    names = _named(words[starts], (ends - starts).astype(np.uint64))
    left = (words[starts] & np.uint64(1)).astype(bool)
    second = np.zeros(len(starts), bool)
    second[1:] = left[:-1] & ~left[1:] & ~edge[starts[1:]]
    head = np.flatnonzero(~second)
    tail = np.append(head[1:], len(starts)) - 1
    merged = np.where(tail > head, _named(names[head], names[tail]), names[head])
    return merged, starts[head], ends[tail]


def window_symbols(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every window start, the smallest settled name of four adjacent symbols inside.

    A window without one (long runs of a word) picks its own hash instead.
    """
    windows = gram_hashes(words, WINDOW)
    n = len(windows)
    names, starts, ends = recompress(words, first)
    last = ADJACENT - 1
    if not n or len(names) <= last:
        return windows
    groups = names[:-last]
    for k in range(1, ADJACENT):
        groups = _named(groups, names[k:len(names) - last + k])
    # Symbols low[i]:high[i] lie, with a word to spare on each side, in window i.
    low = np.cumsum(np.bincount(starts[:-last], minlength=n + 1))[:n]
    high = np.cumsum(np.bincount(ends[last:], minlength=n + WINDOW))[WINDOW - 1:][:n]
    count = high - low
    chosen = windows.copy()
    level, least = 1, groups
    while True:
        here = np.flatnonzero((count >= level) & (count < 2 * level))
        if len(here):
            chosen[here] = np.minimum(least[low[here]], least[high[here] - level])
        if level * 2 > WINDOW or len(least) <= level:
            return chosen
        least = np.minimum(least[:-level], least[level:])
        level *= 2


def _slices(batches: Iterator[pa.RecordBatch]):
    """(ids, window hashes, start flags, words) of document slices."""
    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False)
        for row, part in text_slices(batch["text"]):
            words = split_words(part)
            yield batch, row, ids[row:row + len(part)], words


def _owners(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie inside one document, and that document's number."""
    sizes = np.maximum(np.diff(first) - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first[owner] + within, owner


def _messages(keys: np.ndarray, ids: np.ndarray, bits: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """Pack (key, id) rows into one message for each range of keys.

    Keys that several documents of the slice share are settled here, and only
    the smallest id travels on, so a very common key gives one row a slice.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[fresh], ids[fresh]
    start = np.ones(len(keys), bool)
    start[1:] = keys[1:] != keys[:-1]
    known = ~start
    if not later_only:
        known[:-1] |= ~start[1:]
    for chosen, settled in ((np.flatnonzero(start), False), (np.flatnonzero(known), True)):
        if not len(chosen):
            continue
        k, i = keys[chosen], ids[chosen]
        bucket = (k >> np.uint64(64 - bits)).astype(np.int32)
        order = np.lexsort((i, bucket))
        k, i, bucket = k[order], i[order], bucket[order]
        runs = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (i[1:] != i[:-1])))
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        counts = np.diff(runs, append=len(k)).astype(np.int32)
        at = np.searchsorted(runs, np.append(cuts, len(k)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.array(np.full(len(cuts), settled)),
             _binary(k, np.append(cuts, len(k))), _binary(i[runs], at), _binary(counts, at)],
            ["bucket", "known", "keys", "ids", "counts"])


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _shared(messages: DataFrame, later_only: bool) -> DataFrame:
    """(id, keys) of the keys that another document has too; later_only: a smaller id."""
    def settle(rows: list[dict]) -> pa.RecordBatch | None:
        keys, ids = [], []
        for known in (True, False):
            own = [r for r in rows if r["known"] is known]
            k = np.frombuffer(b"".join(r["keys"] for r in own), np.uint64)
            i = np.repeat(np.frombuffer(b"".join(r["ids"] for r in own), np.int64),
                          np.frombuffer(b"".join(r["counts"] for r in own), np.int32))
            if not known and len(k):
                order = np.lexsort((i, k))
                k, i = k[order], i[order]
                starts = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
                sizes = np.diff(starts, append=len(k))
                least = np.repeat(i[starts], sizes)
                most = np.repeat(i[starts + sizes - 1], sizes)
                chosen = i > least if later_only else most > least
                k, i = k[chosen], i[chosen]
            keys.append(k)
            ids.append(i)
        k, i = np.concatenate(keys), np.concatenate(ids)
        if not len(k):
            return None
        order = np.argsort(i, kind="stable")
        k, i = k[order], i[order]
        cuts = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(i[cuts]), _binary(k, np.append(cuts, len(k)))],
                                          ["id", "keys"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["bucket"] != row["bucket"]:
                    if (found := settle(held)) is not None:
                        yield found
                    held = []
                held.append(row)
        if held and (found := settle(held)) is not None:
            yield found

    found = (messages.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(work, "id bigint, keys binary"))
    return found.groupBy("id").agg(F.collect_list("keys").alias("keys"))


@F.arrow_udf(T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType())
             .add("kept", T.StringType()))
def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """Word counts and the text left when every window with a listed hash is removed."""
    totals, removed, kept = [], [], []
    for row, part in text_slices(texts):
        words = split_words(part)
        windows = gram_hashes(words.hashes, WINDOW)
        bounds = words.first.tolist()
        for text, listed, a, b in zip(part, keys[row:row + len(part)], bounds, bounds[1:]):
            pieces = text.as_py().encode().split()
            gone = np.zeros(b - a + 1, np.int64)
            if listed.is_valid and b - a >= WINDOW:
                hits = np.flatnonzero(np.isin(windows[a:b - WINDOW + 1], np.frombuffer(
                    b"".join(listed.as_py()), np.uint64)))
                np.add.at(gone, hits, 1)
                np.add.at(gone, hits + WINDOW, -1)
            stays = np.cumsum(gone)[:-1] == 0
            totals.append(b - a)
            removed.append(b - a - int(stays.sum()))
            if removed[-1]:
                pieces = [pieces[k] for k in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(pieces).decode())
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


# Otherwise a filter on the result makes Spark cut every text twice, in two Python processes a task.
cut = cut.asNondeterministic()


def shortened_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that lose words, with what is left of them.

    Words are runs without ASCII white space. A word is removed when a window of
    13 consecutive words around it also starts in a document with a smaller id;
    windows are judged on the input. Returns (id_col, n_words, n_removed, kept),
    kept being the remaining words joined by one space. Null texts have no
    words. Rows with the same id count as one document; one of them is returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bits = (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, words in _slices(batches):
            at, owner = _owners(words.first)
            if len(at):
                keys = window_symbols(words.hashes, words.first)[at]
                fresh = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
                yield from _messages(keys[fresh], ids[owner[fresh]], bits, False)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, ids, words in _slices(batches):
            at, owner = _owners(words.first)
            if not len(at):
                continue
            keys = window_symbols(words.hashes, words.first)[at]
            starts = np.searchsorted(owner, np.arange(len(ids) + 1))
            shared = np.zeros(len(at), bool)
            for d, listed in enumerate(batch["keys"][row:row + len(ids)].to_pylist()):
                a, b = starts[d], starts[d + 1]
                shared[a:b] = np.isin(keys[a:b], np.frombuffer(b"".join(listed), np.uint64))
            if shared.any():
                hashes = gram_hashes(words.hashes, WINDOW)[at[shared]]
                yield from _messages(hashes, ids[owner[shared]], bits, True)

    # Both passes over the suspects read the same shuffled texts.
    suspects = docs.join(materialize(_shared(docs.mapInArrow(symbols, MESSAGE), False)), "id")
    repeats = _shared(suspects.mapInArrow(windows, MESSAGE), True)
    left = (suspects.select("id", "text").dropDuplicates(["id"]).join(repeats, "id")
            .select(F.col("id").alias(id_col), cut("text", "keys").alias("c")))
    return left.select(id_col, "c.*").filter("n_removed > 0")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same documents and columns, without passages that earlier documents have.

    See :func:`shortened_documents`. Texts that lose nothing stay as they are, null
    ones included. Other columns may have any names and are not changed.
    """
    short = shortened_documents(docs, id_col, text_col).select(F.col(id_col).alias("id"), "kept")
    # The whole row travels as one column, so no name in it can clash.
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("row")).join(short, "id", "left")
    text = F.coalesce("kept", F.col("row")[text_col]).alias(text_col)
    return rows.select(*[text if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
