"""Document quality by co-training on two views of a page.

One classifier sees the text, the other only metadata. Over several rounds
each gives the labels it is surest of to the other; then both are calibrated
on the labelled rows and combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.linear import fit_logistic, score
from pricelens.llm.sampling import sample_per_group
from pricelens.llm.words import split_words, text_slices

SAMPLE_DOCS = 5000
ROUNDS = 5
SURE = 0.95
HASHED = 16
# Words are counted in this many cells by their hash.
WORD_CELLS = 256
# Byte classes whose shares describe a text.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n")


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Shares of byte classes, repeated words and hashed words, word length and count.

    Yields the rows of one slice of texts after another.
    """
    kind = np.full(256, len(KINDS))
    for k, chars in enumerate(KINDS):
        kind[list(chars)] = k
    for _, part in text_slices(texts):
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset:][:len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[int(ends[0]):int(ends[-1])]
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(len(part)), sizes)
        width = len(KINDS) + 1
        shares = np.bincount(owner * width + kind[data], minlength=len(part) * width).reshape(-1, width)
        words = split_words(part, True)
        counts = np.diff(words.first)
        holder = np.repeat(np.arange(len(part)), counts)
        same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (holder[1:] == holder[:-1]))
        again = np.bincount(holder, same[:len(holder)], len(part))
        cells = (words.hashes % np.uint64(WORD_CELLS)).astype(np.int64)
        used = np.bincount(holder * WORD_CELLS + cells, minlength=len(part) * WORD_CELLS).reshape(-1, WORD_CELLS)
        yield np.column_stack([
            np.sqrt(shares[:, :-1] / np.maximum(sizes, 1)[:, None]), again / np.maximum(counts, 1),
            np.log1p(sizes / np.maximum(counts, 1)), np.log1p(counts) / 10,
            np.sqrt(used / np.maximum(counts, 1)[:, None])])


@F.arrow_udf(T.BinaryType())
def text_view(texts: pa.Array) -> pa.Array:
    """The features of every text as 32-bit floats."""
    return pa.array([row.tobytes() for rows in text_features(texts) for row in rows.astype(np.float32)],
                    pa.binary())


def metadata_view(columns: dict[str, str], length: Column) -> Column:
    """Hashed one-hot values of the given columns, and the text's length."""
    cells = [F.when(F.pmod(F.xxhash64(F.lit(name), F.coalesce(F.col(c).cast("string"), F.lit(""))),
                           F.lit(HASHED)) == k, 1.0).otherwise(0.0)
             for name, c in columns.items() for k in range(HASHED)]
    return F.array(F.log1p(length.cast("double")) / 10, *cells)


def co_train(text: np.ndarray, meta: np.ndarray, labels: np.ndarray) -> tuple:
    """Weights of both views and of their combination. labels: 0, 1, or -1 for unlabelled rows."""
    known = labels >= 0
    targets = [labels.astype(float), labels.astype(float)]
    views = (text, meta)
    for _ in range(ROUNDS):
        weights = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, targets)]
        for me, other in ((0, 1), (1, 0)):
            p = score(views[me], weights[me])
            sure = ~known & ((p >= SURE) | (p <= 1 - SURE))
            targets[other] = np.where(known, labels, np.where(sure, p.round(), targets[other]))
    logits = np.column_stack([v[known] @ w[:-1] + w[-1] for v, w in zip(views, weights)])
    return (*weights, fit_logistic(np.clip(logits, -20, 20), labels[known].astype(float), 0.1))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   quality_col: str = "quality", metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Chance that a document is of good quality, for every document.

    ``labels`` has ids with a 0/1 quality; at most 5000 documents of each label
    and 5000 unlabelled ones are used for training. Returns (id_col, score), one
    row per input row. Nulls count as empty values. Without labels of both
    kinds every score is 1.
    """
    length = F.char_length(F.coalesce(text_col, F.lit("")))
    meta = metadata_view({c: c for c in metadata}, length)
    marks = labels.select(F.col(id_col).alias("id"), F.col(quality_col).cast("int").alias("y")).dropna()
    marked = (docs.select(F.col(id_col).alias("id")).join(marks.dropDuplicates(["id"]), "id", "left")
              .select("id", F.coalesce("y", F.lit(-1)).alias("y")))
    # Only ids meet the labels; the texts of the chosen documents are read where they are.
    chosen = {r["id"]: r["y"] for r in sample_per_group(marked, "id", "y", SAMPLE_DOCS).collect()}
    sample = [] if not chosen else docs.filter(F.col(id_col).isin(list(chosen))).select(
        F.col(id_col).alias("id"), text_view(text_col).alias("text"), meta.alias("meta")).collect()
    y = np.array([chosen[r["id"]] for r in sample])
    if not {0, 1} <= set(y.tolist()):
        return docs.select(id_col, F.lit(1.0).alias("score"))
    weights = co_train(np.stack([np.frombuffer(r["text"], np.float32) for r in sample]),
                       np.array([r["meta"] for r in sample]), y)

    of_text, of_meta, both = weights

    @F.arrow_udf(T.DoubleType())
    def text_logit(texts: pa.Array) -> pa.Array:
        found = [rows @ of_text[:-1] + of_text[-1] for rows in text_features(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    def bounded(logit: Column) -> Column:
        return F.greatest(F.lit(-20.0), F.least(F.lit(20.0), logit))

    meta_logit = F.aggregate(F.zip_with(meta, F.lit(of_meta[:-1].tolist()), lambda a, b: a * b),
                             F.lit(float(of_meta[-1])), lambda a, x: a + x)
    odds = bounded(text_logit(text_col)) * float(both[0]) + bounded(meta_logit) * float(both[1]) + float(both[2])
    return docs.select(id_col, (1 / (1 + F.exp(-odds))).alias("score"))
