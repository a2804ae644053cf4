"""Language identification by prediction by partial matching over bytes.

For every language, context trees of up to three preceding bytes are counted
on labelled text and then frozen. A byte never seen after a context costs an
escape and is coded in the next shorter one. The language that codes the whole
text in the fewest bits wins. Only the byte runs seen in some language are kept,
so every byte value has its own symbol and memory follows the labelled text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.sampling import sample_per_group
from pricelens.llm.words import text_slices

DOCS_PER_LANGUAGE = 600
ORDER = 3
# Cells of (byte, language) that are looked up at once.
SLICE_CELLS = 4 << 20
UNKNOWN = "und"


def codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the three before it as one number (A-Z folded), and each text's first byte.

    A text starts as if after blanks.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[int(ends[0]):int(ends[-1])]
    bounds = ends - ends[0]
    owner = np.repeat(np.arange(1, len(texts) + 1), np.diff(bounds))
    at = np.arange(len(data)) + ORDER * owner
    padded = np.full(len(data) + ORDER * len(texts), 32, np.uint32)
    padded[at] = np.where((data >= 65) & (data < 91), data + 32, data)
    total = np.zeros(len(data), np.uint32)
    for back in range(ORDER, -1, -1):
        total = total << np.uint32(8) | padded[at - back]
    return total, bounds


class Level(NamedTuple):
    """Byte runs of one length and their contexts, sorted, with bits for every language."""

    runs: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def find(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the asked numbers among the sorted known ones, and which are there."""
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return at, known[at] == asked


def code_lengths(levels: list[Level], found: np.ndarray) -> np.ndarray:
    """Bits of every byte after its context, a column for each language."""
    if not levels:
        return np.full((len(found), 1), 8, np.float32)
    level = levels[-1]
    found = found & np.uint32((1 << 8 * len(levels)) - 1)
    at, seen = find(level.runs, found)
    bits = level.lengths[at].astype(np.float32)
    new = np.flatnonzero(~seen)
    if len(new):
        at, seen = find(level.contexts, found[new] >> np.uint32(8))
        bits[new] = code_lengths(levels[:-1], found[new]) + np.where(seen[:, None], level.escapes[at], 0)
    return bits


def count_levels(samples: list[np.ndarray]) -> list[Level]:
    """The frozen context trees of languages, from the codes of their texts."""
    counted = [np.unique(x, return_counts=True) for x in samples]
    levels: list[Level] = []
    for k in range(ORDER + 1):
        mask = np.uint32((1 << 8 * (k + 1)) - 1)
        runs = np.unique(np.concatenate([np.unique(x & mask) for x, _ in counted]))
        if not len(runs):
            break
        contexts, context = np.unique(runs >> np.uint32(8), return_inverse=True)
        lengths = np.zeros((len(runs), len(samples)), np.float16)
        escapes = np.zeros((len(contexts), len(samples)), np.float16)
        shorter = code_lengths(levels, runs)
        for lang, (x, n) in enumerate(counted):
            n = np.bincount(np.searchsorted(runs, x & mask), n, len(runs))
            kinds = np.bincount(context, n > 0, len(contexts))
            total = np.bincount(context, n, len(contexts)) + kinds
            escape = np.where(total > 0, np.log2(np.maximum(total, 1) / np.maximum(kinds, 1)), 0)
            escapes[:, lang] = escape
            lengths[:, lang] = np.where(n > 0, np.log2(np.maximum(total, 1)[context] / np.maximum(n, 1)),
                                        escape[context] + shorter[:, min(lang, shorter.shape[1] - 1)])
        levels.append(Level(runs, lengths, contexts, escapes))
    return levels


class LanguageModel:
    """Frozen context trees of every language, as a column function."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.levels = count_levels([np.concatenate([codes(part)[0] for _, part in text_slices(
            pa.array(samples[x], pa.string()))]) for x in self.languages]) if samples else []

    def predict(self, text: Column, spark) -> Column:
        """struct<lang, score>: score is the posterior of equally likely languages."""
        shared = spark.sparkContext.broadcast((self.languages, [tuple(x) for x in self.levels]))

        @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
        def guess(texts: pa.Array) -> pa.Array:
            languages, levels = shared.value
            levels = [Level(*x) for x in levels]
            names, scores = [], []
            for _, part in text_slices(texts, max(SLICE_CELLS // len(languages), 1)):
                found, bounds = codes(part)
                sums = np.zeros((len(part), len(languages)))
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    sums[filled] = np.add.reduceat(code_lengths(levels, found), bounds[filled], axis=0, dtype=np.float64)
                best = sums.argmin(1)
                odds = np.exp2(np.maximum(sums.min(1, keepdims=True) - sums, -60)).sum(1)
                names += [languages[k] for k in best]
                scores += (1 / odds).tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                              ["lang", "score"])

        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        lettered = F.coalesce(text, F.lit("")).rlike(r"\p{L}")
        return F.when(lettered, guess(text)).otherwise(
            F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang") -> LanguageModel:
    """Fit on at most 600 whole documents of every language.

    Rows without a language or text are left out. Without any labelled row the
    model answers ``und``.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    samples: dict[str, list[str]] = {}
    for text, lang in sample_per_group(rows, id_col, lang_col, DOCS_PER_LANGUAGE).select(
            text_col, lang_col).toLocalIterator():
        samples.setdefault(lang, []).append(text)
    return LanguageModel(samples)
