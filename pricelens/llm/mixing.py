"""Mixing of domains to target weights, with soft membership.

A classifier trained on labelled documents gives every document a chance for
each domain. Projected gradient steps then fit one nonnegative rate per
document, the times it should be read, so that the expected tokens of every
domain meet the targets. Each step is one aggregate over all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.sampling import sample_per_group, unit_hash
from pricelens.llm.words import split_words, text_slices
from pricelens.session import materialize

DOCS_PER_DOMAIN = 600
CELLS = 1 << 14
TOLERANCE = 1e-3
# Targets count as out of reach when so many steps close less than a hundredth of the gap.
STALLED_STEPS = 10


def domain_counts(texts: list[str]) -> np.ndarray:
    total = np.zeros(CELLS)
    for _, part in text_slices(pa.array(texts, pa.string())):
        total += np.bincount((split_words(part, True).hashes % np.uint64(CELLS)).astype(np.int64),
                             minlength=CELLS)
    return total


def membership(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str, text_col: str,
               domain_col: str) -> Column:
    """struct<tokens, chances>: words of a text and its chance for each domain.

    Naive Bayes over hashed words, fitted on at most 600 labelled documents of a
    domain. Evidence is tempered by the root of the length, so a mixed document
    belongs to several domains. Texts without words belong to all alike.
    """
    samples: dict[str, list[str]] = {d: [] for d in domains}
    for text, domain in sample_per_group(labelled, id_col, domain_col, DOCS_PER_DOMAIN).select(
            text_col, domain_col).toLocalIterator():
        samples[domain].append(text)
    counts = np.stack([domain_counts(samples[d]) for d in domains], 1) + 0.1
    shared = docs.sparkSession.sparkContext.broadcast(np.log(counts / counts.sum(0)).astype(np.float32))

    @F.arrow_udf(T.StructType().add("tokens", T.LongType()).add("chances", T.ArrayType(T.DoubleType())))
    def belongs(texts: pa.Array) -> pa.Array:
        logs, sizes, found = shared.value, [], []
        for _, part in text_slices(texts):
            words = split_words(part, True)
            n = np.diff(words.first)
            sums = np.zeros((len(part), logs.shape[1]))
            filled = np.flatnonzero(n)
            if len(filled):
                cells = (words.hashes % np.uint64(CELLS)).astype(np.int64)
                sums[filled] = np.add.reduceat(logs[cells], words.first[filled], axis=0)
            sums /= np.sqrt(np.maximum(n, 1))[:, None]
            odds = np.exp(sums - sums.max(1, keepdims=True))
            found.append(odds / odds.sum(1, keepdims=True))
            sizes += n.tolist()
        rows = np.concatenate(found) if found else np.zeros((0, logs.shape[1]))
        cuts = np.arange(len(rows) + 1, dtype=np.int32) * logs.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(rows.reshape(-1)))],
            ["tokens", "chances"])

    return belongs(F.col(text_col))


def tempered_weights(labelled: DataFrame, domain_col: str, power: float = 0.7) -> dict[str, float]:
    """Target weights that lift small domains: document shares to a power below one."""
    sizes = {r[0]: float(r[1]) ** power for r in labelled.groupBy(domain_col).count().collect()}
    return {d: x / sum(sizes.values()) for d, x in sizes.items()}


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None,
                 id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang") -> DataFrame:
    """How often to read every document so that domains get their target weights.

    ``labelled`` holds documents of known domain (null domains and texts are
    ignored); ``weights`` gives each domain's share of the tokens, by default
    ``tempered_weights``. Returns (id_col, tokens, rate, copies, gap), one row per
    input row. ``gap``, the same in all rows, is the largest share of its target that
    a domain misses: at most 0.001, unless no rates come nearer. Rates are scaled so that no domain shrinks; copies is the rate
    rounded up or down by a repeatable draw, and at least 1. Without any
    labelled row every rate is 1. Equal rows get equal rates.
    """
    labelled = labelled.filter(F.col(domain_col).isNotNull() & F.col(text_col).isNotNull())
    weights = weights or tempered_weights(labelled, domain_col)
    domains = sorted(weights)
    if not domains:
        return docs.select(id_col, F.size(F.split(F.coalesce(text_col, F.lit("")), r"\s+")).cast("long")
                           .alias("tokens"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), F.lit(0.0).alias("gap"))
    labelled = labelled.filter(F.col(domain_col).isin(domains))
    rows = materialize(docs.select(F.col(id_col).alias("id"), membership(
        docs, labelled, domains, id_col, text_col, domain_col).alias("m")).select("id", "m.*"))

    def totals(rate: Column) -> np.ndarray:
        sums = rows.agg(*[F.sum(rate * F.col("tokens") * F.get("chances", F.lit(k)))
                          for k in range(len(domains))]).first()
        return np.array([x or 0.0 for x in sums])

    present = totals(F.lit(1.0))
    share = np.array([weights[d] for d in domains])
    held = np.maximum(present, 1.0)
    target = share * (present[share > 0] / share[share > 0]).max() if present.any() else held
    steps: list[list[float]] = []

    def rate_after() -> Column:
        """The rate of a document after all steps so far, each cut off at zero."""
        if not steps:
            return F.lit(1.0)
        return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(
            F.lit(0.0), rate + F.aggregate(F.zip_with("chances", step, lambda p, s: p * s),
                                           F.lit(0.0), lambda a, x: a + x)))

    now, gaps = present, []
    while True:
        gaps.append(float((np.abs(now - target) / np.maximum(target, 1)).max()))
        stalled = len(gaps) > STALLED_STEPS and gaps[-1] > 0.99 * gaps[-1 - STALLED_STEPS]
        if gaps[-1] <= TOLERANCE or stalled:
            break
        steps.append(((target - now) / held).tolist())
        now = totals(rate_after())
    rate = rate_after()
    return (rows.select(F.col("id").alias(id_col), "tokens", rate.alias("rate"))
            .withColumn("copies", F.greatest(F.lit(1), F.floor(
                F.col("rate") + unit_hash(F.col(id_col))).cast("int")))
            .withColumn("gap", F.lit(gaps[-1])))
