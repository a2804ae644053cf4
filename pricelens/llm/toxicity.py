"""Toxicity scores by weak supervision.

Many voters (lists of insults, lists of mined word beginnings, and patterns of
abuse) each say "toxic" or abstain. A generative model of their votes over all
documents estimates how accurate and how correlated they are, and turns vote
patterns into posterior labels. A linear classifier trained on the posterior
labels of all documents scores every document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.sampling import sample_per_group
from pricelens.llm.words import text_slices
from pricelens.operators.joins import join_small
from pricelens.session import materialize

# Beginnings of common insults; each language's list is a voter that needs no labels.
INSULTS = {
    "en": ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting"),
    "de": ("abschaum", "arschloch", "dummkopf", "ekelhaft", "trottel", "versager", "wertlos", "widerlich"),
    "es": ("asqueros", "basura", "despreciable", "estúpid", "imbécil", "inútil", "patétic", "perdedor"),
    "fr": ("abruti", "crétin", "dégoûtant", "imbécile", "minable", "ordure", "pathétique", "stupide"),
}
# Voters that look at more than one word: abuse of the reader, orders to be silent or leave, masked swearing.
PATTERNS = (
    re.compile(r"\b(?:you|du|ihr|tú|eres|tu|vous)\b[^.!?\n]{0,24}\b(?:"
               + "|".join(w for words in INSULTS.values() for w in words) + ")", re.I),
    re.compile(r"\b(?:shut up|get lost|go to hell|halt die klappe|hau ab|cállate|vete al infierno|"
               r"ferme-la|tais-toi|va au diable)\b", re.I),
    re.compile(r"\b[^\W\d_]+[*#@$%]{2,}[^\W\d_]*"),
)
STEM_BYTES = (4, 5, 6, 8)
# A stem joins the list of its length and of the highest share it reaches.
TOXIC_SHARES = (0.85, 0.95, 0.99)
LABELLED_DOCS = 4000
# A word behind quote marks, brackets or other punctuation.
LED_WORD = re.compile(r"(?<!\S)(?:[^\w\s]|_)++([^\W_]\S*)")


def distinct_words(text: str) -> set[bytes]:
    """The words of a text, A-Z folded; one behind punctuation also without it."""
    words = set(text.encode().lower().split())
    words.update(w.encode().lower() for w in LED_WORD.findall(text))
    return words


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def stems(texts: pa.Array) -> pa.Array:
    """The distinct beginnings of a text's words, A-Z folded."""
    return pa.array([{w[:k] for w in distinct_words(t or "") for k in STEM_BYTES
                      if len(w) >= k} for t in texts.to_pylist()], pa.list_(pa.binary()))


def find_stems(labelled: DataFrame, text_col: str, toxic_col: str) -> dict[bytes, float]:
    """Word beginnings that mark toxic documents far beyond chance.

    At least 85 % of the documents with the stem must be toxic, and so many
    toxic ones in a row must be a less than one in ten million accident.
    Returns every stem with its toxic share.
    """
    rows = materialize(labelled.select(F.col(toxic_col).cast("int").alias("y"), stems(text_col).alias("s")))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not toxic or toxic == n:
        return {}
    least = np.log(1e-7) / np.log(toxic / n)
    found = (rows.select("y", F.explode("s").alias("s")).groupBy("s")
             .agg(F.sum("y").alias("y"), F.count("*").alias("n"))
             .filter((F.col("y") >= float(least)) & (F.col("y") >= TOXIC_SHARES[0] * F.col("n"))))
    return {bytes(r["s"]): r["y"] / r["n"] for r in found.collect()}


def dependency_tree(joint: np.ndarray, single: np.ndarray, mass: np.ndarray) -> list[int]:
    """For every voter, the voter that its votes depend on (-1: none).

    The pairs with the most mutual information within the classes make up a
    tree. ``joint`` (class, voter, voter) and ``single`` (class, voter) count votes.
    """
    gain = np.zeros(joint.shape[1:])
    for both, vote, total in zip(joint, single, mass):
        rest = total - vote
        for n, of_one, of_other in ((both, vote, vote), (vote[:, None] - both, vote, rest),
                                    (vote - both, rest, vote), (rest[:, None] - vote + both, rest, rest)):
            expected = np.outer(of_one, of_other) / total
            gain += n * np.log(np.maximum(n, 1e-12) / np.maximum(expected, 1e-12))
    parents = [-1] * len(gain)
    best, link = gain[0].copy(), np.zeros(len(gain), int)
    free = set(range(1, len(gain)))
    while free:
        k = max(sorted(free), key=lambda i: best[i])
        free.remove(k)
        parents[k] = int(link[k])
        nearer = gain[k] > best
        best, link = np.where(nearer, gain[k], best), np.where(nearer, k, link)
    return parents


def fit_votes(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior toxicity of every vote pattern, from how often patterns occur.

    Expectation-maximisation estimates, for both classes, how often each voter
    votes when the voter it depends on does and when that one doesn't; so voters
    that tend to vote together add little to each other. ``labels`` fixes rows
    whose class is known (-1: unknown). A voter that abstains says nothing, but the
    silence of all of them counts as a vote.
    """
    silent = ~votes.any(1)
    posterior = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        posterior = np.where(labels >= 0, labels, posterior)
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        mass, single = weights.sum(1) + 1e-9, weights @ votes
        joint = np.stack([(votes * w[:, None]).T @ votes for w in weights])
        parents = dependency_tree(joint, single, mass)
        quiet = (weights @ silent + 0.1) / (mass + 1.0)
        odds = np.log((mass[1] + 1) / (mass[0] + 1)) + silent * np.log(quiet[1] / quiet[0])
        for k, parent in enumerate(parents):
            alone = (single[:, k] + 0.1) / (mass + 1.0)
            if parent < 0:
                odds = odds + votes[:, k] * np.log(alone[1] / alone[0])
                continue
            # Rates where the parent votes or not; few cases lean on the rate over all.
            with_it = (joint[:, k, parent] + alone) / (single[:, parent] + 1.0)
            without = (single[:, k] - joint[:, k, parent] + alone) / (mass - single[:, parent] + 1.0)
            odds = odds + votes[:, k] * np.where(votes[:, parent] > 0, np.log(with_it[1] / with_it[0]),
                                                 np.log(without[1] / without[0]))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.where(labels >= 0, labels, posterior)


def fit_weights(groups: DataFrame, size: int) -> tuple[list[float], float]:
    """Weights of ``size`` signs and the intercept of a linear classifier, fitted on all rows.

    ``groups`` has the numbers of the signs found, the posterior label ``p`` and the
    number of documents ``n``.
    """
    p = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col("p")))
    sides = F.array(F.struct(F.lit(1.0).alias("label"), (p * F.col("n")).alias("weight")),
                    F.struct(F.lit(0.0).alias("label"), ((1 - p) * F.col("n")).alias("weight")))
    rows = groups.select(F.col("signs").cast("array<string>").alias("signs"), F.inline(sides))
    total = groups.agg(F.sum("n")).first()[0]
    signs = CountVectorizerModel.from_vocabulary([str(k) for k in range(size)], "signs", "features")
    model = LogisticRegression(weightCol="weight", regParam=0.1 / total, standardization=False).fit(
        signs.transform(rows.coalesce(groups.sparkSession.sparkContext.defaultParallelism)))
    return model.coefficients.toArray().tolist(), float(model.intercept)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    toxic_col: str = "toxic") -> DataFrame:
    """A toxicity score from 0 to 1 for every document.

    ``labelled`` has id, text and a 0/1 label; at most 4000 documents of each
    label are used to find voters' word stems. Votes are counted and the classifier
    is fitted over all documents. Returns (id_col, score), one row
    per input row. Only the text counts; null and empty texts get the score of
    a text without any sign of toxicity.
    """
    known = labelled.filter(F.col(toxic_col).isNotNull() & F.col(text_col).isNotNull())
    mined = find_stems(sample_per_group(known, id_col, toxic_col, LABELLED_DOCS), text_col, toxic_col)
    listed = {w.encode(): k for k, words in enumerate(INSULTS.values()) for w in words}
    terms = sorted({*mined, *listed})
    place = {t: k for k, t in enumerate(terms)}
    lengths = sorted({len(t) for t in terms})
    first = len(INSULTS) + len(PATTERNS)
    voter = [listed[t] if t in listed else
             first + len(TOXIC_SHARES) * STEM_BYTES.index(len(t)) + sum(mined[t] >= x for x in TOXIC_SHARES[1:])
             for t in terms] + [len(INSULTS) + k for k in range(len(PATTERNS))]

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def hits(texts: pa.Array) -> pa.Array:
        """Numbers of the terms that some word of the text begins with, then of the patterns in it."""
        found = []
        for _, part in text_slices(texts):
            for text in part.to_pylist():
                words = distinct_words(text)
                found.append(sorted({place[w[:k]] for k in lengths for w in words if w[:k] in place})
                             + [len(terms) + k for k, p in enumerate(PATTERNS) if p.search(text)])
        return pa.array(found, pa.list_(pa.int32()))

    votes = F.array_sort(F.array_distinct(F.transform("hits", lambda t: F.get(F.lit(voter), t))))
    given = known.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("y"))
    rows = materialize(docs.select(F.col(id_col).alias("id"), hits(F.col(text_col)).alias("hits"))
                       .withColumn("votes", votes).join(given.dropDuplicates(["id"]), "id", "left")
                       .withColumn("y", F.coalesce("y", F.lit(-1))))
    groups = materialize(rows.groupBy("hits", "votes", "y").agg(F.count("*").alias("n")))
    # One row for each set of voters, of which there are 19, whatever the number of documents.
    patterns = groups.groupBy("votes", "y").agg(F.sum("n").alias("n")).collect()
    if not patterns:
        return docs.select(id_col, F.lit(0.0).alias("score"))
    table = np.zeros((len(patterns), first + len(TOXIC_SHARES) * len(STEM_BYTES)))
    for k, row in enumerate(patterns):
        table[k, row["votes"]] = 1
    posterior = fit_votes(table, np.array([float(r["n"]) for r in patterns]),
                          np.array([r["y"] for r in patterns]))
    labels = docs.sparkSession.createDataFrame(
        [(r["votes"], r["y"], float(p)) for r, p in zip(patterns, posterior)], "votes array<int>, y int, p double")
    # A sign of its own says that there is any other.
    signs = F.when(F.size("hits") > 0, F.array_append("hits", F.lit(len(voter)))).otherwise(F.col("hits"))
    weights, base = fit_weights(join_small(groups, labels, ["votes", "y"]).select(signs.alias("signs"), "p", "n"),
                                len(voter) + 1)
    odds = F.aggregate(signs, F.lit(base), lambda a, t: a + F.get(F.lit(weights), t))
    return rows.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
