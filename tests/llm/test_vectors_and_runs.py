"""Whitening, neighbour search and periodic runs on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricelens.llm.neighbours import nearest_neighbours
from pricelens.llm.periodic_runs import periodic_runs
from pricelens.llm.whitening import leading_components, whiten

VECTORS = "vec_id long, embedding array<float>, label int, id string, unit int, n int, score double"
# Vectors that no operation can use; the last one has another length than the others.
ODD = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def vector_rows(spark, vectors: list):
    rows = [(i, v if v is None else [c if c is None else float(c) for c in v], i % 3, "x", 1, None, 0.5)
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def test_components_match_a_dense_decomposition():
    rng = np.random.default_rng(5)
    cube = np.vstack([np.eye(6), -np.eye(6)])  # six equal singular values
    for a in (rng.standard_normal((90, 20)), rng.standard_normal((90, 20)) * np.geomspace(9, .1, 20), cube,
              rng.standard_normal((3, 8)), np.ones((5, 3)), rng.standard_normal((9, 1))):
        a = a - a.mean(0)

        def products(short):
            left = a @ short
            return np.concatenate([a.T @ left[:, -1], left.T @ left[:, -1]])

        values, vectors = leading_components(products, a.shape[1], (a ** 2).sum(), min(4, a.shape[1]))
        expected = np.linalg.svd(a, compute_uv=False)[:4]
        expected = expected[expected > 1e-9]
        assert values == pytest.approx(expected, abs=1e-11)
        assert vectors.T @ a.T @ a @ vectors == pytest.approx(np.diag(values ** 2), abs=1e-10)


def test_whitening(spark):
    rng = np.random.default_rng(2)
    good = rng.standard_normal((60, 8)).astype(np.float32) * np.arange(1, 9)
    good = [*good, *good[:7]]  # repeated rows count once in the covariance
    found = whiten(vector_rows(spark, [*good, *ODD])).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array(good, float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - total / n) @ (axes / np.sqrt(variances))[:, :-5:-1]
    assert list(found["vec_id"][::4]) == list(range(len(good))) and set(found["n"]) == {n}
    white = found["whitened"].to_numpy().reshape(-1, 4)
    assert white * np.sign((white * expected).sum(0)) == pytest.approx(expected, abs=1e-9)
    assert [int(d) for d in found["deviation"][::4]] == ((n * x - total) ** 2).sum(1).tolist()
    assert found["explained"][:4].to_numpy() == pytest.approx(variances[:-5:-1] / variances.sum())
    assert found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(vector_rows(spark, [])).count() == 0
    assert whiten(vector_rows(spark, ODD[:4])).count() == 0
    assert whiten(vector_rows(spark, [[1, 2], [1, 2]])).count() == 0


def exact_neighbours(vectors: list, query: int, wanted: int) -> list[int]:
    scores = [(-float(np.dot(np.float32(v).astype(float), np.float32(vectors[query]).astype(float))), i)
              for i, v in enumerate(vectors) if i != query and np.any(v)]
    return [i for _, i in sorted(scores)[:wanted]]


def test_neighbours_are_mostly_found(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((12, 8)) * 3
    vectors = [*(centres[rng.integers(12, size=900)] + rng.standard_normal((900, 8))),
               *np.tile(centres[0] * 2, (300, 1)), np.zeros(8)]  # many copies tie; their ids decide
    rows = vector_rows(spark, [*vectors, *ODD])
    found = nearest_neighbours(rows, rows.filter("vec_id % 10 = 0"), wanted=5).toPandas()
    got = found.sort_values(["query_id", "rank"]).groupby("query_id")["vec_id"].agg(list)
    assert list(got.index) == list(range(0, 1200, 10)) and set(map(len, got)) == {5}
    share = [len(set(got[q]) & set(exact_neighbours(vectors, q, 5))) / 5 for q in got.index]
    assert np.mean(share) >= 0.9
    assert got[900] == [901, 902, 903, 904, 905] and got[910] == [900, 901, 902, 903, 904]


def test_few_candidates_are_all_returned(spark):
    vectors = [[1, 0], [0, 1], [-1, 0], [0, -1], [3, 3], [0, 0]]
    rows = vector_rows(spark, vectors)
    found = nearest_neighbours(rows, rows).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [i for q in range(5) for i in exact_neighbours(vectors, q, 20)]
    assert nearest_neighbours(rows.limit(0), rows).count() == 0
    assert nearest_neighbours(rows, rows.limit(0)).count() == 0
    assert nearest_neighbours(rows.limit(1), rows.limit(1)).count() == 0


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs found by comparing words at every distance."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(24, 3 * period):
                smallest.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "a " * 23, "a " * 24, "a\x0bb\r\n" * 12 + "b", "née 漢字 " * 5000]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randint(1, 9)):
            part = rng.choices("aab" if rng.random() < 0.6 else "abcdefg", k=rng.randint(1, 11))
            words += (part * rng.randint(1, 12))[:rng.randint(1, 90)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i, t, "x", 3) for i, t in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, id string, runs int")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        words = (rows[r.doc_id][1] or "").split()
        runs = plain_runs(words)
        gone = {p for s, n, q in runs for p in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for p, w in enumerate(words) if p not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0
