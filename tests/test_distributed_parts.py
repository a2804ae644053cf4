"""Randomised checks of the distributed building blocks against direct computation."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.operators import stats
from pricelens.sources import csv_files

GROUPS = st.dictionaries(st.sampled_from(["a", "b", "c"]),
                         st.lists(st.integers(0, 50).map(float), min_size=1, max_size=60),
                         min_size=1)


@settings(max_examples=15, deadline=None)
@given(GROUPS)
def test_exact_quantiles_random_groups(spark, groups):
    rows = [("c", g, p) for g, ps in groups.items() for p in ps]
    df = spark.createDataFrame(rows, "category string, website string, price double") \
        .repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.website: [r[f"q{i}"] for i in range(len(probs))]
           for r in stats.exact_quantiles(df, ["category", "website"], "price", probs).collect()}
    for g, ps in groups.items():
        assert np.allclose(got[g], np.quantile(np.array(ps), probs), rtol=1e-12, atol=1e-12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 4))
def test_prefix_over_chunks_sum_and_max(spark, values, files):
    rows = [(i, f"f{i % files}", i // files, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "chunk_id long, file_path string, chunk_no int, v int")
    old = csv_files.BLOCK
    csv_files.BLOCK = 3
    try:
        summed = {r.chunk_id: r.s for r in csv_files.prefix_over_chunks(df, "v", "s").collect()}
        maxed = {r.chunk_id: r.m for r in
                 csv_files.prefix_over_chunks(df, "v", "m", how=F.max).collect()}
    finally:
        csv_files.BLOCK = old
    for cid, f, no, _ in rows:
        earlier = [v for c2, f2, n2, v in rows if f2 == f and n2 < no]
        assert summed[cid] == sum(earlier)
        assert maxed[cid] == (max(earlier) if earlier else None)
