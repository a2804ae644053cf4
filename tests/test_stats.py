"""Statistics: worked examples and laws (bin counts, interval bounds, reruns)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators import bootstrap, stats


def clean_rows(spark, prices, website="ebay", category="laptops", start=0):
    rows = [(start + i, category, website, float(p), None) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "src_order long, category string, website string, "
                                       "price double, scraping_date date")


def test_describe_example(spark):
    r = stats.price_describe(clean_rows(spark, [100, 200, 300, 1000])).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 400.0, 100.0, 1000.0)
    assert math.isclose(r.std, 408.2483, rel_tol=1e-6)
    assert (r.q25, r.q50, r.q75) == (175.0, 250.0, 475.0)


def test_single_row_has_null_deviation(spark):
    r = stats.price_describe(clean_rows(spark, [5])).first()
    assert r.n == 1 and r.std is None and r.q25 == 5.0


def test_histogram_example_and_counts_sum(spark):
    df = clean_rows(spark, [100, 200, 300, 1000])
    rows = stats.price_histogram(df).collect()
    assert len(rows) == 30
    assert sorted(r.bin for r in rows if r["count"]) == [1, 4, 7, 30]
    assert sum(r["count"] for r in rows) == 4
    one = next(r for r in rows if r.bin == 1)
    assert math.isclose(one.bin_start, 100) and math.isclose(one.bin_end, 130)


def test_histogram_equal_bounds_widen(spark):
    rows = stats.price_histogram(clean_rows(spark, [7, 7])).collect()
    assert sum(r["count"] for r in rows) == 2
    assert math.isclose(min(r.bin_start for r in rows), 6.5)
    assert math.isclose(max(r.bin_end for r in rows), 7.5)


def test_histogram_shares_bins_across_websites(spark):
    df = clean_rows(spark, [1, 2], "ebay").unionByName(clean_rows(spark, [10], "flipkart", start=9))
    rows = stats.price_histogram(df).collect()
    assert len(rows) == 60
    assert {(r.website, r.bin) for r in rows if r["count"]} == {
        ("ebay", 1), ("ebay", 4), ("flipkart", 30)}


def test_kde_example(spark):
    rows = stats.price_kde(clean_rows(spark, [100, 200, 300, 1000])).collect()
    assert len(rows) == 200
    first = next(r for r in rows if r.point == 0)
    assert math.isclose(first.x, 100.0)
    assert math.isclose(first.bandwidth, 309.3943, rel_tol=1e-6)
    assert math.isclose(first.curve, 0.107349, rel_tol=1e-5)


def test_kde_skips_groups_without_spread(spark):
    assert stats.price_kde(clean_rows(spark, [3, 3, 3])).count() == 0
    assert stats.price_kde(clean_rows(spark, [3])).count() == 0


def test_describe_approx_ranks(spark):
    prices = [float((i * 7919) % 1000) for i in range(5000)]
    r = stats.price_describe_approx(clean_rows(spark, prices)).first()
    ordered = sorted(prices)
    n = len(prices)
    for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        ranks = [i for i, v in enumerate(ordered) if v == got]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(1, 0.01 * n)


def _ci(spark, groups):
    df = None
    start = 0
    for website, prices in groups.items():
        part = clean_rows(spark, prices, website, start=start)
        start += len(prices)
        df = part if df is None else df.unionByName(part)
    return {r.website: r for r in bootstrap.bootstrap_mean_ci(df, ["category", "website"])
            .collect()}


def test_bootstrap_interval_laws(spark):
    big = [float(50 + (i * 37) % 400) for i in range(400)]
    out = _ci(spark, {"a": big, "b": [10.0, 30.0], "c": [42.0], "d": [5.0, 5.0, 5.0]})
    a = out["a"]
    s = (sum((p - a.mean) ** 2 for p in big) / (len(big) - 1)) ** 0.5
    se = s / math.sqrt(len(big))
    assert abs(a.ci_low - (a.mean - 1.96 * se)) <= 0.4 * se
    assert abs(a.ci_high - (a.mean + 1.96 * se)) <= 0.4 * se
    b = out["b"]
    assert 10.0 <= b.ci_low <= b.mean <= b.ci_high <= 30.0
    assert out["c"].ci_low is None and out["c"].ci_high is None and out["c"].n == 1
    assert out["d"].ci_low == out["d"].ci_high == 5.0


def test_bootstrap_rerun_and_partitioning_give_same_values(spark):
    prices = [float((i * 131) % 997) for i in range(3000)]
    df = clean_rows(spark, prices)
    one = bootstrap.bootstrap_mean_ci(df, ["category", "website"]).first()
    two = bootstrap.bootstrap_mean_ci(df.repartition(7), ["category", "website"],
                                      prices_per_split=100).first()
    assert (one.ci_low, one.ci_high) == (two.ci_low, two.ci_high)


def test_summed_weights_follow_a_poisson_law():
    import numpy as np

    keys = np.arange(-9000, 9000)
    for count in (1, 40, 1000, 1001):
        w = bootstrap.poisson_weights(keys, np.full(len(keys), count), 50, 1)
        assert abs(w.mean() / count - 1.0) < 0.01 and abs(w.var() / count - 1.0) < 0.02


def test_an_absurd_price_does_not_stop_the_bootstrap(spark):
    out = _ci(spark, {"a": [2e17, 5.0, 7.0], "b": [1.0, 2.0]})
    assert 5.0 <= out["a"].ci_low <= out["a"].mean <= out["a"].ci_high <= 2e17
    assert 1.0 <= out["b"].ci_low <= out["b"].ci_high <= 2.0


@pytest.mark.parametrize("job", ["avg_price_ci", "price_trend_ci"])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_bootstrap_laws_on_clean_listings(spark, folder, job):
    from pricelens.plans import analysis, cleaning
    from tests.conftest import data_root

    data = os.path.join(data_root(), folder)

    keys = ["category", "website"] + (["scraping_date"] if job == "price_trend_ci" else [])
    got = getattr(analysis, job)(spark, data)
    clean = cleaning.clean_listings(spark, data)
    facts = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n2"),
                                     F.stddev_samp("price").alias("s"),
                                     F.min("price").alias("lo"), F.max("price").alias("hi"))
    rows = got.join(facts, keys).collect()
    assert rows and all(r.n == r.n2 for r in rows)
    for r in rows:
        if r.n == 1:
            assert r.ci_low is None and r.ci_high is None
            continue
        assert r.lo <= r.ci_low <= r.mean <= r.ci_high <= r.hi
        if r.n >= 50:
            # Minimum and maximum win where the normal interval leaves them.
            se = r.s / math.sqrt(r.n)
            assert abs(r.ci_low - max(r.mean - 1.96 * se, r.lo)) <= 0.4 * se
            assert abs(r.ci_high - min(r.mean + 1.96 * se, r.hi)) <= 0.4 * se


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    import random

    import numpy as np

    rng = random.Random(3)
    groups = {"hot": [round(rng.uniform(1, 500), 2) for _ in range(20000)],
              "ties": [5.0] * 7 + [9.0] * 3, "one": [42.0], "two": [1.0, 4.0]}
    rows = [(i, "c", g, p, None) for g, ps in groups.items() for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "src_order long, category string, website string, "
                                     "price double, scraping_date date")
    got = {r.website: r for r in stats.exact_quantiles(
        df, ["category", "website"], "price", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for g, ps in groups.items():
        want = np.quantile(np.array(ps), [0.0, 0.25, 0.5, 0.75, 1.0])
        have = [got[g][f"q{i}"] for i in range(5)]
        assert np.allclose(have, want, rtol=1e-12, atol=1e-9), (g, have, want)


def test_quartiles_do_not_depend_on_reused_shuffles(spark):
    import numpy as np

    prices = [float((i * 7919) % 100_003) / 4 for i in range(60_000)]
    df = clean_rows(spark, prices).unionByName(clean_rows(spark, [1, 2, 3], "flipkart",
                                                          start=100_000))
    want = np.quantile(np.array(prices), [0.25, 0.5, 0.75])
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        rows = {r.website: r for r in stats.price_describe(df).collect()}
        large = next(r for site, r in rows.items() if site != "flipkart")
        assert np.allclose([large.q25, large.q50, large.q75], want) and rows["flipkart"].q50 == 2
    spark.conf.unset("spark.sql.exchange.reuse")
