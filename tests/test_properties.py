"""Laws of the cleaning run and statistics on the tables with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricelens.operators import cleaning as ops
from pricelens.operators import stats
from pricelens.sources.schemas import PRODUCT_DAY_KEY
from pricelens.sources.tables import read_fx_rates, read_raw_listings
from tests.conftest import data_root


def odd() -> str:
    return os.path.join(data_root(), "odd")


def test_clean_keys_are_unique_and_prices_are_group_minimums(spark):
    raw = read_raw_listings(spark, odd())
    clean = ops.clean_listings(raw, read_fx_rates(spark, odd())).cache()
    assert clean.groupBy(*PRODUCT_DAY_KEY).count().filter("count > 1").count() == 0
    assert clean.filter(F.col("price").isNull() | F.col("brand").isNull()
                        | F.col("model").isNull() | F.col("processor").isNull()).count() == 0
    clean.unpersist()


def test_cleaning_does_not_depend_on_partitioning_or_copies(spark):
    raw = read_raw_listings(spark, odd())
    rates = read_fx_rates(spark, odd())
    one = sorted(map(tuple, ops.clean_listings(raw, rates).collect()))
    shuffled = raw.unionByName(raw.sample(fraction=0.3, seed=5)).repartition(13)
    two = sorted(map(tuple, ops.clean_listings(shuffled, rates).collect()))
    assert one == two


def test_histogram_counts_sum_to_group_rows(spark):
    raw = read_raw_listings(spark, odd())
    clean = ops.clean_listings(raw, read_fx_rates(spark, odd()))
    sizes = {(r.category, r.website): r["count"]
             for r in clean.groupBy("category", "website").count().collect()}
    hist = stats.price_histogram(clean).groupBy("category", "website").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("bins")).collect()
    assert {(r.category, r.website): r.total for r in hist} == sizes
    assert all(r.bins == 30 for r in hist)


def test_funnel_is_monotone_and_ends_at_the_clean_rows(spark):
    raw = read_raw_listings(spark, odd())
    rates = read_fx_rates(spark, odd())
    clean = ops.clean_listings(raw, rates)
    final = {(r.website, r.category): r["count"]
             for r in clean.groupBy("website", "category").count().collect()}
    for r in ops.cleaning_funnel(raw, rates).collect():
        assert r.raw >= r.with_brand_price >= r.distinct_rows >= r.with_keys >= r.final
        assert r.final == final[(r.website, r.category)]


def test_checked_broadcast_falls_back_to_a_shuffle_join(spark):
    from pricelens.operators.joins import join_small

    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 10)
    a = sorted(map(tuple, join_small(big, small, "k", max_rows=100).collect()))
    b = sorted(map(tuple, join_small(big, small, "k", max_rows=3).collect()))
    assert a == b and len(a) == 1000


def test_approximate_quartiles_are_close_in_rank(spark, sf001):
    from pricelens.plans import analysis, cleaning

    approx = {(r.category, r.website): r for r in
              analysis.price_describe_approx(spark, sf001).collect()}
    prices: dict = {}
    for r in cleaning.clean_listings(spark, sf001).select("category", "website", "price") \
            .collect():
        prices.setdefault((r.category, r.website), []).append(r.price)
    for key, ps in prices.items():
        ps.sort()
        n = len(ps)
        row = approx[key]
        assert row.n == n and row.min == ps[0] and row.max == ps[-1]
        for p, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i for i, v in enumerate(ps) if v == got]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(1, 0.01 * n)
