"""Expected prices: how close they come, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import os
from statistics import median

from pyspark.sql import functions as F

from pricelens.operators.expectation import expected_listing_prices
from pricelens.plans.cleaning import clean_listings
from pricelens.sources.schemas import CLEAN_LISTINGS
from tests.conftest import data_root


def test_estimates_are_close_and_ignore_recent_prices(spark):
    clean = clean_listings(spark, os.path.join(data_root(), "sf0.1")).cache()
    last = clean.agg(F.max("scraping_date")).first()[0]
    recent = F.date_diff(F.lit(last), "scraping_date") < 30
    found = expected_listing_prices(clean).collect()
    assert len(found) == clean.filter(recent).count() >= 1000 and all(r.expected > 0 for r in found)
    usual = {r.category: r.m for r in clean.filter(~recent).groupBy("category").agg(F.median("price").alias("m")).collect()}
    priced = [r for r in found if r.price > 0]
    error = median(abs(r.expected / r.price - 1) for r in priced)
    assert error <= 0.6 * median(abs(usual[r.category] / r.price - 1) for r in priced)
    changed = clean.withColumn("price", F.when(recent, 1.0).otherwise(F.col("price"))).repartition(5)
    again = {r.src_order: r.expected for r in expected_listing_prices(changed).collect()}
    assert again == {r.src_order: r.expected for r in found}


def test_values_never_seen_and_no_earlier_listings(spark):
    # Made-up listings of one category.
    def row(order, brand, price, day):
        return order, brand, "m", "p", None, None, price, "ebay", "laptops", dt.date(2025, 1, 1) + dt.timedelta(day), None

    rows = [row(1, "a", 10.0, 0), row(2, "a", 10.0, 1), row(3, "b", 99.0, 60), row(4, "a", 0.0, 60)]
    found = {r.src_order: r.expected for r in expected_listing_prices(spark.createDataFrame(rows, CLEAN_LISTINGS)).collect()}
    assert set(found) == {3, 4} and abs(found[3] - 10) < 1e-4 and abs(found[4] - 10) < 1e-4
    alone = expected_listing_prices(spark.createDataFrame(rows[2:], CLEAN_LISTINGS)).collect()
    assert [r.expected for r in alone] == [None, None]
    assert expected_listing_prices(spark.createDataFrame([], CLEAN_LISTINGS)).count() == 0
