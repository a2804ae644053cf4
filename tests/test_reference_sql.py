"""Each cleaning, statistics and crawl job equals its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from pricelens.plans import analysis, cleaning, comparison, crawl_jobs, pages
from pricelens.plans.reference_sql import ORACLES
from tests.compare import assert_same_rows, duck

JOBS = {
    "apply_null_tokens": (cleaning.apply_null_tokens, ["src_order"]),
    "parse_capacity": (cleaning.parse_capacity, ["src_order"]),
    "capacity_modes": (cleaning.capacity_modes, ["website", "category"]),
    "impute_mode": (cleaning.impute_mode, ["src_order"]),
    "format_capacity": (cleaning.format_capacity, ["src_order"]),
    "detect_currency": (cleaning.detect_currency, ["src_order"]),
    "price_to_usd": (cleaning.price_to_usd, ["src_order"]),
    "clean_model": (cleaning.clean_model, ["src_order"]),
    "clean_processor": (cleaning.clean_processor, ["src_order"]),
    "lowercase_strings": (cleaning.lowercase_strings, ["src_order"]),
    "drop_incomplete": (cleaning.drop_incomplete, ["src_order"]),
    "drop_null_keys": (cleaning.drop_null_keys, ["src_order"]),
    "dedup_exact": (cleaning.dedup_exact, ["src_order"]),
    "cheapest_listing": (cleaning.cheapest_listing, cleaning.ops.PRODUCT_DAY_KEY),
    "clean_listings": (cleaning.clean_listings, cleaning.ops.PRODUCT_DAY_KEY),
    "cleaning_funnel": (cleaning.cleaning_funnel, ["website", "category"]),
    "price_describe": (analysis.price_describe, ["category", "website"]),
    "avg_price_by_site": (analysis.avg_price_by_site, ["category", "website"]),
    "price_trend": (analysis.price_trend, ["category", "website", "scraping_date"]),
    "price_histogram": (analysis.price_histogram, ["category", "website", "bin"]),
    "price_kde": (analysis.price_kde, ["category", "website", "point"]),
    "page_frontier": (pages.page_frontier, ["target_id", "page_number"]),
    "visited_ledger": (crawl_jobs.visited_ledger, ["run_id", "website", "category", "url"]),
    "dedup_page_captures": (pages.dedup_page_captures, ["website", "category", "run_id", "url"]),
    "cross_site_price_gap": (comparison.cross_site_price_gap, comparison.ops.PRODUCT),
    "price_change_alerts": (comparison.price_change_alerts, cleaning.ops.PRODUCT_DAY_KEY),
    "best_deals_by_site": (comparison.best_deals_by_site, ["category", "website"]),
    "promotion_savings": (comparison.promotion_savings, ["category", "website"]),
    "suspect_prices": (comparison.suspect_prices, ["src_order"]),
    "match_products": (comparison.match_products, ["category", "website", "brand", "ram", "storage", "model",
                                                   "other_website"]),
    "price_index": (comparison.price_index, ["category", "website", "month"]),
    "rival_prices": (comparison.rival_prices, [*cleaning.ops.PRODUCT_DAY_KEY, "other_website"]),
}


def test_every_statement_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sf001, name):
    job, keys = JOBS[name]
    rows = job(spark, sf001).collect()
    names, expected = duck(sf001, ORACLES[name])
    assert sorted(names) == sorted(rows[0].asDict()) if rows else True
    assert_same_rows(rows, names, expected, keys, rel=1e-7)
