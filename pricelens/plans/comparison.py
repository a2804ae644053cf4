"""Comparison jobs: which website sells a product cheapest, and how prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import comparison as ops
from pricelens.operators.expectation import expected_listing_prices
from pricelens.operators.matching import matching_offers
from pricelens.plans.cleaning import clean_listings
from pricelens.sources.tables import read_raw_listings


def cross_site_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's lowest clean price per website and the gap between websites."""
    return ops.price_gaps(clean_listings(spark, data_dir)).select(
        *ops.PRODUCT, "sites", "prices", "cheapest_site", "gap")


def price_change_alerts(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Days on which a product's lowest price on a website moved by more than ``share``."""
    return ops.price_changes(clean_listings(spark, data_dir), share).select(
        "website", *ops.PRODUCT, "scraping_date", "price", "previous_date", "previous_price",
        "change")


def best_deals_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each website is cheapest among those listing a product on the same day."""
    return ops.deal_shares(clean_listings(spark, data_dir))


def promotion_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether listings marked as discounted are cheaper than the same product without the mark."""
    return ops.promotion_ratios(clean_listings(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings whose price is implausible for their product, with the scraped text."""
    return ops.implausible_prices(clean_listings(spark, data_dir),
                                  read_raw_listings(spark, data_dir)).select(
        "src_order", "website", *ops.PRODUCT, "scraping_date", "price", "raw_price", "median")


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same product on the other websites although sellers word its model differently."""
    return matching_offers(clean_listings(spark, data_dir)).select(
        "category", "website", "brand", "ram", "storage", "model", "price",
        "other_website", "other_model", "other_price")


def rival_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's price on a website beside the other websites' latest price by that day."""
    return ops.latest_rival_prices(clean_listings(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per category and website that follows the same products over time."""
    return ops.chained_index(clean_listings(spark, data_dir))


def expected_prices(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """What each listing of the last ``days`` days should cost, learned from earlier ones."""
    return expected_listing_prices(clean_listings(spark, data_dir), days).select(
        "src_order", "website", *ops.PRODUCT, "scraping_date", "price", "expected")
