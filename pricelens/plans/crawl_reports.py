"""Reports that compare each crawl of a website with the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.listing import price_to_usd
from pricelens.operators import crawl, extract
from pricelens.operators import crawl_reports as ops
from pricelens.operators.cleaning import apply_null_tokens
from pricelens.plans.pages import LISTING_PAGES, parsed_pages
from pricelens.session import materialize
from pricelens.sources import tables


def _priced_listings(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    rows = apply_null_tokens(extract.all_listings(crawl.earliest_captures(parsed)))
    return rows.withColumn("price_usd", price_to_usd("price", tables.read_fx_rates(spark, data_dir)))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that appeared, vanished or changed price since a website's previous complete crawl."""
    parsed = materialize(parsed_pages(spark, data_dir))
    complete = crawl.crawl_status(parsed, tables.read_targets(spark, data_dir)).filter("NOT failed")
    crawls = materialize(ops.first_captures(parsed).join(complete.select(*crawl.CRAWL), crawl.CRAWL))
    return ops.changes(_priced_listings(spark, data_dir, parsed), crawls).select(
        "run_id", "previous_run_id", "website", "category", "item", "change", "price", "previous_price")


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each crawl's listings whose fields can be read, beside the crawl before.

    A sudden drop shows that a website changed its markup.
    """
    crawls = ops.first_captures(tables.read_pages(spark, data_dir))
    parsed = parsed_pages(spark, data_dir, LISTING_PAGES)
    return ops.coverage(_priced_listings(spark, data_dir, parsed), crawls).select(
        *crawl.CRAWL, "field", "listings", "filled", "readable", "share", "previous_share")
