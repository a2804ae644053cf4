"""Cleaning jobs over the raw listing table.

Every job reads ``raw_listings`` (and ``fx_rates`` for prices) from
``data_dir``. Rows that share a ``src_order`` are copies of one listing and
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import listing as fn
from pricelens.operators import cleaning as ops
from pricelens.sources.schemas import LISTING_COLUMNS
from pricelens.session import materialize
from pricelens.sources.tables import read_fx_rates, read_raw_listings

STRING_LISTING_COLUMNS = [c for c in LISTING_COLUMNS if c != "scraping_date"]


def _distinct(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Raw listings with null tokens applied, one row per ``src_order``."""
    raw = read_raw_listings(spark, data_dir).select("src_order", *columns)
    text = [c for c in columns if c in ops.TEXT_COLUMNS]
    return ops.apply_null_tokens(raw.dropDuplicates(["src_order"]), text)


def apply_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with whole-field null tokens turned into nulls."""
    return _distinct(spark, data_dir, *LISTING_COLUMNS)


def parse_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAM and storage of every listing read as gigabytes."""
    rows = _distinct(spark, data_dir, "ram", "storage")
    return rows.select("src_order", fn.parse_capacity("ram").alias("ram_gb"),
                       fn.parse_capacity("storage").alias("storage_gb"))


def capacity_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputation values: most common RAM and storage per website and category."""
    rows = ops.parse_capacities(_distinct(spark, data_dir, "website", "category", "ram",
                                          "storage"))
    return ops.capacity_modes(rows).select("website", "category", "rows", "ram_mode",
                                           "storage_mode", "ram_parsed", "storage_parsed")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed RAM and storage with gaps filled by the website and category's mode."""
    rows = _distinct(spark, data_dir, "website", "category", "ram", "storage")
    return ops.imputed_capacities(rows, None).select("src_order", "website", "category",
                                                     "ram_gb", "storage_gb")


def format_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed capacities written back as whole gigabytes with a `` GB`` suffix."""
    return impute_mode(spark, data_dir).select(
        "src_order", fn.format_capacity("ram_gb").alias("ram"),
        fn.format_capacity("storage_gb").alias("storage"))


def detect_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency marker and dollar rate found in each raw price."""
    rates = read_fx_rates(spark, data_dir)
    cur = fn.detect_currency("price", rates)
    return _distinct(spark, data_dir, "price").select(
        "src_order", cur["marker"].alias("marker"), cur["usd_rate"].alias("usd_rate"))


def price_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw price in US dollars, rounded to cents."""
    rates = read_fx_rates(spark, data_dir)
    return _distinct(spark, data_dir, "price").select(
        "src_order", fn.price_to_usd("price", rates).alias("price_usd"))


def clean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model text cut at the first comma and without the leading brand."""
    return _distinct(spark, data_dir, "brand", "model").select(
        "src_order", fn.clean_model("brand", "model").alias("model"))


def clean_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor text without asides, marketing words and clock speeds."""
    return _distinct(spark, data_dir, "processor").select(
        "src_order", fn.clean_processor("processor").alias("processor"))


def lowercase_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text cell of the listings lower-cased."""
    rows = _distinct(spark, data_dir, *LISTING_COLUMNS)
    return rows.withColumns({c: F.lower(c) for c in STRING_LISTING_COLUMNS})


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a brand and a readable dollar price; a missing model reads ``nan``."""
    rates = read_fx_rates(spark, data_dir)
    rows = _distinct(spark, data_dir, *LISTING_COLUMNS)
    return ops.drop_incomplete(rows.withColumn("price", fn.price_to_usd("price", rates)))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a processor and a capture date."""
    return ops.drop_null_keys(_distinct(spark, data_dir, *LISTING_COLUMNS))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw listing, with its earliest position and copy count."""
    return ops.dedup_exact(read_raw_listings(spark, data_dir))


def cheapest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest raw listing per website, category, product text and day."""
    return ops.cheapest_raw_listing(read_raw_listings(spark, data_dir),
                                    read_fx_rates(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw listings cleaned at once: one row per product, day and source pair."""
    return ops.clean_listings(read_raw_listings(spark, data_dir), read_fx_rates(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows per website and category left after each cleaning stage."""
    return ops.cleaning_funnel(read_raw_listings(spark, data_dir),
                               read_fx_rates(spark, data_dir), reuse=materialize)
