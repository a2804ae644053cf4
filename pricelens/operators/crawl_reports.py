"""Comparison of a website's crawls: what changed on it, and whether its pages still read well.

Inputs are extracted listings with null tokens applied and a dollar price in
``price_usd``. Crawls of a website and category are ordered by their first
capture; there are few of them, so only their short list is ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.listing import parse_capacity
from pricelens.operators.crawl import CRAWL
from pricelens.operators.joins import join_small

FIELDS = ["brand", "model", "processor", "ram", "storage", "price"]
IDENTITY = ["brand", "model", "processor", "ram", "storage"]


def first_captures(pages: DataFrame) -> DataFrame:
    """When the first capture of every crawl of a website and category was made."""
    return pages.groupBy(*CRAWL).agg(F.min("fetched_at").alias("started"))


def previous(value: str, *within: str) -> Column:
    """A value of the crawl before."""
    return F.lag(value).over(Window.partitionBy("website", "category", *within).orderBy("started", "run_id"))


def listing_item() -> Column:
    """What identifies a listing across crawls: its page, or its text where cards have no page."""
    text = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in IDENTITY])
    return F.when(F.col("website") == "flipkart", text).otherwise(F.col("url"))


def changes(listings: DataFrame, crawls: DataFrame) -> DataFrame:
    """Items that appeared, vanished or changed price between consecutive crawls.

    ``crawls`` names the crawls to compare with their ``started`` time; those
    without listings count too. An item's price is its lowest one in the crawl.
    """
    pairs = crawls.withColumn("previous_run_id", previous("run_id")).filter("previous_run_id IS NOT NULL")
    pairs = pairs.select("run_id", "previous_run_id", "website", "category")
    items = listings.groupBy(*CRAWL, listing_item().alias("item")).agg(F.min("price_usd").alias("usd"))
    now = join_small(items, pairs, CRAWL).withColumn("later", F.lit(True))
    before = join_small(items.withColumnRenamed("run_id", "previous_run_id"), pairs,
                        ["previous_run_id", "website", "category"]).withColumn("later", F.lit(False))
    both = now.unionByName(before).groupBy("run_id", "previous_run_id", "website", "category", "item").agg(
        F.bool_or("later").alias("is_there"), F.bool_or(~F.col("later")).alias("was_there"),
        F.min(F.when(F.col("later"), F.col("usd"))).alias("price"),
        F.min(F.when(~F.col("later"), F.col("usd"))).alias("previous_price"))
    change = (F.when(~F.col("was_there"), "new").when(~F.col("is_there"), "gone")
              .when(F.col("price") > F.col("previous_price"), "up")
              .when(F.col("price") < F.col("previous_price"), "down"))
    return both.withColumn("change", change).filter("change IS NOT NULL").drop("is_there", "was_there")


def coverage(listings: DataFrame, crawls: DataFrame) -> DataFrame:
    """How many listings of a crawl have each field at all and in a form that cleaning can read."""
    readable = {"price": F.col("price_usd"), "ram": parse_capacity("ram"), "storage": parse_capacity("storage")}
    counts = listings.groupBy(*CRAWL).agg(
        F.count("*").alias("listings"),
        F.array(*[F.struct(F.lit(f).alias("field"), F.count(f).alias("filled"),
                           F.count(F.when(F.col(f).isNotNull(), readable.get(f, F.col(f)))).alias("readable"))
                  for f in FIELDS]).alias("fields"))
    rows = join_small(counts, crawls, CRAWL).select(*CRAWL, "started", "listings", F.inline("fields"))
    rows = rows.withColumn("share", F.col("readable") / F.col("listings"))
    return rows.withColumn("previous_share", previous("share", "field")).drop("started")
