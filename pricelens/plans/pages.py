"""Jobs over captured pages: scanning, per-site extraction and crawl bookkeeping.

Pages are parsed once per job (in Arrow tasks, HTML never shuffled); jobs that
use the parsed pages in several branches materialise them first. Rows
delivered twice share a ``page_id`` and are identical, so results are
deduplicated on their small output keys rather than by shuffling HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import cards as cardfn
from pricelens.operators import crawl, extract
from pricelens.operators.markup import Pick, Profile, html_select as select_html
from pricelens.operators.sites import PROFILES
from pricelens.session import materialize, work_path
from pricelens.sources import sinks, tables

LISTING_KEY = ["page_id", "card_index"]


def parsed_pages(spark: SparkSession, data_dir: str, kinds: tuple | None = None,
            websites: tuple | None = None) -> DataFrame:
    """All captures, those of the given ``website:kind`` profiles parsed.

    Other captures stay (with empty selections) for status bookkeeping, but
    their HTML is not sent to the Python tasks.
    """
    profiles = PROFILES if kinds is None else {k: v for k, v in PROFILES.items() if k in kinds}
    pages = tables.read_pages(spark, data_dir)
    if websites is not None:
        pages = pages.filter(F.col("website").isin(list(websites)))
    if kinds is not None:
        wanted = F.lit(False)
        for k in kinds:
            site, kind = k.split(":")
            wanted = wanted | ((F.col("website") == site) & (F.col("kind") == kind))
        pages = pages.withColumn("html", F.when(wanted, F.col("html")))
    return extract.parse_pages(tables.spread(pages), profiles)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful captures with their declared schema, one row per page."""
    return tables.scan_pages(spark, data_dir)


# A general-purpose profile for any page: title, headings, links and images.
GENERIC_PROFILE = Profile(picks=(
    Pick("title", "title"),
    Pick("h1", "h1", every=True),
    Pick("links", "a", "attr:href", every=True),
    Pick("images", "img", "attr:src", every=True),
))


def html_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, headings, link targets and image sources of every page, one row per value.

    Reads both the captured retailer pages (successful ones) and the general
    web page table; ``source`` tells them apart.
    """
    snaps = tables.read_pages(spark, data_dir).filter(F.col("status") == 200).select(
        F.lit("page_snapshots").alias("source"), "page_id", "url", "html")
    other = tables.read_table(spark, data_dir, "pages").select(
        F.lit("pages").alias("source"), "page_id", "url", "html")
    pages = tables.spread(snaps.unionByName(other))
    found = select_html(pages, {"generic": GENERIC_PROFILE}, F.lit("generic"),
                        keep=["source", "page_id", "url"])
    entries = found.select("source", "page_id", "url",
                           F.explode("found").alias("selector", "matches"))
    rows = entries.select("source", "page_id", "url", "selector",
                          F.posexplode("matches").alias("position", "value"))
    # Captures delivered twice parse to identical rows; drop them after parsing,
    # so the HTML itself is never shuffled.
    return rows.withColumn("position", F.col("position").cast("int")) \
        .dropDuplicates(["source", "page_id", "selector", "position"])


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numbered result-page URL of every crawl target."""
    return crawl.page_frontier(tables.read_targets(spark, data_dir))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_pages(spark, data_dir, ("ebay:results", "flipkart:results",
                                       "reliancedigital:results"))
    return crawl.result_pages(parsed)


def product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product links on each successful eBay and Reliance Digital result page."""
    targets = tables.read_targets(spark, data_dir)
    links = crawl.product_links(_results(spark, data_dir), targets)
    return links.select("page_id", "position", "run_id", "website", "category", "page_number",
                        "link")


def pages_until_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages each crawl attempt kept before its first failed or empty page."""
    kept = crawl.pages_until_stop(_results(spark, data_dir), tables.read_targets(spark, data_dir))
    return kept.select("page_id", "run_id", "website", "category", "attempt", "page_number",
                       "url")


def crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed flag and failing page per crawl and category, and success per site."""
    parsed = materialize(parsed_pages(spark, data_dir, ("ebay:results", "flipkart:results",
                                                   "reliancedigital:results")))
    return crawl.crawl_status(parsed, tables.read_targets(spark, data_dir))


def spec_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five spec fields of each eBay product page."""
    rows = extract.ebay_specs(parsed_pages(spark, data_dir, ("ebay:product",)))
    return rows.select("page_id", "brand", "model", "processor", "ram", "storage") \
        .dropDuplicates(["page_id"])


def extract_ebay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw listing per captured eBay product page."""
    rows = extract.ebay_listings(parsed_pages(spark, data_dir, ("ebay:product",)))
    return rows.select(*extract.LISTING_OUT).dropDuplicates(LISTING_KEY)


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.flipkart_cards(parsed_pages(spark, data_dir, ("flipkart:results",))) \
        .dropDuplicates(LISTING_KEY)


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product card of each Flipkart result page: title, price, marker, bullets."""
    return _cards(spark, data_dir).select("page_id", "card_index", "run_id", "category",
                                          "title", "price", "has_list_price", "bullets")


def _specs(spark: SparkSession, data_dir: str, reader, category_filter) -> DataFrame:
    cards = _cards(spark, data_dir).filter(category_filter)
    specs = reader("bullets")
    return cards.select("page_id", "card_index", specs["ram"].alias("ram"),
                        specs["storage"].alias("storage"), specs["processor"].alias("processor"))


def specs_smartphone(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAM, storage and processor of smartphone cards."""
    return _specs(spark, data_dir, cardfn.smartphone_specs, F.col("category") == "smartphones")


def specs_laptop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor, RAM and storage of laptop cards, from bullets 1, 2 and 4."""
    return _specs(spark, data_dir, cardfn.laptop_specs, F.col("category") == "laptops")


def specs_tablet(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAM, storage and processor of cards of any other category."""
    return _specs(spark, data_dir, cardfn.tablet_specs,
                  ~F.col("category").isin("smartphones", "laptops"))


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and model read from each card title."""
    return _cards(spark, data_dir).select(
        "page_id", "card_index", "title", cardfn.title_brand("title").alias("brand"),
        cardfn.title_model("title").alias("model"))


def extract_flipkart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw listing per Flipkart card, flagging incomplete cards."""
    rows = extract.flipkart_listings(parsed_pages(spark, data_dir, ("flipkart:results",)))
    return rows.select(*extract.LISTING_OUT, "card_error").dropDuplicates(LISTING_KEY)


def spec_table_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-to-value spec map of each Reliance Digital product page."""
    rows = extract.reliance_specs(parsed_pages(spark, data_dir, ("reliancedigital:product",)))
    return rows.select("page_id", "specs").dropDuplicates(["page_id"])


def extract_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw listing per captured Reliance Digital product page."""
    rows = extract.reliance_listings(parsed_pages(spark, data_dir, ("reliancedigital:product",)))
    return rows.select(*extract.LISTING_OUT).dropDuplicates(LISTING_KEY)


LISTING_PAGES = ("ebay:product", "flipkart:results", "reliancedigital:product")


def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of all three retailers in one schema, nothing deduplicated across sites."""
    rows = extract.all_listings(parsed_pages(spark, data_dir, LISTING_PAGES))
    return rows.dropDuplicates(LISTING_KEY)


def promotion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``discount`` or ``no discount`` for every extracted listing."""
    return union_sites(spark, data_dir).select("page_id", "card_index", "promotion")


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website, category and UTC capture day of every extracted listing."""
    return union_sites(spark, data_dir).select("page_id", "card_index", "website", "category",
                                               "scraping_date")


def dedup_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest successful capture per site, category, crawl and URL."""
    ok = tables.read_pages(spark, data_dir).filter(F.col("status") == 200).drop("html")
    best = F.min(F.struct("fetched_at", "page_id", "attempt", "kind", "page_number"))
    return (ok.groupBy(*crawl.CAPTURE_KEY)
            .agg(best.alias("_c"), F.count_distinct("page_id").alias("captures"))
            .select(*crawl.CAPTURE_KEY, "_c.page_id", "_c.attempt", "_c.kind",
                    "_c.page_number", "_c.fetched_at", "captures"))


def extracted_listings(spark: SparkSession, data_dir: str,
                       with_capture_time: bool = False) -> DataFrame:
    """Raw listings of every kept capture: one capture per URL and crawl, earliest first."""
    parsed = parsed_pages(spark, data_dir, LISTING_PAGES)
    return extract.all_listings(crawl.earliest_captures(parsed),
                                with_capture_time=with_capture_time)


def extract_all_sites(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch extraction of all retailers' captures into raw listing rows.

    The rows are appended to the listing table ``out`` (or a new folder),
    partitioned by website and category, and returned.
    """
    rows = materialize(extracted_listings(spark, data_dir))
    sinks.append_listings(rows, out or work_path(spark, "extracted-listings"))
    return rows
