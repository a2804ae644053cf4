"""Crawl jobs: the visited-URL ledger, resumption and the per-site crawl runs.

A crawl run here is re-aimed from fetching to bookkeeping over captured pages:
which result pages a crawl walked, which product pages it parsed into
listings, which categories failed, and what the visited-URL ledger holds.
Each run writes its listings (appended, partitioned by website and category),
its crawl status and its ledger under one output folder. Running a
job again on the same folder appends only listings that it lacks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators import cleaning as ops
from pricelens.operators import crawl, extract, stats
from pricelens.plans.pages import parsed_pages, extracted_listings
from pricelens.session import materialize, work_path
from pricelens.sources import sinks, tables

log = logging.getLogger(__name__)

SITE_PAGES = {
    "ebay": ("ebay:results", "ebay:product"),
    "flipkart": ("flipkart:results",),
    "reliancedigital": ("reliancedigital:results", "reliancedigital:product"),
}
SCRAPE_COLUMNS = ["page_id", "run_id", "url", "brand", "model", "processor", "ram", "storage",
                  "price", "website", "category", "scraping_date", "promotion"]


def visited_ledger(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Merge the saved visits into the ledger at ``ledger_path`` (by default a new one) and return it.

    URLs are stripped; those saved twice, or in the ledger already, count once.
    """
    ledger_path = ledger_path or work_path(spark, "ledger")
    _record(spark, tables.read_table(spark, data_dir, "visited_urls"), ledger_path)
    return sinks.read_ledger(spark, ledger_path)


def _record(spark: SparkSession, visits: DataFrame, ledger_path: str) -> None:
    sinks.append_visits(spark, crawl.new_visits(visits, sinks.read_ledger(spark, ledger_path)), ledger_path)


def _clear_finished(spark: SparkSession, status: DataFrame, ledger_path: str) -> None:
    """Drop the visits of crawls whose categories of a site all succeeded."""
    if not status.filter("site_ok").isEmpty():
        remaining = crawl.ledger_after_reset(sinks.read_ledger(spark, ledger_path), status)
        sinks.write_ledger(spark, remaining, ledger_path)


def unvisited_links(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Product links found on result pages that no ledger holds for that site and category.

    The saved visits are merged into the ledger first, see :func:`visited_ledger`.
    """
    parsed = parsed_pages(spark, data_dir, ("ebay:results", "reliancedigital:results"),
                     websites=("ebay", "reliancedigital"))
    links = crawl.product_links(crawl.result_pages(parsed), tables.read_targets(spark, data_dir))
    return crawl.unvisited_links(links, visited_ledger(spark, data_dir, ledger_path))


def _status(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    return crawl.crawl_status(parsed, tables.read_targets(spark, data_dir))


def ledger_reset(spark: SparkSession, data_dir: str, ledger_path: str | None = None
                 ) -> DataFrame:
    """Clear the ledger of every site whose crawl had no failed category.

    The saved visits are merged into the ledger, then a new version without the
    finished sites' rows is written; the remaining rows are returned.
    """
    ledger_path = ledger_path or work_path(spark, "ledger")
    visited_ledger(spark, data_dir, ledger_path)
    parsed = materialize(parsed_pages(spark, data_dir, ("ebay:results", "flipkart:results",
                                                   "reliancedigital:results")))
    _clear_finished(spark, materialize(_status(spark, data_dir, parsed)), ledger_path)
    return sinks.read_ledger(spark, ledger_path)


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages and product links a failed crawl has still to fetch."""
    parsed = materialize(parsed_pages(spark, data_dir, ("ebay:results", "flipkart:results",
                                                   "reliancedigital:results")))
    targets = tables.read_targets(spark, data_dir)
    status = crawl.crawl_status(parsed, targets)
    return crawl.resume_work(parsed, targets, visited_ledger(spark, data_dir), status)


@dataclass
class CrawlOutput:
    """Where crawl jobs write: one listing table for all sites, status and ledger per site."""
    root: str

    @property
    def listings(self) -> str:
        return f"{self.root}/listings"

    def status(self, website: str) -> str:
        return f"{self.root}/crawl_status/{website}"

    def ledger(self, website: str) -> str:
        return f"{self.root}/ledger/{website}"


def _linked_product_rows(parsed: DataFrame, kept: DataFrame, targets: DataFrame,
                         listings) -> tuple[DataFrame, DataFrame]:
    """Rows of the earliest successful capture of each product linked from kept pages."""
    links = crawl.product_links(kept, targets).select(
        "run_id", "website", "category", F.col("link").alias("url")).distinct()
    products = parsed.filter((F.col("kind") == "product") & (F.col("status") == 200))
    rank = F.row_number().over(
        Window.partitionBy("run_id", "url").orderBy("fetched_at", "page_id"))
    earliest = products.withColumn("_r", rank).filter("_r = 1").drop("_r")
    linked = earliest.join(links.select("run_id", "url").distinct(), ["run_id", "url"],
                           "left_semi")
    visits = linked.select("run_id", "website", "category", "url")
    return listings(linked), visits


def scrape_site(spark: SparkSession, data_dir: str, website: str,
                out: CrawlOutput | None = None) -> DataFrame:
    """Whole crawl job for one site over its captured pages.

    Walks each category's result pages (up to the limit and the first stop),
    turns the linked product pages (eBay, Reliance Digital) or the cards
    (Flipkart) into raw listings and appends them; adds fetched product URLs to
    the crawl's ledger; records crawl status; clears the ledger of crawls whose
    categories all succeeded. URLs in the ledger that an earlier run on the same
    ``out`` left, or whose listings it appended, are skipped. Returns the listing rows of the whole
    crawl, appended now or before.
    """
    out = out or CrawlOutput(work_path(spark, f"crawl-{website}"))
    targets = tables.read_targets(spark, data_dir)
    parsed = materialize(parsed_pages(spark, data_dir, SITE_PAGES[website], websites=(website,)))
    status = materialize(crawl.crawl_status(parsed, targets))
    kept = crawl.pages_until_stop(crawl.result_pages(parsed), targets)
    if website == "flipkart":
        kept_pages = parsed.join(kept.select("page_id"), "page_id", "left_semi")
        rank = F.row_number().over(
            Window.partitionBy("run_id", "url").orderBy("fetched_at", "page_id"))
        first = kept_pages.withColumn("_r", rank).filter("_r = 1").drop("_r")
        rows = extract.flipkart_listings(first).dropDuplicates(["page_id", "card_index"])
        visits = None
    else:
        reader = extract.ebay_listings if website == "ebay" else extract.reliance_listings
        rows, visits = _linked_product_rows(parsed, kept, targets, reader)
    rows = materialize(rows)
    present = (sinks.read_listings(spark, out.listings).filter(F.col("website") == website)
               .select("run_id", "category", "url").distinct())
    fresh = rows.select(*extract.LISTING_OUT).join(present, ["run_id", "category", "url"],
                                                   "left_anti")
    fresh = crawl.not_visited(fresh, sinks.read_ledger(spark, out.ledger(website)))
    sinks.append_listings(fresh.select(*extract.LISTING_OUT), out.listings)
    sinks.write_version(crawl.status_of_every_target(
        status, parsed, targets.filter(F.col("website") == website)), out.status(website))
    saved = tables.read_table(spark, data_dir, "visited_urls").filter(F.col("website") == website)
    saved = saved.select("run_id", "website", "category", "url")
    _record(spark, saved if visits is None else saved.unionByName(visits), out.ledger(website))
    _clear_finished(spark, status, out.ledger(website))
    if website == "flipkart":
        return rows.select("page_id", "card_index", *SCRAPE_COLUMNS[1:], "card_error")
    return rows.select(*SCRAPE_COLUMNS)


def scrape_ebay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eBay crawl job: product pages linked from walked result pages, as listings."""
    return scrape_site(spark, data_dir, "ebay")


def scrape_flipkart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Flipkart crawl job: every card of every walked result page, as listings."""
    return scrape_site(spark, data_dir, "flipkart")


def scrape_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Reliance Digital crawl job; failed product pages are skipped."""
    return scrape_site(spark, data_dir, "reliancedigital")


def scrape_all_sites(spark: SparkSession, data_dir: str, out: CrawlOutput | None = None
                     ) -> DataFrame:
    """One entry point crawling all three retailers into one raw listing table.

    A site whose job fails is logged with its error and does not stop the
    others; its listings are missing from the result and a later run on the
    same ``out`` adds them. Only when every site fails does the job fail.
    """
    out = out or CrawlOutput(work_path(spark, "crawl-all"))
    result, failures = None, []
    for website in SITE_PAGES:
        try:
            rows = scrape_site(spark, data_dir, website, out)
        except Exception as error:
            log.exception("The crawl of %s failed", website)
            failures.append(error)
            continue
        if website != "flipkart":
            rows = rows.withColumn("card_index", F.lit(0))
        rows = rows.select(*extract.LISTING_OUT)
        result = rows if result is None else result.unionByName(rows)
    if result is None:
        raise ExceptionGroup("The crawls of all sites failed", failures)
    return result


def crawl_with_restarts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All crawl attempts in order, each continuing where the last stopped, with what each added.

    Below ``out`` (or a new folder) stand the listings of all retailers as one
    table and the ledger of fetched URLs. An attempt adds the listings of the URLs
    it came across that no earlier attempt of the crawl had fetched. Every
    attempt replaces only its own rows, so the job can run again on the same
    folder, also after a crash. Returns one row per attempt, website and category:
    the result pages it kept, the URLs it skipped and fetched, the listing rows it
    added, and whether and where it failed. A failed one doesn't hold up the others.
    """
    out = out or work_path(spark, "crawl-restarts")
    targets = tables.read_targets(spark, data_dir)
    parsed = materialize(parsed_pages(spark, data_dir))
    kept = materialize(crawl.pages_until_stop(crawl.result_pages(parsed), targets))
    urls = materialize(crawl.attempt_urls(parsed, kept, targets))
    fetched = urls.filter("fetched_in = attempt")
    pages = parsed.dropDuplicates(["page_id"]).join(fetched.select("page_id"), "page_id", "left_semi")
    listings = materialize(extract.all_listings(pages).join(fetched.select("page_id", "attempt"), "page_id"))
    sinks.replace_attempts(listings.select(*extract.LISTING_OUT, "attempt"), f"{out}/listings")
    _record(spark, fetched, f"{out}/ledger")

    attempts = parsed.select(*crawl.ATTEMPT).distinct()
    walked = kept.groupBy(*crawl.ATTEMPT).agg(F.count("*").alias("pages"))
    met = urls.groupBy(*crawl.ATTEMPT).agg(
        F.count_if(F.col("fetched_in") < F.col("attempt")).alias("skipped"),
        F.count_if(F.col("fetched_in") == F.col("attempt")).alias("fetched"))
    added = listings.groupBy(*crawl.ATTEMPT).agg(F.count("*").alias("appended"))
    for part in (walked, met, added, crawl.attempt_status(parsed, targets)):
        attempts = attempts.join(part, crawl.ATTEMPT, "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("pages", "skipped", "fetched", "appended")]
    return attempts.select(*crawl.ATTEMPT, *counts, F.coalesce("failed", F.lit(False)).alias("failed"),
                           "failed_page")


def pages_to_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """From captured pages to the price summary per category and website, in one job."""
    # Cleaning reads the listings twice (capacity modes, then rows): parse pages once.
    rows = materialize(extracted_listings(spark, data_dir, with_capture_time=True))
    clean = ops.clean_listings(rows, tables.read_fx_rates(spark, data_dir),
                               order=("fetched_at", "page_id", "card_index"),
                               distinct_key=None)
    return stats.price_describe(materialize(clean))
