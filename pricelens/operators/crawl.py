"""Crawl bookkeeping over captured pages: frontier, stops, links, status, ledger.

A crawl (``run_id``) walks each target's numbered result pages; a resumed
attempt starts again at the first page. Captures arrive in any order, so
every step is defined on capture keys and timestamps, never on file order.
Windows used here are partitioned by one crawl attempt's result pages, whose
number is bounded by the target's page limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import strip
from pricelens.operators.joins import join_small
from pricelens.operators.markup import exists, values
from pricelens.operators.sites import STOP_WITHOUT_CONTAINER

ATTEMPT = ["run_id", "website", "category", "attempt"]
CRAWL = ["run_id", "website", "category"]
CAPTURE_KEY = ["website", "category", "run_id", "url"]


def page_url(url: Column, param: Column, first_page: Column, page: Column) -> Column:
    """``url`` with the first ``param + first_page`` replaced by ``param + page``."""
    old = F.concat(param, first_page.cast("string"))
    at = F.instr(url, old)
    new = F.concat(param, page.cast("string"))
    return F.when(at > 0, F.concat(url.substr(F.lit(1), at - 1), new,
                                   url.substr(at + F.length(old), F.lit(2147483647)))) \
        .otherwise(url)


def page_frontier(targets: DataFrame) -> DataFrame:
    """Every numbered result-page URL of every target."""
    pages = targets.withColumn("page_number", F.explode(F.sequence(
        F.col("first_page"), F.col("first_page") + F.col("max_pages") - 1)))
    return pages.select("target_id", "website", "category",
                        F.col("page_number").cast("int").alias("page_number"),
                        page_url(F.col("url"), F.col("page_param"), F.col("first_page"),
                                 F.col("page_number")).alias("url"))


def with_limits(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach each target's ``first_page``, ``max_pages`` and ``base_url`` (targets are few)."""
    limits = targets.select("website", "category", "first_page", "max_pages", "base_url",
                            F.col("url").alias("target_url"), "page_param")
    return join_small(df, limits, ["website", "category"], "left")


def result_pages(parsed: DataFrame) -> DataFrame:
    """Result-page captures (any status), one per ``page_id``, with their stop flag.

    A page stops its attempt when its status is not 200, or (eBay and
    Flipkart) when it has no result container.
    """
    pages = parsed.filter(F.col("kind") == "results")
    has_container = exists("found", "container")
    stop = (F.col("status") != 200) | (
        F.col("website").isin(list(STOP_WITHOUT_CONTAINER)) & ~has_container)
    return (pages.select(*[c for c in pages.columns if c not in ("cards",)],
                         has_container.alias("has_container"), stop.alias("stop"))
            .dropDuplicates(["page_id"]))


def _order(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "page_number").alias("page_number"),
                    F.col(prefix + "fetched_at").alias("fetched_at"),
                    F.col(prefix + "page_id").alias("page_id"))


def pages_until_stop(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Result pages each attempt kept: within the page limit and before its first stop."""
    limited = with_limits(results, targets).filter(
        F.col("page_number") < F.col("first_page") + F.col("max_pages"))
    first_stop = F.min(F.when(F.col("stop"), _order())).over(Window.partitionBy(*ATTEMPT))
    marked = limited.withColumn("_first_stop", first_stop)
    kept = marked.filter(F.col("_first_stop").isNull() | (_order() < F.col("_first_stop")))
    return kept.select(*results.columns)


def product_links(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Product links of successful eBay and Reliance Digital result pages, in page order.

    Links are stripped of white space; Reliance Digital links are relative and
    get the target's ``base_url``. Repeated links are kept.
    """
    pages = results.filter(F.col("website").isin("ebay", "reliancedigital")
                           & (F.col("status") == 200))
    pages = with_limits(pages, targets)
    exploded = pages.select(*[c for c in pages.columns if c != "found"],
                            F.posexplode(values("found", "links")).alias("position", "href"))
    link = F.when(F.col("website") == "reliancedigital",
                  F.concat(F.col("base_url"), strip("href"))).otherwise(strip("href"))
    return exploded.select("page_id", F.col("position").cast("int").alias("position"),
                           "run_id", "website", "category", "attempt", "page_number",
                           "fetched_at", link.alias("link"))


def failed_product_links(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """eBay result pages linking to a product captured in the same attempt with an error."""
    failed = (parsed.filter((F.col("website") == "ebay") & (F.col("kind") == "product")
                            & (F.col("status") != 200))
              .select("run_id", "website", "category", "attempt",
                      F.col("url").alias("link")).distinct())
    return (links.filter(F.col("website") == "ebay")
            .join(failed, ["run_id", "website", "category", "attempt", "link"], "left_semi")
            .select("page_id").distinct().withColumn("links_failed_product", F.lit(True)))


def attempt_status(parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """Whether each attempt that captured result pages failed, and at which page.

    The attempt's result pages are walked in page order up to the page
    limit. The walk fails at the first page with an error status or (eBay)
    linking to a product page that failed in that attempt; a page without the
    result container ends it without failure.
    """
    results = result_pages(parsed)
    links = product_links(results, targets)
    flagged = results.join(failed_product_links(parsed, links), "page_id", "left")
    flagged = with_limits(flagged, targets).filter(
        F.col("page_number") < F.col("first_page") + F.col("max_pages"))
    fail = (F.col("status") != 200) | F.coalesce(F.col("links_failed_product"), F.lit(False))
    event = F.when(F.col("stop") | fail, F.struct(
        F.col("page_number"), F.col("fetched_at"), F.col("page_id"), fail.alias("fail")))
    failed = F.coalesce(F.col("_event.fail"), F.lit(False))
    return flagged.groupBy(*ATTEMPT).agg(F.min(event).alias("_event")).select(
        *ATTEMPT, failed.alias("failed"),
        F.when(failed, F.col("_event.page_number")).cast("int").alias("failed_page"))


def crawl_status(parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per crawl and category: the final attempt, whether it failed and where.

    See :func:`attempt_status`. ``site_ok`` is true when no category of the site
    failed in that crawl.
    """
    final = parsed.groupBy(*CRAWL).agg(F.max("attempt").cast("int").alias("final_attempt"))
    attempts = attempt_status(parsed, targets).withColumnRenamed("attempt", "final_attempt")
    status = (final.join(attempts, [*CRAWL, "final_attempt"], "left")
              .withColumn("failed", F.coalesce("failed", F.lit(False))))
    site = status.groupBy("run_id", "website").agg((~F.bool_or("failed")).alias("site_ok"))
    return status.join(site, ["run_id", "website"]).select(
        "run_id", "website", "category", "final_attempt", "failed", "failed_page", "site_ok")


def attempt_urls(parsed: DataFrame, kept: DataFrame, targets: DataFrame) -> DataFrame:
    """The URLs each attempt came across, and the attempt that fetched each of them.

    ``kept`` are the result pages that the attempts walked. URLs are the product
    links on them, or the pages themselves for Flipkart, whose cards need no page of
    their own. ``page_id`` is the attempt's earliest successful capture of the
    URL, null if it has none. ``fetched_in`` is the first attempt with one, so later
    attempts skip the URL; null if none has.
    """
    cards = F.col("website") == "flipkart"
    links = product_links(kept, targets).select(*ATTEMPT, F.col("link").alias("url"))
    urls = links.unionByName(kept.filter(cards).select(*ATTEMPT, "url")).distinct()
    products = parsed.filter((F.col("kind") == "product") & (F.col("status") == 200) & ~cards)
    capture = ["fetched_at", "page_id"]
    captures = (products.select(*ATTEMPT, "url", *capture)
                .unionByName(kept.filter(cards).select(*ATTEMPT, "url", *capture))
                .groupBy(*ATTEMPT, "url").agg(F.min(F.struct(*capture)).alias("_capture")))
    found = urls.join(captures, [*ATTEMPT, "url"], "left").withColumn("page_id", F.col("_capture.page_id"))
    with_page = F.when(F.col("page_id").isNotNull(), F.col("attempt"))
    return found.drop("_capture").withColumn(
        "fetched_in", F.min(with_page).over(Window.partitionBy(*CRAWL, "url")))


def status_of_every_target(status: DataFrame, parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """``status`` plus a row for each target that a crawl of its site left without captures.

    Such a row has no final attempt and no verdict (``failed`` is null).
    """
    runs = parsed.select("run_id", "website").distinct()
    every = runs.join(targets.select("website", "category").distinct(), "website")
    sites = status.select("run_id", "website", "site_ok").distinct()
    facts = status.select(*CRAWL, "final_attempt", "failed", "failed_page")
    return (every.join(facts, CRAWL, "full").join(sites, ["run_id", "website"], "left")
            .select(*status.columns))


def visited_ledger(visited: DataFrame) -> DataFrame:
    """The visited-URL ledger: one row per crawl, site, category and stripped URL."""
    return visited.select("run_id", "website", "category", strip("url").alias("url")) \
        .dropDuplicates()


def not_visited(rows: DataFrame, ledger: DataFrame, url_col: str = "url", same_crawl: bool = True) -> DataFrame:
    """Rows whose URL the ledger doesn't hold for their site and category.

    ``same_crawl`` looks only at what the row's own crawl visited. The crawl is
    compared beside the join keys, not as one of them: the keys then are those that
    the stored ledger is bucketed by, and only ``rows`` are shuffled.
    """
    seen = ledger.select(F.col("website").alias("_website"), F.col("category").alias("_category"),
                         F.col("url").alias("_url"), F.array("run_id").alias("_crawl"))
    visited = ((F.col("website") == F.col("_website")) & (F.col("category") == F.col("_category"))
               & (F.col(url_col) == F.col("_url")))
    if same_crawl:
        visited &= F.array_contains("_crawl", F.col("run_id"))
    return rows.join(seen, visited, "left_anti")


def new_visits(visits: DataFrame, ledger: DataFrame) -> DataFrame:
    """The visits, in the ledger's form, that it doesn't hold yet."""
    return not_visited(visited_ledger(visits), ledger)


def unvisited_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct product links of a site and category that no ledger holds (in any crawl)."""
    links = links.select("website", "category", strip("link").alias("link")).distinct()
    return not_visited(links, ledger, "link", same_crawl=False)


def ledger_after_reset(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Ledger rows left after clearing every site whose crawl had no failed category."""
    finished = status.filter("site_ok").select("run_id", "website").distinct()
    return ledger.join(finished, ["run_id", "website"], "left_anti")


def earliest_captures(parsed: DataFrame) -> DataFrame:
    """The earliest successful capture per site, category, crawl and URL (ties: page_id)."""
    ok = parsed.filter(F.col("status") == 200)
    rank = F.row_number().over(Window.partitionBy(*CAPTURE_KEY)
                               .orderBy("fetched_at", "page_id"))
    return ok.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def resume_work(parsed: DataFrame, targets: DataFrame, ledger: DataFrame,
                status: DataFrame) -> DataFrame:
    """What a failed crawl still has to fetch.

    Result pages from the failing page to the last page of the target, and
    (eBay, Reliance Digital) distinct links on the crawl's kept result pages
    that have neither a successful capture in the crawl nor a ledger row.
    """
    failed = status.filter("failed").select(*CRAWL, "failed_page")
    frontier = with_limits(failed, targets)
    frontier = frontier.withColumn("page_number", F.explode(F.sequence(
        F.col("failed_page"), F.col("first_page") + F.col("max_pages") - 1)))
    pages = frontier.select(*CRAWL, F.lit("results").alias("kind"),
                            page_url(F.col("target_url"), F.col("page_param"),
                                     F.col("first_page"), F.col("page_number")).alias("url"),
                            F.col("page_number").cast("int").alias("page_number"))
    results = result_pages(parsed)
    kept = pages_until_stop(results, targets).select("page_id")
    links = product_links(results.join(kept, "page_id", "left_semi"), targets)
    links = links.join(failed.select(*CRAWL), CRAWL, "left_semi")
    captured = (parsed.filter((F.col("kind") == "product") & (F.col("status") == 200))
                .select(*CRAWL, F.col("url").alias("link")).distinct())
    todo = (not_visited(links.join(captured, CRAWL + ["link"], "left_anti"), ledger, "link")
            .groupBy(*CRAWL, "link").agg(F.min("page_number").alias("page_number")))
    products = todo.select(*CRAWL, F.lit("product").alias("kind"), F.col("link").alias("url"),
                           F.col("page_number").cast("int").alias("page_number"))
    return pages.unionByName(products)
