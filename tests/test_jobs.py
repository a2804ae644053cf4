"""Whole jobs over small made-up tables written to a scratch folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricelens.plans import analysis, crawl_jobs, pages
from pricelens.sources import sinks
from pricelens.sources.schemas import CRAWL_TARGETS, VISITED_URLS
from tests import pagefixtures as pf
from tests.test_pages import crawl_pages


def write_tables(spark, folder):
    pf.frame(spark, crawl_pages()).write.parquet(os.path.join(folder, "page_snapshots.parquet"))
    spark.createDataFrame(pf.TARGETS, CRAWL_TARGETS).write.parquet(
        os.path.join(folder, "crawl_targets.parquet"))
    saved = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    spark.createDataFrame([
        ("https://e.example/p1\r", "ebay", "laptops", "run-a", saved),
        ("x", "flipkart", "smartphones", "run-a", saved),
        ("https://r.example/b", "reliancedigital", "tablets", "run-a", saved)], VISITED_URLS) \
        .write.parquet(os.path.join(folder, "visited_urls.parquet"))
    return folder


def test_scrape_ebay_job(spark, scratch):
    data = write_tables(spark, os.path.join(scratch, "data"))
    out = crawl_jobs.CrawlOutput(os.path.join(scratch, "run"))
    rows = crawl_jobs.scrape_site(spark, data, "ebay", out).collect()
    # p1 is the only linked product with a successful capture; p2 failed, p3 never captured.
    assert [(r.url, r.price) for r in rows] == [("https://e.example/p1", "US $1")]
    status = sinks.read_crawl_status(spark, out.status("ebay")).collect()
    assert [(r.category, r.failed, r.failed_page, r.site_ok) for r in status] == [
        ("laptops", True, 1, False)]
    ledger = sorted(r.url for r in sinks.read_ledger(spark, out.ledger("ebay")).collect())
    assert ledger == ["https://e.example/p1"]
    written = sinks.read_listings(spark, out.listings).collect()
    assert [r.page_id for r in written] == [101]


def test_scrape_sites_clear_finished_ledgers(spark, scratch):
    data = write_tables(spark, os.path.join(scratch, "data"))
    flip = crawl_jobs.CrawlOutput(os.path.join(scratch, "flip"))
    crawl_jobs.scrape_site(spark, data, "flipkart", flip)
    assert sinks.read_ledger(spark, flip.ledger("flipkart")).count() == 0
    rel = crawl_jobs.CrawlOutput(os.path.join(scratch, "rel"))
    rows = crawl_jobs.scrape_site(spark, data, "reliancedigital", rel).collect()
    assert rows == []
    assert sinks.read_ledger(spark, rel.ledger("reliancedigital")).count() == 0
    assert [r.site_ok for r in sinks.read_crawl_status(
        spark, rel.status("reliancedigital")).collect()] == [True]


def test_a_failing_site_is_reported_and_a_second_run_adds_only_its_rows(
        spark, scratch, sf0001, monkeypatch, caplog):
    out = crawl_jobs.CrawlOutput(os.path.join(scratch, "all"))
    scrape = crawl_jobs.scrape_site

    def broken_flipkart(spark, data_dir, website, out=None):
        if website == "flipkart":
            raise OSError("made up for this test")
        return scrape(spark, data_dir, website, out)

    monkeypatch.setattr(crawl_jobs, "scrape_site", broken_flipkart)
    first = crawl_jobs.scrape_all_sites(spark, sf0001, out).collect()
    assert {r.website for r in first} == {"ebay", "reliancedigital"} and "flipkart" in caplog.text
    monkeypatch.undo()
    second = crawl_jobs.scrape_all_sites(spark, sf0001, out).collect()
    assert {r.website for r in second} == set(crawl_jobs.SITE_PAGES)
    written = sinks.read_listings(spark, out.listings).collect()
    assert sorted(map(repr, written)) == sorted(map(repr, second))


def test_html_select_reads_both_page_tables(spark, sf0001):
    rows = pages.html_select(spark, sf0001)
    sources = {r.source for r in rows.select("source").distinct().collect()}
    assert sources == {"page_snapshots", "pages"}
    keys = rows.groupBy("source", "page_id", "selector", "position").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    titles = rows.filter((F.col("source") == "page_snapshots") & (F.col("selector") == "title"))
    assert titles.count() > 0


def test_analyse_categories_agrees_with_the_single_statistics(spark, sf0001):
    long = analysis.analyse_categories(spark, sf0001)
    summary = {(r.category, r.website, r.label): r.value
               for r in long.filter("section = 'summary'").collect()}
    for r in analysis.price_describe(spark, sf0001).collect():
        assert summary[(r.category, r.website, "n")] == r.n
        assert summary[(r.category, r.website, "q50")] == r.q50
    hist = long.filter("section = 'histogram'").count()
    assert hist == analysis.price_histogram(spark, sf0001).count()
    bars = {(r.category, r.website): (r.value, r.low, r.high)
            for r in long.filter("section = 'mean'").collect()}
    for r in analysis.avg_price_ci(spark, sf0001).collect():
        assert bars[(r.category, r.website)] == (r.mean, r.ci_low, r.ci_high)
