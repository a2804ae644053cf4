"""Extraction and crawl bookkeeping on made-up captured pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelens.operators import crawl, extract
from tests import pagefixtures as pf


def test_ebay_product_fields_fall_back_in_priority_order(spark):
    specs = (pf.ebay_spec("marque", "Korvan", inline=False)
             + pf.ebay_spec("brand", "Ignored", last_row=True)
             + pf.ebay_spec("model", "Pulse&nbsp;12 ", last_row=True)
             + pf.ebay_spec("processor", "")
             + pf.ebay_spec("ramSize", "8 GB")
             + pf.ebay_spec("storageCapacity", "128 GB", last_row=True))
    rows = [pf.snapshot(1, "ebay", "laptops", "product", 1, "u1",
                        pf.ebay_product(specs, "US $1,299.99", True)),
            pf.snapshot(2, "ebay", "laptops", "product", 1, "u2",
                        pf.ebay_product("", None, False)),
            pf.snapshot(2, "ebay", "laptops", "product", 1, "u2",
                        pf.ebay_product("", None, False)),
            pf.snapshot(3, "ebay", "laptops", "product", 1, "u3", "", status=500)]
    parsed = extract.parse_pages(pf.frame(spark, rows))
    got = {r.page_id: r for r in extract.ebay_listings(parsed).dropDuplicates(
        ["page_id"]).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.brand, one.model, one.processor, one.ram, one.storage) == \
        ("Korvan", "Pulse\xa012", "", "8 GB", "128 GB")
    assert (one.price, one.promotion, one.card_index) == ("US $1,299.99", "discount", 0)
    assert one.scraping_date == dt.date(2025, 3, 1)
    two = got[2]
    assert (two.brand, two.model, two.price, two.promotion) == (None, None, None, "no discount")


def test_flipkart_cards_and_spec_readers(spark):
    cards = [pf.flipkart_card("Korvan Pulse 12 (Black, 128 GB)",
                              ["8 GB RAM | 128 GB ROM", "Kestrel K7 Processor"], "₹33,799", True),
             pf.flipkart_card(None, ["4 GB RAM | 64 GB ROM"], " ₹9,999 ", False)]
    laptop = [pf.flipkart_card("Zephra Nimbus 11 S (Blue)",
                               ["Rylex R2", "16 GB DDR5 RAM", "OS"], "₹1,03,699", False)]
    rows = [pf.snapshot(10, "flipkart", "smartphones", "results", 1, "p1",
                        pf.flipkart_results(cards)),
            pf.snapshot(11, "flipkart", "laptops", "results", 1, "p2",
                        pf.flipkart_results(laptop)),
            pf.snapshot(12, "flipkart", "laptops", "results", 2, "p3",
                        pf.flipkart_results(laptop, container=False))]
    parsed = extract.parse_pages(pf.frame(spark, rows))
    got = {(r.page_id, r.card_index): r for r in extract.flipkart_listings(parsed).collect()}
    assert set(got) == {(10, 0), (10, 1), (11, 0)}
    a = got[(10, 0)]
    assert (a.brand, a.model, a.ram, a.storage, a.processor, a.price, a.promotion,
            a.card_error) == ("Korvan", "Pulse 12", "8 GB", "128 GB", "Kestrel K7", "₹33,799",
                              "discount", False)
    b = got[(10, 1)]
    assert (b.brand, b.model, b.price, b.card_error) == (None, None, "₹9,999", True)
    c = got[(11, 0)]
    assert (c.processor, c.ram, c.storage, c.card_error) == ("Rylex R2", "16 GB", None, True)


def test_reliance_spec_map_and_listing(spark):
    rows_html = pf.reliance_product(
        [("Brand", "Velta"), ("Series", "Terra 3"), ("Model", "Ultra"), ("Processor", "P1"),
         ("Brand", "Velta2"), ("Hard Drive", ""), ("Internal Storage", "128 GB")],
        " ₹32,999 ", True, spaced=("Memory (RAM)", "16 GB"))
    rows = [pf.snapshot(20, "reliancedigital", "tablets", "product", 0, "r1", rows_html),
            pf.snapshot(21, "reliancedigital", "tablets", "product", 0, "r2",
                        pf.reliance_product([], "₹1", False))]
    parsed = extract.parse_pages(pf.frame(spark, rows))
    specs = {r.page_id: r.specs for r in extract.reliance_specs(parsed).collect()}
    assert specs[21] == {}
    assert specs[20]["Brand"] == "Velta2" and "Memory (RAM)" not in specs[20]
    got = {r.page_id: r for r in extract.reliance_listings(parsed).collect()}
    r = got[20]
    assert (r.brand, r.model, r.processor, r.ram, r.storage, r.price, r.promotion) == \
        ("Velta2", "Terra 3 Ultra", "P1", None, "128 GB", "₹32,999", "discount")
    assert (got[21].brand, got[21].model, got[21].promotion) == (None, None, "no discount")


def crawl_pages():
    e, f, r = "ebay", "flipkart", "reliancedigital"
    return [
        # ebay: page 1 links p1 and p2 (p2 fails), page 2 fine, page 3 fails
        pf.snapshot(100, e, "laptops", "results", 1, "e1",
                    pf.ebay_results([" https://e.example/p1 ", "https://e.example/p2", None])),
        pf.snapshot(101, e, "laptops", "product", 1, "https://e.example/p1", pf.ebay_product(
            "", "US $1", False), minutes=1),
        pf.snapshot(102, e, "laptops", "product", 1, "https://e.example/p2", "", status=500,
                    minutes=2),
        pf.snapshot(103, e, "laptops", "results", 2, "e2",
                    pf.ebay_results(["https://e.example/p3"]), minutes=3),
        pf.snapshot(104, e, "laptops", "results", 3, "e3", "", status=503, minutes=4),
        # flipkart: page 2 has no container, page 3 would fail but is never reached
        pf.snapshot(200, f, "smartphones", "results", 1, "f1", pf.flipkart_results([]),
                    target_id=2),
        pf.snapshot(201, f, "smartphones", "results", 2, "f2",
                    pf.flipkart_results([], container=False), minutes=1, target_id=2),
        pf.snapshot(202, f, "smartphones", "results", 3, "f3", "", status=500, minutes=2,
                    target_id=2),
        # reliance: a failed product page never fails the category
        pf.snapshot(300, r, "tablets", "results", 0, "r0", pf.reliance_results(["/a", "/b"]),
                    target_id=3),
        pf.snapshot(301, r, "tablets", "product", 0, "https://r.example/a", "", status=404,
                    minutes=1, target_id=3),
        pf.snapshot(302, r, "tablets", "results", 1, "r1", pf.reliance_results(["/a"]),
                    minutes=2, target_id=3),
        pf.snapshot(303, r, "tablets", "results", 2, "r2", "", status=500, minutes=3,
                    target_id=3),
    ]


def test_pages_until_stop_and_status(spark):
    parsed = extract.parse_pages(pf.frame(spark, crawl_pages()))
    targets = pf.targets(spark)
    results = crawl.result_pages(parsed)
    kept = sorted(r.page_id for r in crawl.pages_until_stop(results, targets).collect())
    assert kept == [100, 103, 200, 300, 302]
    status = {r.website: r for r in crawl.crawl_status(parsed, targets).collect()}
    assert (status["ebay"].failed, status["ebay"].failed_page) == (True, 1)
    assert (status["flipkart"].failed, status["flipkart"].failed_page) == (False, None)
    assert (status["reliancedigital"].failed, status["reliancedigital"].failed_page) == \
        (False, None)
    assert not status["ebay"].site_ok and status["flipkart"].site_ok


def test_product_links_strip_and_prefix(spark):
    parsed = extract.parse_pages(pf.frame(spark, crawl_pages()))
    links = crawl.product_links(crawl.result_pages(parsed), pf.targets(spark))
    got = sorted((r.page_id, r.position, r.link) for r in links.collect())
    assert got == [(100, 0, "https://e.example/p1"), (100, 1, "https://e.example/p2"),
                   (103, 0, "https://e.example/p3"), (300, 0, "https://r.example/a"),
                   (300, 1, "https://r.example/b"), (302, 0, "https://r.example/a")]


def test_resume_work_and_ledger(spark):
    parsed = extract.parse_pages(pf.frame(spark, crawl_pages()))
    targets = pf.targets(spark)
    status = crawl.crawl_status(parsed, targets)
    ledger = spark.createDataFrame([("run-a", "ebay", "laptops", "https://e.example/p3")],
                                   "run_id string, website string, category string, url string")
    todo = sorted(tuple(r) for r in crawl.resume_work(parsed, targets, ledger, status).collect())
    assert todo == [
        ("run-a", "ebay", "laptops", "product", "https://e.example/p2", 1),
        ("run-a", "ebay", "laptops", "results", "https://e.example/s?q=l&_pgn=1", 1),
        ("run-a", "ebay", "laptops", "results", "https://e.example/s?q=l&_pgn=2", 2),
        ("run-a", "ebay", "laptops", "results", "https://e.example/s?q=l&_pgn=3", 3)]
    full = ledger.unionByName(spark.createDataFrame(
        [("run-a", "flipkart", "smartphones", "x")], ledger.schema))
    left = crawl.ledger_after_reset(full, status).collect()
    assert [r.website for r in left] == ["ebay"]


def test_visited_ledger_strips_and_merges(spark):
    visits = spark.createDataFrame(
        [("u1\r", "ebay", "laptops", "r", None), ("u1", "ebay", "laptops", "r", None),
         ("u2 ", "ebay", "laptops", "r", None)],
        "url string, website string, category string, run_id string, saved_at timestamp")
    ledger = crawl.visited_ledger(visits)
    assert sorted(r.url for r in ledger.collect()) == ["u1", "u2"]
    more = spark.createDataFrame([("u2", "ebay", "laptops", "r", None),
                                  ("u3", "ebay", "laptops", "r", None)], visits.schema)
    assert [r.url for r in crawl.new_visits(more, ledger).collect()] == ["u3"]
    other = more.withColumn("run_id", F.lit("other"))  # each crawl has its own visits
    assert sorted(r.url for r in crawl.new_visits(other, ledger).collect()) == ["u2", "u3"]


def test_earliest_capture_wins(spark):
    html = pf.ebay_product("", "US $2", False)
    rows = [pf.snapshot(7, "ebay", "laptops", "product", 1, "u", html, minutes=5),
            pf.snapshot(6, "ebay", "laptops", "product", 1, "u", html, minutes=9, attempt=2),
            pf.snapshot(8, "ebay", "laptops", "product", 1, "u", html, minutes=5)]
    parsed = extract.parse_pages(pf.frame(spark, rows))
    kept = crawl.earliest_captures(parsed).select("page_id").collect()
    assert [r.page_id for r in kept] == [7]


def test_page_frontier(spark):
    rows = crawl.page_frontier(pf.targets(spark)).orderBy("target_id", "page_number").collect()
    assert [(r.target_id, r.page_number) for r in rows] == [
        (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 0), (3, 1)]
    assert rows[1].url == "https://e.example/s?q=l&_pgn=2"
    assert rows[7].url == "https://r.example/t?x=1&page=1"
