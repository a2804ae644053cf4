"""Crawl attempts that continue where the last one stopped, against a plain Python walk."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pricelens.functions import dom
from pricelens.plans import crawl_jobs, pages
from pricelens.sources import sinks
from tests.conftest import data_root
from tests.test_crawl_walk import load, outcome, page_facts


def kept_pages(caps: list, first: int, limit: int) -> list:
    """The result pages one attempt walks before its first stop."""
    kept = []
    for c in sorted((c for c in caps if c[5] == "results" and c[6] < first + limit),
                    key=lambda c: (c[6], c[9], c[0])):
        if c[8] != 200 or not page_facts(c[2], c[10])[0]:
            break
        kept.append(c)
    return kept


def links_of(page: tuple, base: str) -> list[str]:
    if page[2] == "flipkart":
        return [page[7]]
    if page[2] == "ebay":
        return page_facts("ebay", page[10])[1]
    found = dom.select(dom.parse(page[10]), dom.compile_selector(".pl__container > ul > li > div > a"))
    return [base + e.attrs["href"].strip() for e in found if "href" in e.attrs]


def walk_attempts(data: str, cards: Counter) -> tuple[dict, set]:
    """What every attempt of every crawl adds, and the URLs fetched in the end."""
    rows, targets = load(data)
    crawls: dict = {}
    for r in rows:
        crawls.setdefault(r[1:4], {}).setdefault(r[4], []).append(r)
    result, ledger = {}, set()
    for crawl, attempts in crawls.items():
        first, limit, base = targets[crawl[1:]]
        seen: set = set()
        for number in sorted(attempts):
            caps = attempts[number]
            kept = kept_pages(caps, first, limit)
            urls = {u for page in kept for u in links_of(page, base)}
            pool = kept if crawl[1] == "flipkart" else [c for c in caps if c[5] == "product" and c[8] == 200]
            fetched, added = set(), 0
            for c in sorted(pool, key=lambda c: (c[9], c[0])):
                if c[7] in urls and c[7] not in seen and c[7] not in fetched:
                    fetched.add(c[7])
                    added += cards[c[0]] if crawl[1] == "flipkart" else 1
            result[(*crawl, number)] = (len(kept), len(urls & seen), len(fetched), added, *outcome(caps, first, limit))
            seen |= fetched
        ledger |= {(*crawl, u) for u in seen}
    return result, ledger


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attempts_equal_a_python_walk(spark, folder, scratch):
    data = os.path.join(data_root(), folder)
    cards = Counter(r.page_id for r in pages.extract_flipkart(spark, data).select("page_id").collect())
    want, ledger = walk_attempts(data, cards)
    for _ in range(2):  # the second run replaces every attempt's rows by the same ones
        found = crawl_jobs.crawl_with_restarts(spark, data, scratch).collect()
        assert {tuple(r[:4]): tuple(r[4:]) for r in found} == want and len(found) == len(want)
        table = sinks.read_listings(spark, f"{scratch}/listings")
        assert table.count() == sum(r.appended for r in found)
        assert table.select("page_id", "card_index").distinct().count() == table.count()
        assert {tuple(r) for r in sinks.read_ledger(spark, f"{scratch}/ledger").collect()} == ledger
    assert any(r.skipped and r.fetched for r in found)
