"""Crawl status equals a plain Python walk over every crawl's captures."""

from __future__ import annotations

import os

import duckdb
import pytest

from pricelens.functions import dom
from pricelens.plans import pages
from tests.conftest import data_root

CONTAINER = {"ebay": "srp-results srp-list clearfix", "flipkart": "DOjaWF gdgoEp"}


def page_facts(website: str, html: str):
    doc = dom.parse(html or "")
    cls = CONTAINER.get(website)
    if cls is None:
        return True, []
    box = next((e for e in doc.elements if e.class_text == cls and "class" in e.attrs), None)
    if box is None:
        return False, []
    if website != "ebay":
        return True, []
    links = [e.attrs["href"].strip() for e in
             dom.select(doc, dom.compile_selector('ul a[class="s-item__link"]'), box)
             if "href" in e.attrs]
    return True, links


def outcome(caps: list, first: int, limit: int) -> tuple[bool, int | None]:
    """Whether one attempt's walk over its result pages fails, and where."""
    failed_products = {c[7] for c in caps if c[5] == "product" and c[8] != 200}
    for c in sorted((c for c in caps if c[5] == "results" and c[6] < first + limit),
                    key=lambda c: (c[6], c[9], c[0])):
        if c[8] != 200:
            return True, c[6]
        has_box, links = page_facts(c[2], c[10])
        if not has_box:
            break
        if c[2] == "ebay" and any(link in failed_products for link in links):
            return True, c[6]
    return False, None


def walk(data_dir: str) -> dict:
    path = os.path.join(data_dir, "page_snapshots.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT page_id, run_id, website, category, attempt, kind, "
                      f"page_number, url, status, fetched_at, html FROM '{path}'").fetchall()
    targets = {(w, c): (first, limit) for w, c, first, limit in duckdb.sql(
        f"SELECT website, category, first_page, max_pages FROM "
        f"'{os.path.join(data_dir, 'crawl_targets.parquet')}'").fetchall()}
    crawls: dict = {}
    for r in rows:
        crawls.setdefault((r[1], r[2], r[3]), []).append(r)
    out = {}
    for (run, site, cat), caps in crawls.items():
        final = max(c[4] for c in caps)
        failed, failed_page = outcome([c for c in caps if c[4] == final], *targets[(site, cat)])
        out[(run, site, cat)] = (final, failed, failed_page)
    ok = {}
    for (run, site, _), (_, failed, _) in out.items():
        ok[(run, site)] = ok.get((run, site), True) and not failed
    return {k: v + (ok[(k[0], k[1])],) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_status_equals_a_python_walk(spark, folder):
    data = os.path.join(data_root(), folder)
    want = walk(data)
    got = {(r.run_id, r.website, r.category): (r.final_attempt, r.failed, r.failed_page,
                                               r.site_ok)
           for r in pages.crawl_status(spark, data).collect()}
    assert got == want
    assert any(v[1] for v in want.values()) and any(not v[1] for v in want.values())


def load(data_dir: str):
    path = os.path.join(data_dir, "page_snapshots.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT page_id, run_id, website, category, attempt, kind, "
                      f"page_number, url, status, fetched_at, html FROM '{path}'").fetchall()
    targets = {(w, c): (first, limit, base) for w, c, first, limit, base in duckdb.sql(
        f"SELECT website, category, first_page, max_pages, base_url FROM "
        f"'{os.path.join(data_dir, 'crawl_targets.parquet')}'").fetchall()}
    return rows, targets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_until_stop_equals_a_python_walk(spark, folder):
    data = os.path.join(data_root(), folder)
    rows, targets = load(data)
    attempts: dict = {}
    for r in rows:
        if r[5] == "results":
            attempts.setdefault((r[1], r[2], r[3], r[4]), []).append(r)
    want = set()
    for (_, site, cat, _), caps in attempts.items():
        first, limit, _ = targets[(site, cat)]
        for c in sorted((c for c in caps if c[6] < first + limit),
                        key=lambda c: (c[6], c[9], c[0])):
            if c[8] != 200 or not page_facts(site, c[10])[0]:
                break
            want.add(c[0])
    got = {r.page_id for r in pages.pages_until_stop(spark, data).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unvisited_links_equal_a_python_set_difference(spark, folder):
    from pricelens.plans import crawl_jobs

    data = os.path.join(data_root(), folder)
    rows, targets = load(data)
    found = set()
    for r in rows:
        if r[5] != "results" or r[8] != 200 or r[2] not in ("ebay", "reliancedigital"):
            continue
        if r[2] == "ebay":
            links = page_facts("ebay", r[10])[1]
        else:
            doc = dom.parse(r[10] or "")
            sel = dom.compile_selector(".pl__container > ul > li > div > a")
            links = [targets[(r[2], r[3])][2] + e.attrs["href"].strip()
                     for e in dom.select(doc, sel) if "href" in e.attrs]
        found.update((r[2], r[3], link.strip()) for link in links)
    visited_path = os.path.join(data, "visited_urls.parquet")
    seen = {(w, c, u.strip()) for w, c, u in duckdb.sql(
        f"SELECT website, category, url FROM '{visited_path}'").fetchall()}
    want = found - seen
    got = {tuple(r) for r in crawl_jobs.unvisited_links(spark, data).collect()}
    assert got == want


def kept_links(rows, targets):
    """Per crawl: links on result pages each attempt kept, with the page number."""
    attempts: dict = {}
    for r in rows:
        if r[5] == "results":
            attempts.setdefault((r[1], r[2], r[3], r[4]), []).append(r)
    links: dict = {}
    for (run, site, cat, _), caps in attempts.items():
        first, limit, base = targets[(site, cat)]
        for c in sorted((c for c in caps if c[6] < first + limit),
                        key=lambda c: (c[6], c[9], c[0])):
            if c[8] != 200 or not page_facts(site, c[10])[0]:
                break
            if site == "ebay":
                found = page_facts("ebay", c[10])[1]
            elif site == "reliancedigital":
                doc = dom.parse(c[10] or "")
                sel = dom.compile_selector(".pl__container > ul > li > div > a")
                found = [base + e.attrs["href"].strip() for e in dom.select(doc, sel)
                         if "href" in e.attrs]
            else:
                found = []
            for link in found:
                key = (run, site, cat, link)
                links[key] = min(links.get(key, c[6]), c[6])
    return links


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resume_crawl_equals_python(spark, folder):
    from pricelens.plans import crawl_jobs

    data = os.path.join(data_root(), folder)
    rows, targets = load(data)
    status = walk(data)
    urls = {(w, c): (u, p, f) for w, c, u, p, f in duckdb.sql(
        f"SELECT website, category, url, page_param, first_page FROM "
        f"'{os.path.join(data, 'crawl_targets.parquet')}'").fetchall()}
    ledger = {(r, w, c, u.strip()) for u, w, c, r in duckdb.sql(
        f"SELECT url, website, category, run_id FROM "
        f"'{os.path.join(data, 'visited_urls.parquet')}'").fetchall()}
    captured = {(r[1], r[2], r[3], r[7]) for r in rows if r[5] == "product" and r[8] == 200}
    want = set()
    for (run, site, cat), (_, failed, failed_page, _) in status.items():
        if not failed:
            continue
        url, param, first = urls[(site, cat)]
        old = f"{param}{first}"
        for n in range(failed_page, targets[(site, cat)][0] + targets[(site, cat)][1]):
            want.add((run, site, cat, "results", url.replace(old, f"{param}{n}", 1), n))
    for (run, site, cat, link), n in kept_links(rows, targets).items():
        if status[(run, site, cat)][1] and (run, site, cat, link) not in captured \
                and (run, site, cat, link) not in ledger:
            want.add((run, site, cat, "product", link, n))
    got = {tuple(r) for r in crawl_jobs.resume_crawl(spark, data).collect()}
    assert got == want and want


@pytest.mark.parametrize("site", ["ebay", "reliancedigital"])
def test_product_crawl_jobs_equal_python(spark, site):
    from pricelens.plans import crawl_jobs

    data = os.path.join(data_root(), "sf0.01")
    rows, targets = load(data)
    linked = {(k[0], k[3]) for k in kept_links(rows, targets) if k[1] == site}
    earliest: dict = {}
    for r in rows:
        if r[2] == site and r[5] == "product" and r[8] == 200:
            key = (r[1], r[7])
            if key not in earliest or (r[9], r[0]) < (earliest[key][9], earliest[key][0]):
                earliest[key] = r
    want = {(run, url): earliest[(run, url)][0] for run, url in linked if (run, url) in earliest}
    got = {(r.run_id, r.url): r.page_id
           for r in crawl_jobs.scrape_site(spark, data, site).collect()}
    assert got == want and want
