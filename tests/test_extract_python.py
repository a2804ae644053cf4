"""Extraction of every real capture equals plain Python versions of the site rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest

from pricelens.functions import dom
from pricelens.operators.sites import (EBAY_PRICE, EBAY_PROMOTION, EBAY_SPEC_BLOCKS,
                                       EBAY_SPEC_VALUE, FLIPKART_CARD, RELIANCE_PRICE_ROW,
                                       RELIANCE_SPEC_ROW)
from pricelens.plans import pages
from tests.conftest import data_root


def first_text(doc, css, scope=None):
    hit = dom.select(doc, dom.compile_selector(css), scope, first=True)
    return dom.text_of(hit[0]) if hit else None


def ebay(doc):
    out = {}
    for field, blocks in EBAY_SPEC_BLOCKS.items():
        value = None
        for block in blocks:
            value = first_text(doc, f'[class="{block}"] > {EBAY_SPEC_VALUE}')
            if value is not None:
                break
        out[field] = value.strip() if value is not None else None
    price = first_text(doc, EBAY_PRICE)
    out["price"] = price.strip() if price is not None else None
    out["promotion"] = "discount" if first_text(doc, EBAY_PROMOTION) is not None \
        else "no discount"
    return [out]


def bullet_group(text, pattern, group):
    m = re.match(pattern, text) if text is not None else None
    return m.group(group).strip() if m and m.group(group) else None


def flipkart(doc, category):
    out = []
    for card in dom.select(doc, dom.compile_selector(FLIPKART_CARD)):
        title = first_text(doc, ".KzDlHZ", card)
        details = dom.select(doc, dom.compile_selector(".G4BRas"), card, first=True)
        bullets = [dom.text_of(e) for e in dom.select(doc, dom.compile_selector("li"),
                                                      details[0])] if details else []
        m = re.match(r"^(.*?)\s+([\w\d]+\s*[\w\d]*)\s", title) if title is not None else None
        b1 = bullets[0] if bullets else None
        proc = [b for b in bullets if "Processor" in b]
        if category == "smartphones":
            pat = r"(\d+\s*GB)?\s*RAM\s*\|?\s*(\d+\s*GB)?\s*ROM"
            ram, storage = bullet_group(b1, pat, 1), bullet_group(b1, pat, 2)
            processor = proc[-1].replace("Processor", "").strip() if proc else None
        elif category == "laptops":
            processor = b1.strip() if b1 is not None else None
            ram = bullet_group(bullets[1] if len(bullets) > 1 else None, r"(\d+\s*GB)?", 1)
            storage = bullet_group(bullets[3] if len(bullets) > 3 else None, r"(\d+\s*GB)?", 1)
        else:
            parts = b1.split("|") if b1 is not None else []
            rams = [p for p in parts if "RAM" in p]
            roms = [p for p in parts if "ROM" in p and "RAM" not in p]
            ram = rams[-1].replace("RAM", "").strip() if rams else None
            storage = roms[-1].replace("ROM", "").strip() if roms else None
            processor = proc[-1].replace("Processor:", "").strip() if proc else None
        price = first_text(doc, "[class='Nx9bqj _4b5DiR']", card)
        out.append({"brand": m.group(1).strip() if m else None,
                    "model": m.group(2).strip() if m else None, "processor": processor,
                    "ram": ram, "storage": storage,
                    "price": price.strip() if price is not None else None,
                    "promotion": "discount" if first_text(doc, "[class='yRaY8j ZYYwLA']", card)
                    is not None else "no discount"})
    return out


def reliance(doc):
    specs = {}
    for row in dom.select(doc, dom.compile_selector(RELIANCE_SPEC_ROW)):
        if len(row.children) == 2:
            specs[dom.text_of(row.children[0]).strip()] = dom.text_of(row.children[1]).strip()
    series, model = specs.get("Series") or None, specs.get("Model") or None
    price = first_text(doc, RELIANCE_PRICE_ROW.format(n=1))
    promo = (first_text(doc, RELIANCE_PRICE_ROW.format(n=2)) is not None
             or first_text(doc, RELIANCE_PRICE_ROW.format(n=3)) is not None)
    return [{"brand": specs.get("Brand"),
             "model": f"{series} {model}" if series and model else (series or model),
             "processor": specs.get("Processor"), "ram": specs.get("Memory (RAM)"),
             "storage": specs.get("Hard Drive") or specs.get("Internal Storage") or None,
             "price": price.strip() if price is not None else None,
             "promotion": "discount" if promo else "no discount"}]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_equals_python_rules(spark, folder):
    data = os.path.join(data_root(), folder)
    path = os.path.join(data, "page_snapshots.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT page_id, run_id, website, category, kind, url, "
                      f"fetched_at, html FROM '{path}' WHERE status = 200").fetchall()
    first: dict = {}
    for r in rows:
        key = (r[2], r[3], r[1], r[5])
        if key not in first or (r[6], r[0]) < (first[key][6], first[key][0]):
            first[key] = r
    want = {}
    for pid, run, site, cat, kind, url, fetched, html in first.values():
        doc = dom.parse(html)
        if site == "ebay" and kind == "product":
            found = ebay(doc)
        elif site == "reliancedigital" and kind == "product":
            found = reliance(doc)
        elif site == "flipkart" and kind == "results":
            found = flipkart(doc, cat)
        else:
            continue
        day = fetched.astimezone(dt.timezone.utc).date()
        for i, f in enumerate(found):
            want[(pid, i)] = (run, url, f["brand"], f["model"], f["processor"], f["ram"],
                              f["storage"], f["price"], site, cat, day, f["promotion"])
    got = {(r.page_id, r.card_index): tuple(r)[2:]
           for r in pages.extract_all_sites(spark, data).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]
