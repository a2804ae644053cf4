"""Reports over consecutive crawls against a plain walk over the extracted listings."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pricelens.functions.listing import parse_capacity, price_to_usd
from pricelens.operators.cleaning import apply_null_tokens
from pricelens.plans import crawl_reports, pages
from pricelens.sources.tables import read_fx_rates
from tests.conftest import data_root

IDENTITY = ["brand", "model", "processor", "ram", "storage"]


def listings_by_crawl(spark, data: str) -> tuple[dict, dict]:
    """Per crawl its listings with dollar price and capacities, and the crawls in order per website and category."""
    rows = apply_null_tokens(pages.extract_all_sites(spark, data))
    rows = rows.withColumns({"usd": price_to_usd("price", read_fx_rates(spark, data)),
                             "ram_gb": parse_capacity("ram"), "storage_gb": parse_capacity("storage")})
    found: dict = {}
    for r in rows.collect():
        found.setdefault((r.run_id, r.website, r.category), []).append(r)
    order: dict = {}
    for run, site, category in duckdb.sql(
            f"SELECT run_id, website, category FROM '{data}/page_snapshots.parquet' GROUP BY ALL "
            "ORDER BY min(fetched_at), run_id").fetchall():
        order.setdefault((site, category), []).append(run)
    return found, order


def items(rows: list) -> dict:
    lowest: dict = {}
    for r in rows:
        item = "|".join(r[c] or "" for c in IDENTITY) if r.website == "flipkart" else r.url
        prices = [p for p in (lowest.get(item), r.usd) if p is not None]
        lowest[item] = min(prices) if prices else None
    return lowest


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_changes_equal_a_python_comparison(spark, folder):
    data = os.path.join(data_root(), folder)
    found, order = listings_by_crawl(spark, data)
    complete = {(r.run_id, r.website, r.category) for r in pages.crawl_status(spark, data).filter(~F.col("failed")).collect()}
    want = set()
    for pair, runs in order.items():
        runs = [run for run in runs if (run, *pair) in complete]
        for before, run in zip(runs, runs[1:]):
            old, new = (items(found.get((r, *pair), [])) for r in (before, run))
            for item in old.keys() | new.keys():
                a, b = old.get(item), new.get(item)
                change = ("new" if item not in old else "gone" if item not in new
                          else None if a is None or b is None or a == b else "up" if b > a else "down")
                if change:
                    want.add((run, before, *pair, item, change, b, a))
    got = [tuple(r) for r in crawl_reports.crawl_changes(spark, data).collect()]
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_coverage_equals_python_counts(spark, folder):
    data = os.path.join(data_root(), folder)
    found, order = listings_by_crawl(spark, data)
    readable = {"price": "usd", "ram": "ram_gb", "storage": "storage_gb"}
    want = set()
    for pair, runs in order.items():
        for field in [*IDENTITY, "price"]:
            share = None
            for run in runs:
                if rows := found.get((run, *pair)):
                    filled = sum(r[field] is not None for r in rows)
                    read = sum(r[readable.get(field, field)] is not None for r in rows)
                    want.add((run, *pair, field, len(rows), filled, read, read / len(rows), share))
                    share = read / len(rows)
    got = [tuple(r) for r in crawl_reports.field_coverage(spark, data).collect()]
    assert set(got) == want and len(got) == len(want) > 0
