"""Streaming jobs: a restart on the same checkpoint loses and repeats nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pricelens.plans import pages
from pricelens.streaming import ingest
from pricelens.sources.tables import read_targets
from tests import pagefixtures as pf

KEY = ["page_id", "card_index"]


def land(sf_dir: str, landing: str, parts: int, which) -> None:
    """Write slices ``which`` of the capture table, split in stored (arrival) order."""
    table = pq.read_table(os.path.join(sf_dir, "page_snapshots.parquet"))
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size),
                       os.path.join(landing, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_restart_equals_batch_extraction(spark, folder, scratch):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = ingest.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    land(sf001, landing, 4, [0, 1])
    ingest.ingest_listings(spark, landing, paths, files_per_batch=1)
    first = ingest.read_ingested(spark, paths.output).count()
    land(sf001, landing, 4, [2, 3])
    ingest.ingest_listings(spark, landing, paths, files_per_batch=1)
    ingest.ingest_listings(spark, landing, paths, files_per_batch=1)
    got = ingest.read_ingested(spark, paths.output)
    want = pages.extract_all_sites(spark, sf001)
    rows = sorted(map(tuple, got.select(*want.columns).collect()))
    assert first > 0
    assert len(rows) == len(set(r[:2] for r in rows))
    assert rows == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_stream_restart_equals_batch_status(spark, folder, scratch):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = ingest.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    targets = read_targets(spark, sf001)
    land(sf001, landing, 3, [0])
    ingest.track_status(spark, landing, paths, targets, files_per_batch=1)
    land(sf001, landing, 3, [1, 2])
    ingest.track_status(spark, landing, paths, targets, files_per_batch=1)
    got = sorted(map(tuple, ingest.read_status(spark, paths.output).collect()))
    want = sorted(map(tuple, pages.crawl_status(spark, sf001).collect()))
    assert got == want


def test_an_earliest_capture_without_cards_leaves_no_listings(spark, scratch):
    # Made-up pages: the later capture of the first URL has a card, the earliest one has none.
    card = pf.flipkart_card("Brand Model (Red, 128 GB)", ["8 GB RAM | 128 GB ROM"], "₹1", False)
    url = "https://f.example/s?q=s&page=%d"
    page = ("flipkart", "smartphones", "results")
    rows = [pf.snapshot(1, *page, 1, url % 1, pf.flipkart_results([card]), minutes=9),
            pf.snapshot(2, *page, 1, url % 1, pf.flipkart_results([]), minutes=1),
            pf.snapshot(3, *page, 2, url % 2, pf.flipkart_results([card, card]), minutes=2)]
    landing = os.path.join(scratch, "data", "page_snapshots.parquet")
    for row in rows:  # one file each, so every capture is a batch of its own
        pf.frame(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
    paths = ingest.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    ingest.ingest_listings(spark, landing, paths, files_per_batch=1)
    got = sorted(map(tuple, ingest.read_ingested(spark, paths.output).collect()))
    batch = pages.extract_all_sites(spark, os.path.join(scratch, "data"))
    assert got == sorted(map(tuple, batch.collect())) and [r[:2] for r in got] == [(3, 0), (3, 1)]
