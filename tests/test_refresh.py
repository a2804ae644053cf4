"""The clean table kept up to date batch by batch equals cleaning everything at once."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from pricelens.operators.cleaning import clean_listings
from pricelens.plans import cleaning
from pricelens.sources import sinks
from pricelens.sources.schemas import RAW_LISTINGS
from pricelens.sources.tables import read_fx_rates
from pricelens.streaming.ingest import StreamPaths
from pricelens.streaming.refresh import refresh_clean


@pytest.mark.parametrize("folder, backwards", [("sf0.01", False), ("odd", True)])
def test_batches_and_restarts_give_the_whole_table(spark, scratch, folder, backwards):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(f"{data}/raw_listings.parquet")
    size = -(-len(table) // 4)
    parts = [table.slice(k * size, size + 50) for k in range(4)]  # 50 rows arrive again with the next part
    paths = StreamPaths(f"{scratch}/out", f"{scratch}/checkpoint")
    os.makedirs(f"{scratch}/landing")
    for k, part in enumerate(reversed(parts) if backwards else parts):
        pq.write_table(part, f"{scratch}/landing/{k}.parquet")
        if k:  # the first run finds two files
            refresh_clean(spark, f"{scratch}/landing", paths, read_fx_rates(spark, data), files_per_batch=1)
    got = sorted(map(repr, sinks.read_clean(spark, f"{scratch}/out/clean").collect()))
    want = cleaning.clean_listings(spark, data).select(*sinks.CLEAN_LISTINGS.names)
    assert got == sorted(map(repr, want.collect()))


def test_a_new_usual_capacity_changes_earlier_rows(spark, scratch):
    # Made-up listings; the second batch makes 16 GB more common than 8 GB.
    def row(order, ram, price, category="laptops"):
        return order, "b", "m", "p", ram, "1 TB", price, "ebay", category, dt.date(2025, 1, 1), "discount"

    paths = StreamPaths(f"{scratch}/out", f"{scratch}/checkpoint")
    batches = [[row(1, "8 GB", "$5"), row(2, None, "$9"), row(3, "4 GB", "$1", "tablets")],
               [row(4, "16 GB", "$7"), row(5, "16 GB", "$8")]]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, RAW_LISTINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        refresh_clean(spark, f"{scratch}/landing", paths, [])
        seen.append({(r.src_order, r.ram, r.price) for r in sinks.read_clean(spark, f"{scratch}/out/clean").collect()})
    assert seen == [{(1, "8 gb", 5.0), (3, "4 gb", 1.0)}, {(1, "8 gb", 5.0), (4, "16 gb", 7.0), (3, "4 gb", 1.0)}]
    everything = spark.createDataFrame(random.sample(sum(batches, []), 5), RAW_LISTINGS)
    assert {(r.src_order, r.ram, r.price) for r in clean_listings(everything, []).collect()} == seen[1]
