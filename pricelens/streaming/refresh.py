"""Upkeep of the clean table while scraped listings arrive.

A new listing can change rows that were cleaned long before: a cheaper offer
replaces its product's row of that day, and a new most common RAM or storage
changes every value filled in with it. Cleaning all listings again would settle
that, but reads ever more. Instead each batch leaves two small tables: its
capacities, one narrow row per listing, and its cheapest offers, cleaned except
for missing capacities. From these the categories that the batch touched are
put together anew; the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import cleaning as ops
from pricelens.session import work_path
from pricelens.sources import sinks
from pricelens.sources.schemas import RAW_LISTINGS
from pricelens.sources.tables import read_fx_rates
from pricelens.streaming.ingest import StreamPaths, landing_stream, run_available, table_files, write_batch


def refresh_clean(spark: SparkSession, landing: str, paths: StreamPaths, rates: list[tuple[str, float]],
                  file_glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Take the listings available in ``landing`` into the clean table, then stop.

    The table stands in ``clean`` below ``paths.output``. Listings may arrive in any
    order and more than once. A batch tried again replaces what it left before, so
    a restart on the same checkpoint loses and repeats nothing.
    """
    capacities, offers = f"{paths.output}/capacities", f"{paths.output}/offers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = ops.parse_capacities(ops.apply_null_tokens(
            batch.select("src_order", "website", "category", "ram", "storage"), ["ram", "storage"]))
        group = F.lower("category").alias("clean_category")
        write_batch(found.select("src_order", "website", "category", "ram_gb", "storage_gb", group),
                    capacities, batch_id, ["clean_category"])
        cheapest = ops.offers_before_filling(batch, rates)
        write_batch(cheapest.withColumn("clean_category", F.col("category")), offers, batch_id, ["clean_category"])
        touched = [r[0] for r in batch.select(group).distinct().collect()]  # categories are few

        def known(path: str, like: DataFrame) -> DataFrame:
            rows = spark.read.schema(f"{_fields(like)}, batch_id bigint, clean_category string").parquet(path)
            return rows.filter(F.col("clean_category").isin(touched)).select(*like.columns)

        facts = known(capacities, found.drop("ram", "storage")).dropDuplicates(["src_order"])
        clean = ops.clean_offers(known(offers, cheapest), ops.capacity_modes(facts))
        sinks.overwrite_categories(clean, f"{paths.output}/clean")

    run_available(landing_stream(spark, landing, file_glob, files_per_batch, RAW_LISTINGS), handle, paths.checkpoint)


def _fields(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def refresh_clean_table(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the raw listings of ``data_dir`` into the clean table and return it."""
    root = work_path(spark, "refresh")
    paths = paths or StreamPaths(f"{root}/tables", f"{root}/checkpoint")
    landing, files = table_files(spark, data_dir, "raw_listings")
    refresh_clean(spark, landing, paths, read_fx_rates(spark, data_dir), file_glob=files)
    return sinks.read_clean(spark, f"{paths.output}/clean")
