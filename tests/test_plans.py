"""Physical plan checks: Python only where pages or files are parsed, pruned scans."""

from __future__ import annotations

import pytest

from pricelens.operators import crawl
from pricelens.plans import analysis, cleaning, crawl_jobs, files, pages

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.clean_listings, cleaning.cheapest_listing,
                                 cleaning.dedup_exact, cleaning.capacity_modes,
                                 analysis.price_describe, analysis.price_histogram,
                                 analysis.price_kde, analysis.price_trend])
def test_no_python_in_cleaning_and_statistics(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [pages.extract_ebay, pages.extract_flipkart,
                                 pages.extract_reliance, pages.union_sites,
                                 pages.extracted_listings])
def test_one_parse_per_extraction(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert plan.count("MapInArrow") == 1


def test_appended_listings_are_not_extracted_again(spark, sf0001):
    assert "MapInArrow" not in executed_plan(pages.extract_all_sites(spark, sf0001))


def test_every_category_is_read_alone(spark, sf0001):
    plan = executed_plan(files.scan_clean_category(spark, sf0001))
    filters = [x.split("]")[0] for x in plan.split("PartitionFilters: [")[1:]]
    assert len(filters) == 3 and all(x.count("category") == 2 for x in filters)


def test_capacity_scan_reads_only_needed_columns(spark, sf0001):
    plan = executed_plan(cleaning.capacity_modes(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "price" not in schema and "model" not in schema and "ram" in schema


@pytest.mark.parametrize("same_crawl", [True, False])
def test_ledger_is_not_shuffled(spark, sf0001, scratch, same_crawl):
    ledger = crawl_jobs.visited_ledger(spark, sf0001, scratch)
    visits = spark.read.parquet(f"{sf0001}/visited_urls.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(crawl.not_visited(visits, ledger, same_crawl=same_crawl))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = plan.split("== Initial Plan ==")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 1
