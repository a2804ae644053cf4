"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work at least one task per core.

    A table stored as one small file scans as a single split, which would run
    all per-row parsing in one task. Only then is the scan spread round-robin
    over the cluster's default parallelism; large tables already scan as many
    splits and are left alone (no extra shuffle).
    """
    if _shuffles(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_SHUFFLING = ("Aggregate", "Join", "Repartition", "Window", "Sort", "Expand", "Deduplicate")


def _shuffles(df: DataFrame) -> bool:
    """Whether the plan already has a shuffle (its partition count is set by that shuffle)."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(op in plan for op in _SHUFFLING)


def task_count(spark: SparkSession) -> int:
    """Partitions for a CPU-heavy stage: at least one task per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def read_fx_rates(spark: SparkSession, data_dir: str) -> list[tuple[str, float]]:
    """Currency markers and rates in priority order.

    The rate table is configuration (one row per currency), so it is read to
    the driver and compiled into a ``when`` chain.
    """
    rows = read_table(spark, data_dir, "fx_rates").orderBy("priority").collect()
    return [(r["marker"], float(r["usd_rate"])) for r in rows]


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_targets")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All captured responses (any status)."""
    return read_table(spark, data_dir, "page_snapshots")


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful captures only, one row per ``page_id``.

    Rows delivered twice are identical, so one per ``page_id`` is kept. The
    status filter is pushed into the Parquet scan.
    """
    pages = read_pages(spark, data_dir).filter(F.col("status") == 200)
    return pages.dropDuplicates(["page_id"]).drop("status")
