"""Jobs that read the raw CSV files and write listing tables.

Jobs that write take an output folder; the registered variants write to a new
folder under the session's checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import cleaning as ops
from pricelens.plans import cleaning as cleaning_jobs
from pricelens.plans import pages as page_jobs
from pricelens.session import materialize, work_path
from pricelens.sources import csv_files, sinks
from pricelens.sources.schemas import CLEAN_LISTINGS, EXTRACTED_LISTINGS, LISTING_COLUMNS
from pricelens.sources.tables import read_fx_rates, read_table


CSV_ORDER = ("written_at", "chunk_id", "rec_index")
PASSED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("record_no", T.LongType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("chunk_id", T.LongType()),
    T.StructField("rec_index", T.IntegerType()),
    *[T.StructField(c, T.DateType() if c == "scraping_date" else T.StringType()) for c in LISTING_COLUMNS]])
CLEAN_FILE_SCHEMA = T.StructType([f for f in CLEAN_LISTINGS.fields if f.name != "src_order"])


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV records as typed listing rows, numbered per file after the header."""
    rows = csv_files.scan_raw_csv(spark, data_dir)
    return rows.select("file_path", "record_no", *LISTING_COLUMNS)


def checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw CSV records with the first failed check as ``reason``, null when they pass."""
    rows = csv_files.scan_raw_csv(spark, data_dir)
    return materialize(rows.withColumn("reason", csv_files.validation_reason(rows))
                       .select(*PASSED_SCHEMA.names, "fields", "reason"))


def validate_raw_csv(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                     passed: str | None = None) -> DataFrame:
    """Records that break the listing file format, with the first failed check.

    The failing records are written to a quarantine table (``quarantine``, or
    a new folder) and read back. The others become the newest version of the
    table ``passed`` (by default the quarantine's path with ``-passed``), which
    :func:`clean_raw_files` can clean.
    """
    rows = checked_records(spark, data_dir)
    quarantine = quarantine or work_path(spark, "quarantine")
    rows.filter(F.col("reason").isNotNull()).select("file_path", "record_no", "reason", "fields") \
        .write.mode("append").parquet(quarantine)
    sinks.write_version(rows.filter(F.col("reason").isNull()).select(*PASSED_SCHEMA.names),
                        passed or f"{quarantine.rstrip('/')}-passed")
    return spark.read.parquet(quarantine).select("file_path", "record_no", "reason")


def cleaned_raw_files(spark: SparkSession, data_dir: str, passed: str | None = None) -> DataFrame:
    """Every ``<website>_<category>`` source cleaned as one file, in write order.

    With ``passed``, only the records that :func:`validate_raw_csv` wrote there count.
    """
    if passed is None:
        chunks = read_table(spark, data_dir, "listing_csv_chunks")
        records = csv_files.chunk_records(chunks).filter(~F.col("is_header"))
        rows = csv_files.typed_listing(records)
        site, category = csv_files.file_pair(F.col("file_path"))
        rows = rows.withColumns({"website": site, "category": category})
        # Cleaning reads the records twice (capacity modes, then rows): split the files once.
        rows = materialize(rows.select(*CSV_ORDER, *LISTING_COLUMNS))
    else:
        rows = sinks.read_version(spark, passed, PASSED_SCHEMA).select(*CSV_ORDER, *LISTING_COLUMNS)
    clean = ops.clean_listings(rows, read_fx_rates(spark, data_dir), order=CSV_ORDER,
                               distinct_key=None)
    return clean.select(*LISTING_COLUMNS)


def clean_raw_files(spark: SparkSession, data_dir: str, out: str | None = None,
                    passed: str | None = None) -> DataFrame:
    """Cleaning entry point: raw CSV files in, one clean output per category.

    Each category present replaces that category's earlier output in ``out``.
    With ``passed``, the validated records of that table are cleaned instead of all.
    """
    out = out or work_path(spark, "clean-files")
    sinks.overwrite_categories(cleaned_raw_files(spark, data_dir, passed), out)
    return sinks.read_clean(spark, out, schema=CLEAN_FILE_SCHEMA)


def load_valid_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the raw CSV files end to end and account for every file.

    Below ``out`` (or a new folder) the job writes three tables: ``quarantine`` with
    the records that break the format and why, ``passed`` with the others, and
    ``clean`` with the clean listings made of these, each with the file it stems from.
    The first two get a new version on every run; in the clean table each
    category present replaces its earlier rows. Returns one row per file: how many
    records it has, how many were quarantined and passed, how many clean rows stem
    from it, and the first and last capture day of its passed records.
    """
    out = out or work_path(spark, "valid-files")
    records = checked_records(spark, data_dir)
    passed = F.col("reason").isNull()
    sinks.write_version(records.filter(~passed).select("file_path", "record_no", "reason", "fields"),
                        f"{out}/quarantine")
    sinks.write_version(records.filter(passed).select(*PASSED_SCHEMA.names), f"{out}/passed")
    clean = ops.clean_listings(sinks.read_version(spark, f"{out}/passed", PASSED_SCHEMA),
                               read_fx_rates(spark, data_dir), order=(*CSV_ORDER, "file_path"), distinct_key=None)
    clean = materialize(clean.select(*LISTING_COLUMNS, "file_path"))
    sinks.overwrite_categories(clean, f"{out}/clean")

    files = read_table(spark, data_dir, "listing_csv_chunks").select("file_path").distinct()
    date = F.when(passed, F.col("scraping_date"))
    read = records.groupBy("file_path").agg(
        F.count("*").alias("records"), F.count("reason").alias("quarantined"), F.count_if(passed).alias("passed"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    kept = clean.groupBy("file_path").agg(F.count("*").alias("clean_rows"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "quarantined", "passed", "clean_rows")]
    return (files.join(read, "file_path", "left").join(kept, "file_path", "left")
            .select("file_path", *counts, "first_date", "last_date"))


def sink_clean_overwrite(spark: SparkSession, data_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Clean listings written per category (written categories replaced), read back."""
    out = out or work_path(spark, "clean")
    sinks.overwrite_categories(cleaning_jobs.clean_listings(spark, data_dir), out)
    return sinks.read_clean(spark, out)


def scan_clean_category(spark: SparkSession, data_dir: str, category: str | None = None,
                        clean_path: str | None = None) -> DataFrame:
    """One category of the clean table, read with partition pruning.

    Without ``clean_path`` the clean table is first written from the raw
    listings. Without ``category`` every category of the table is read, each by a
    read of its own, and the reads are stacked.
    """
    if clean_path is None:
        clean_path = work_path(spark, "clean")
        sinks.overwrite_categories(cleaning_jobs.clean_listings(spark, data_dir), clean_path)
    if category is not None:
        return sinks.read_clean(spark, clean_path, category)
    found = sinks.read_clean(spark, clean_path).select("category").distinct().orderBy("category").collect()
    reads = [sinks.read_clean(spark, clean_path, r.category) for r in found]
    return reduce(DataFrame.unionByName, reads) if reads else sinks.read_clean(spark, clean_path)


def sink_raw_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extracted listings appended to the raw listing table, read back."""
    out = out or work_path(spark, "raw-listings")
    sinks.append_listings(materialize(page_jobs.extracted_listings(spark, data_dir)), out)
    return sinks.read_listings(spark, out, EXTRACTED_LISTINGS)
