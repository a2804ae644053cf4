"""Tables the jobs write: raw listings, clean listings, crawl status and the ledger.

All writers target folders the caller passes in (on a cluster, a shared
folder). Crawl status is versioned: a change writes a new version folder and
readers take the newest, so a lost task or job never leaves a half-written table
behind. The ledger is bucketed by URL and grows by appending; only clearing it
writes a new version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.sources.schemas import CLEAN_LISTINGS, EXTRACTED_LISTINGS

LEDGER_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                              for c in ("run_id", "website", "category", "url")])
LEDGER_BUCKET_KEYS = ["website", "category", "url"]
CRAWL_STATUS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("website", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("final_attempt", T.IntegerType()),
    T.StructField("failed", T.BooleanType()), T.StructField("failed_page", T.IntegerType()),
    T.StructField("site_ok", T.BooleanType())])


def append_listings(rows: DataFrame, path: str) -> bool:
    """Append raw listing rows, partitioned by website and category.

    An empty batch writes nothing (no rows and no files). Returns whether
    anything was written.
    """
    if rows.isEmpty():
        return False
    rows.write.mode("append").partitionBy("website", "category").parquet(path)
    return True


def replace_attempts(rows: DataFrame, path: str) -> None:
    """Add raw listing rows to a table that keeps every crawl attempt apart.

    The table is partitioned by website and category, then by crawl and attempt.
    An attempt written again replaces its own rows; all others stay.
    """
    keys = ["website", "category", "run_id", "attempt"]
    (rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def read_listings(spark: SparkSession, path: str, schema: T.StructType = EXTRACTED_LISTINGS
                  ) -> DataFrame:
    """A listing table written by :func:`append_listings` (empty if it does not exist)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def overwrite_categories(clean: DataFrame, path: str) -> None:
    """Write clean rows per category, replacing only the categories present in ``clean``."""
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("category").parquet(path))


def read_clean(spark: SparkSession, path: str, category: str | None = None,
               schema: T.StructType = CLEAN_LISTINGS) -> DataFrame:
    """The clean table, or one category of it (read with partition pruning)."""
    df = spark.read.schema(schema).parquet(path)
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df.select(*schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, path: str) -> dict[int, tuple[str, bool]]:
    """Folder of every version of a table, in order, and whether its first write was finished."""
    if not _exists(spark, path):
        return {}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version-"):
            out[int(name.split("-")[1])] = f"{path}/{name}", fs.exists(status.getPath().suffix("/_SUCCESS"))
    return dict(sorted(out.items()))


def _newest(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version."""
    finished = [folder for folder, done in _versions(spark, path).values() if done]
    return finished[-1] if finished else None


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path`` and return its number."""
    version = max(_versions(df.sparkSession, path), default=-1) + 1
    df.write.mode("errorifexists").parquet(f"{path}/version-{version:06d}")
    return version


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a versioned table; a missing table reads as empty."""
    newest = _newest(spark, path)
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def _ledger_table(spark: SparkSession, folder: str) -> str:
    """Name of the catalog table over a ledger version, whose folder name ends in its bucket count.

    Spark only knows of buckets through its catalog, so each session that opens
    a ledger declares the table anew over the same files.
    """
    name = f"visited_urls_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    columns = ", ".join(f"{c} STRING" for c in LEDGER_SCHEMA.fieldNames())
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY "
              f"({', '.join(LEDGER_BUCKET_KEYS)}) INTO {folder.rsplit('-', 1)[1]} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)  # another session may have appended
    return name


def _insert_visits(spark: SparkSession, visits: DataFrame, folder: str) -> None:
    # One task for each bucket, so a write adds at most one file to it.
    (visits.select(*LEDGER_SCHEMA.fieldNames())
     .repartition(int(folder.rsplit("-", 1)[1]), *LEDGER_BUCKET_KEYS)
     .write.insertInto(_ledger_table(spark, folder)))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger of visited URLs; a missing ledger reads as empty.

    Joins and groups on site, category and URL don't shuffle it. Visits that
    two merges added at the same time count once.
    """
    newest = _newest(spark, path)
    if newest is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.table(_ledger_table(spark, newest)).dropDuplicates()


def write_ledger(spark: SparkSession, ledger: DataFrame, path: str) -> int:
    """Replace the ledger by ``ledger``, as its next version, and return the version's number.

    A version has as many buckets as the session has shuffle partitions.
    """
    version = max(_versions(spark, path), default=-1) + 1
    buckets = spark.conf.get("spark.sql.shuffle.partitions")
    _insert_visits(spark, ledger, f"{path}/version-{version:06d}-buckets-{buckets}")
    return version


def append_visits(spark: SparkSession, visits: DataFrame, path: str) -> None:
    """Add rows that the ledger lacks, without rewriting it; starts a missing ledger."""
    newest = _newest(spark, path)
    if newest is None:
        write_ledger(spark, visits, path)
    else:
        _insert_visits(spark, visits, newest)


def read_crawl_status(spark: SparkSession, path: str) -> DataFrame:
    """The newest crawl status of a site; empty before its first crawl."""
    return read_version(spark, path, CRAWL_STATUS_SCHEMA)
