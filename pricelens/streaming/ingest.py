"""Streaming extraction and crawl status over captures as they land.

Captures arrive as Parquet files in a landing folder, in any order and
sometimes twice. Both jobs read them with a file stream, process each
micro-batch with the batch operators, and write the batch's output into a
folder keyed by the batch id with a dynamic partition overwrite, so a batch
that is retried after a failure replaces its own output and nothing else.
Progress is kept in the checkpoint folder: a restart on the same checkpoint
continues with the files not yet processed.

Late captures are never dropped (no watermark). Which capture of a URL counts
(the earliest) and the status of a crawl depend on all its captures, so both
are resolved when the result is read, from everything written so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.operators import crawl, extract
from pricelens.operators.sites import PROFILES
from pricelens.session import work_path
from pricelens.sources.schemas import EXTRACTED_LISTINGS, PAGE_SNAPSHOTS
from pricelens.sources.tables import read_targets, table_path

LISTING_PAGES = ("ebay:product", "flipkart:results", "reliancedigital:product")
STATUS_PAGES = ("ebay:results", "flipkart:results", "reliancedigital:results")


@dataclass
class StreamPaths:
    """Folders of one streaming job: its output table and its checkpoint."""
    output: str
    checkpoint: str


def _captures_of(output: str) -> str:
    """Where the listing table at ``output`` keeps the record of all successful captures."""
    return f"{output.rstrip('/')}-captures"


def landing_stream(spark: SparkSession, landing: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None, schema: StructType = PAGE_SNAPSHOTS) -> DataFrame:
    """A stream of rows (captures by default) from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Write a batch's rows below its number, replacing what an earlier try of it left."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partitions).parquet(path))


def _profiles(kinds) -> dict:
    return {k: v for k, v in PROFILES.items() if k in kinds}


def _only(pages: DataFrame, kinds) -> DataFrame:
    wanted = F.lit(False)
    for k in kinds:
        site, kind = k.split(":")
        wanted = wanted | ((F.col("website") == site) & (F.col("kind") == kind))
    return pages.withColumn("html", F.when(wanted, F.col("html")))


def run_available(stream: DataFrame, handle, checkpoint: str) -> None:
    """Hand what is available to ``handle``, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_listings(spark: SparkSession, landing: str, paths: StreamPaths,
                    file_glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Process the captures available in ``landing`` into the listing table, then stop.

    Every successful capture is recorded beside the table, also one whose page
    gives no listings: it may be the earliest of its URL, which then has none.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col("status") == 200)
        write_batch(ok.select(*crawl.CAPTURE_KEY, "fetched_at", "page_id"),
                     _captures_of(paths.output), batch_id, [])
        parsed = extract.parse_pages(_only(ok, LISTING_PAGES), _profiles(LISTING_PAGES))
        rows = extract.all_listings(parsed, with_capture_time=True).dropDuplicates(
            ["page_id", "card_index"])
        write_batch(rows, paths.output, batch_id, ["website", "category"])

    run_available(landing_stream(spark, landing, file_glob, files_per_batch), handle, paths.checkpoint)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The listing table as of now: rows of the earliest capture of each URL and crawl."""
    first = (spark.read.parquet(_captures_of(output)).groupBy(*crawl.CAPTURE_KEY)
             .agg(F.min(F.struct("fetched_at", "page_id")).alias("first")))
    rows = (spark.read.schema(EXTRACTED_LISTINGS).parquet(output)
            .dropDuplicates(["page_id", "card_index"]))
    return rows.join(first.select("first.page_id"), "page_id", "left_semi").select(*extract.LISTING_OUT)


def track_status(spark: SparkSession, landing: str, paths: StreamPaths, targets: DataFrame,
                 file_glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Keep crawl facts and the status of every crawl touched, batch by batch."""
    facts_path = f"{paths.output}/facts"
    status_path = f"{paths.output}/status"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_pages(_only(batch, STATUS_PAGES), _profiles(STATUS_PAGES))
        facts = parsed.drop("cards").dropDuplicates(["page_id"])
        write_batch(facts, facts_path, batch_id, ["run_id"])
        runs = batch.select("run_id").distinct()
        known = (spark.read.parquet(facts_path).join(runs, "run_id", "left_semi")
                 .drop("batch_id").dropDuplicates(["page_id"]))
        status = crawl.crawl_status(known, targets)
        write_batch(status, status_path, batch_id, [])

    run_available(landing_stream(spark, landing, file_glob, files_per_batch), handle, paths.checkpoint)


def read_status(spark: SparkSession, output: str) -> DataFrame:
    """The latest status of every crawl and category seen so far."""
    rows = spark.read.parquet(f"{output}/status")
    latest = F.max("batch_id").over(Window.partitionBy("run_id", "website", "category"))
    return (rows.withColumn("_latest", latest).filter(F.col("batch_id") == F.col("_latest"))
            .select("run_id", "website", "category", "final_attempt", "failed", "failed_page",
                    "site_ok"))


def table_files(spark: SparkSession, data_dir: str, name: str = "page_snapshots") -> tuple[str, str]:
    """Folder and file pattern of a table, stored as one file or as a folder of parts."""
    table = table_path(data_dir, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return table, "*.parquet"
    return data_dir, f"{name}.parquet"


def incremental_ingest(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None
                       ) -> DataFrame:
    """Stream the captured pages of ``data_dir`` into raw listings and return the result."""
    root = work_path(spark, "ingest")
    paths = paths or StreamPaths(f"{root}/listings", f"{root}/checkpoint")
    landing, files = table_files(spark, data_dir)
    ingest_listings(spark, landing, paths, file_glob=files)
    return read_ingested(spark, paths.output)


def stream_crawl_status(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None
                        ) -> DataFrame:
    """Stream the captured pages of ``data_dir`` into crawl status and return the result."""
    root = work_path(spark, "crawl-status-stream")
    paths = paths or StreamPaths(f"{root}/out", f"{root}/checkpoint")
    landing, files = table_files(spark, data_dir)
    track_status(spark, landing, paths, read_targets(spark, data_dir), file_glob=files)
    return read_status(spark, paths.output)
