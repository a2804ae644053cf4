"""Declared schemas of the input tables and of the listing tables we produce."""

from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CRAWL_TARGETS = _schema(
    ("target_id", L), ("website", S), ("category", S), ("url", S), ("page_param", S),
    ("first_page", I), ("max_pages", I), ("base_url", S))

FX_RATES = _schema(("priority", I), ("marker", S), ("usd_rate", D))

PAGE_SNAPSHOTS = _schema(
    ("page_id", L), ("run_id", S), ("target_id", L), ("website", S), ("category", S),
    ("attempt", I), ("kind", S), ("page_number", I), ("url", S), ("status", I),
    ("fetched_at", TS), ("html", S))

VISITED_URLS = _schema(("url", S), ("website", S), ("category", S), ("run_id", S),
                       ("saved_at", TS))

RAW_LISTINGS = _schema(
    ("src_order", L), ("brand", S), ("model", S), ("processor", S), ("ram", S),
    ("storage", S), ("price", S), ("website", S), ("category", S), ("scraping_date", DT),
    ("promotion", S))

LISTING_CSV_CHUNKS = _schema(("chunk_id", L), ("file_path", S), ("chunk_no", I),
                             ("written_at", TS), ("body", S))

PAGES = _schema(("page_id", L), ("url", S), ("html", S))

TABLE_SCHEMAS = {
    "crawl_targets": CRAWL_TARGETS,
    "fx_rates": FX_RATES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "visited_urls": VISITED_URLS,
    "raw_listings": RAW_LISTINGS,
    "listing_csv_chunks": LISTING_CSV_CHUNKS,
    "pages": PAGES,
}

# The ten listing columns, in file order.
LISTING_COLUMNS = ["brand", "model", "processor", "ram", "storage", "price", "website",
                   "category", "scraping_date", "promotion"]
# Listing columns that hold scraped text.
TEXT_COLUMNS = ["brand", "model", "processor", "ram", "storage", "price"]
# Columns that name one product offer on one day, inside one source file.
PRODUCT_DAY_KEY = ["website", "category", "brand", "model", "processor", "ram", "storage",
                   "scraping_date"]

CLEAN_LISTINGS = _schema(
    ("src_order", L), ("brand", S), ("model", S), ("processor", S), ("ram", S),
    ("storage", S), ("price", D), ("website", S), ("category", S), ("scraping_date", DT),
    ("promotion", S))

# Listings extracted from pages, before cleaning.
EXTRACTED_LISTINGS = _schema(
    ("page_id", L), ("card_index", I), ("run_id", S), ("url", S), ("brand", S),
    ("model", S), ("processor", S), ("ram", S), ("storage", S), ("price", S),
    ("website", S), ("category", S), ("scraping_date", DT), ("promotion", S))
