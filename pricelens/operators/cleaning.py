"""Cleaning of raw listings: the steps of the cleaning run as DataFrame transforms.

The raw files were cleaned one ``(website, category)`` file at a time, so that
pair is a hidden key of the capacity modes and of deduplication. Here all pairs
are cleaned in one plan:

1. null tokens become nulls;
2. RAM and storage parse to gigabytes; each pair's most common value (over all
   its rows, before anything is dropped) fills the gaps;
3. prices convert to dollars, model and processor text is normalised, every
   string is lower-cased;
4. rows without brand or price go (a missing model becomes the text ``nan``),
   then rows without processor or date;
5. per product and day (within the pair) the cheapest row stays, ties to the
   earliest row.

Step 5 is a grouped ``min`` over a struct ``(price, order..., rest...)``, which
Spark aggregates partially before the shuffle, so one hot product does not land
whole in one task. It also subsumes the exact-duplicate removal of the
original run: equal rows have equal prices and the earliest wins either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.listing import (clean_model, clean_processor, format_capacity,
                                         parse_capacity, price_to_usd)
from pricelens.functions.text import null_token_to_null
from pricelens.operators.joins import join_small
from pricelens.sources.schemas import LISTING_COLUMNS, PRODUCT_DAY_KEY, TEXT_COLUMNS
from pricelens.sources.tables import spread

PAIR = ["website", "category"]
STRING_COLUMNS = ["brand", "model", "processor", "ram", "storage", "website", "category",
                  "promotion"]


def apply_null_tokens(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Turn whole-field null tokens (``N/A``, ``nan``, empty, ...) into nulls."""
    return df.withColumns({c: null_token_to_null(c) for c in columns})


def parse_capacities(df: DataFrame) -> DataFrame:
    """Add ``ram_gb`` and ``storage_gb``: the capacities read as gigabytes."""
    return df.withColumns({"ram_gb": parse_capacity("ram"),
                           "storage_gb": parse_capacity("storage")})


def capacity_modes(parsed: DataFrame, group: Sequence[str] = PAIR) -> DataFrame:
    """Most common parsed RAM and storage per group, ties to the smallest value.

    ``parsed`` must hold one row per listing (copies removed). ``mode`` keeps a
    value-to-count map per group and merges maps after a partial aggregation,
    so the shuffle carries one small map per group and task.
    """
    return parsed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.mode("ram_gb", True).alias("ram_mode"),
        F.mode("storage_gb", True).alias("storage_mode"),
        F.count("ram_gb").alias("ram_parsed"),
        F.count("storage_gb").alias("storage_parsed"))


def impute_capacities(parsed: DataFrame, modes: DataFrame,
                      group: Sequence[str] = PAIR) -> DataFrame:
    """Fill null ``ram_gb``/``storage_gb`` with the group's mode (null if it has none)."""
    joined = join_small(parsed, modes.select(*group, "ram_mode", "storage_mode"), list(group),
                        "left")
    return (joined
            .withColumn("ram_gb", F.coalesce("ram_gb", "ram_mode"))
            .withColumn("storage_gb", F.coalesce("storage_gb", "storage_mode"))
            .drop("ram_mode", "storage_mode"))


def imputed_capacities(rows: DataFrame, distinct_key: str | None = "src_order",
                       group: Sequence[str] = PAIR) -> DataFrame:
    """``rows`` with parsed and mode-filled ``ram_gb`` and ``storage_gb``.

    Modes are counted over distinct listings: ``distinct_key`` names the column
    whose equal values are copies of one listing (None when rows are distinct).
    """
    counted = rows.select(*group, *([distinct_key] if distinct_key else []), "ram", "storage")
    if distinct_key:
        counted = counted.dropDuplicates([distinct_key])
    modes = capacity_modes(parse_capacities(counted), group)
    return impute_capacities(parse_capacities(spread(rows)), modes, group)


def clean_values(imputed: DataFrame, rates: Sequence[tuple[str, float]]) -> DataFrame:
    """Rewrite every listing value into its clean form and lower-case all strings."""
    cleaned = imputed.withColumns({
        "ram": format_capacity("ram_gb"),
        "storage": format_capacity("storage_gb"),
        "price": price_to_usd("price", rates),
        "model": clean_model("brand", "model"),
        "processor": clean_processor("processor"),
    }).drop("ram_gb", "storage_gb")
    return cleaned.withColumns({c: F.lower(c) for c in STRING_COLUMNS})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without brand or price; a missing model becomes the text ``nan``."""
    return (df.withColumn("model", F.coalesce(F.col("model"), F.lit("nan")))
            .filter(F.col("brand").isNotNull() & F.col("price").isNotNull()))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows whose processor or capture date is missing (they cannot be grouped)."""
    return df.filter(F.col("processor").isNotNull() & F.col("scraping_date").isNotNull())


def keep_cheapest(df: DataFrame, keys: Sequence[str] = PRODUCT_DAY_KEY,
                  order: Sequence[str] = ("src_order",), price: str = "price",
                  eligible: Column | None = None) -> DataFrame:
    """Keep the whole lowest-priced row per key; ties go to the smallest ``order``.

    ``order`` must identify a row within its key. Only rows with a price (and,
    if given, ``eligible`` true) compete; keys without such a row give none.
    The row filter is applied inside the aggregate, so the optimizer does not
    copy the expressions that compute the filtered columns into a pushed-down
    filter.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order and c != price]
    ok = F.col(price).isNotNull() if eligible is None else (F.col(price).isNotNull() & eligible)
    row = F.struct(F.col(price).alias(price), *[F.col(c) for c in order],
                   *[F.col(c) for c in rest])
    best = F.min(F.when(ok, row)).alias("_best")
    return (df.groupBy(*keys).agg(best).filter(F.col("_best").isNotNull())
            .select(*keys, "_best.*").select(*df.columns))


def clean_listings(raw: DataFrame, rates: Sequence[tuple[str, float]],
                   order: Sequence[str] = ("src_order",),
                   distinct_key: str | None = "src_order") -> DataFrame:
    """The whole cleaning run over all ``(website, category)`` pairs at once.

    ``raw`` holds the ten listing columns as text plus the ``order`` columns
    (file position). Returns the ten cleaned columns plus ``order``, one row
    per product and day of each pair.
    """
    rows = apply_null_tokens(raw.select(*order, *LISTING_COLUMNS))
    cleaned = clean_values(imputed_capacities(rows, distinct_key), rates)
    cleaned = cleaned.withColumn("model", F.coalesce(F.col("model"), F.lit("nan")))
    complete = (F.col("brand").isNotNull() & F.col("processor").isNotNull()
                & F.col("scraping_date").isNotNull())
    return keep_cheapest(cleaned, PRODUCT_DAY_KEY, order, eligible=complete) \
        .select(*order, *LISTING_COLUMNS)


def offers_before_filling(listings: DataFrame, rates: Sequence[tuple[str, float]]) -> DataFrame:
    """The cheapest offers of some listings, cleaned but with missing capacities still missing.

    Capacities are filled with the most common value of the listing's website and
    category, which later listings may change. All else is settled here: the
    cheapest offers of all listings are found among those of their parts (see
    :func:`clean_offers`). ``of_website`` and ``of_category`` keep the pair as scraped.
    """
    rows = parse_capacities(apply_null_tokens(listings.select("src_order", *LISTING_COLUMNS)))
    rows = rows.withColumns({"of_website": F.col("website"), "of_category": F.col("category")})
    cleaned = clean_values(spread(rows), rates).withColumn("model", F.coalesce("model", F.lit("nan")))
    complete = (F.col("brand").isNotNull() & F.col("processor").isNotNull() & F.col("scraping_date").isNotNull())
    return keep_cheapest(cleaned, [*PRODUCT_DAY_KEY, "of_website", "of_category"], eligible=complete)


def clean_offers(offers: DataFrame, modes: DataFrame) -> DataFrame:
    """Clean listings from :func:`offers_before_filling` of all their parts and the capacity modes."""
    pair = ["of_website", "of_category"]
    fill = modes.select(F.col("website").alias("of_website"), F.col("category").alias("of_category"),
                        F.lower(format_capacity("ram_mode")).alias("usual_ram"),
                        F.lower(format_capacity("storage_mode")).alias("usual_storage"))
    filled = join_small(offers, fill, pair, "left").withColumns({
        "ram": F.coalesce("ram", "usual_ram"), "storage": F.coalesce("storage", "usual_storage")})
    return keep_cheapest(filled.select("src_order", *LISTING_COLUMNS))


def dedup_exact(raw: DataFrame, key: str = "src_order") -> DataFrame:
    """One row per distinct combination of the ten listing columns.

    Values compare exactly (null equals null); ``key`` becomes the smallest of
    the combination's rows and ``copies`` counts its distinct keys.
    """
    return (raw.groupBy(*LISTING_COLUMNS)
            .agg(F.min(key).alias(key), F.count_distinct(key).alias("copies"))
            .select(key, *LISTING_COLUMNS, "copies"))


def cheapest_raw_listing(raw: DataFrame, rates: Sequence[tuple[str, float]]) -> DataFrame:
    """Cheapest raw listing per product text and day, prices in dollars.

    Null tokens become nulls, prices convert to dollars; rows with a null price
    or grouping column are dropped; text compares exactly as scraped.
    """
    rows = apply_null_tokens(raw.select("src_order", *LISTING_COLUMNS))
    rows = spread(rows).withColumn("price", price_to_usd("price", rates))
    complete = F.lit(True)
    for c in PRODUCT_DAY_KEY:
        complete = complete & F.col(c).isNotNull()
    return keep_cheapest(rows, PRODUCT_DAY_KEY, ["src_order"], eligible=complete)


def cleaning_funnel(raw: DataFrame, rates: Sequence[tuple[str, float]],
                    reuse=None) -> DataFrame:
    """Rows per ``(website, category)`` left after each stage of the cleaning run.

    Stages: ``raw`` (distinct listings), ``with_brand_price``, ``distinct_rows``
    (no two rows equal in all ten cleaned columns), ``with_keys`` (processor and
    date present) and ``final`` (cheapest per product and day). The cleaned
    rows feed several counts; ``reuse`` (for example a checkpoint) lets the
    caller compute them once.
    """
    rows = apply_null_tokens(raw.select("src_order", *LISTING_COLUMNS)) \
        .dropDuplicates(["src_order"])
    cleaned = clean_values(imputed_capacities(rows, None), rates)
    flagged = cleaned.withColumn("_complete", F.col("brand").isNotNull()
                                 & F.col("price").isNotNull())
    if reuse is not None:
        flagged = reuse(flagged)
    complete = drop_incomplete(flagged.filter("_complete")).drop("_complete")
    combos = complete.groupBy(*LISTING_COLUMNS).agg(F.lit(1).alias("_one"))
    keyed = drop_null_keys(combos)
    products = keyed.groupBy(*PRODUCT_DAY_KEY).agg(F.lit(1).alias("_one"))

    def per_pair(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name))

    stage1 = flagged.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(F.col("_complete"), 1)).alias("with_brand_price"))
    out = (stage1.join(per_pair(combos, "distinct_rows"), PAIR, "left")
           .join(per_pair(keyed, "with_keys"), PAIR, "left")
           .join(per_pair(products, "final"), PAIR, "left"))
    return out.select(*PAIR, "raw", "with_brand_price",
                      *[F.coalesce(c, F.lit(0)).alias(c)
                        for c in ("distinct_rows", "with_keys", "final")])
