"""Per-site extraction: parsed pages to raw listing rows.

All functions take the output of :func:`parse_pages` (one row per capture with
its ``found`` and ``cards`` selections, no HTML) and return raw listing text as
the site shows it: case, units and currency marks stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import cards as cardfn
from pricelens.functions.text import strip
from pricelens.operators.markup import exists, first, html_select, values
from pricelens.operators.sites import EBAY_SPEC_BLOCKS, PROFILES, ebay_spec_pick

PAGE_COLUMNS = ["page_id", "run_id", "target_id", "website", "category", "attempt", "kind",
                "page_number", "url", "status", "fetched_at"]
LISTING_OUT = ["page_id", "card_index", "run_id", "url", "brand", "model", "processor", "ram",
               "storage", "price", "website", "category", "scraping_date", "promotion"]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_pages(pages: DataFrame, profiles: dict | None = None) -> DataFrame:
    """Parse successful captures with their site's profile (one parse per row).

    Rows with another status, or without a profile, are kept with empty
    selections, so crawl bookkeeping still sees them.
    """
    profiles = PROFILES if profiles is None else profiles
    name = F.when(F.col("status") == 200, F.concat_ws(":", "website", "kind"))
    keep = [c for c in PAGE_COLUMNS if c in pages.columns]
    return html_select(pages, profiles, name, keep=keep)


def promotion_text(marked: Column) -> Column:
    return F.when(marked, F.lit("discount")).otherwise(F.lit("no discount"))


FIELDS = ["brand", "model", "processor", "ram", "storage", "price", "promotion", "card_error"]


def _row(**fields: Column) -> Column:
    """One listing as a struct with the same fields (and types) for every site."""
    cols = []
    for name in FIELDS:
        value = fields.get(name)
        if value is None:
            value = F.lit(False) if name == "card_error" else F.lit(None).cast("string")
        cols.append(value.alias(name))
    return F.struct(*cols)


def ebay_spec_fields(found: Column) -> dict[str, Column]:
    """The five spec fields of an eBay product page: first matching selector wins, stripped."""
    return {f: strip(F.coalesce(*[first(found, ebay_spec_pick(f, i))
                                  for i in range(len(blocks))]))
            for f, blocks in EBAY_SPEC_BLOCKS.items()}


def ebay_row(found: Column) -> Column:
    return _row(**ebay_spec_fields(found), price=strip(first(found, "price")),
                promotion=promotion_text(exists(found, "promotion")))


def flipkart_card_fields(card: Column) -> dict[str, Column]:
    """Title, price, list-price marker and bullets of one Flipkart card."""
    found = card["found"]
    return {"title": first(found, "title"), "price": strip(first(found, "price")),
            "has_list_price": exists(found, "list_price"), "bullets": values(found, "bullets")}


def prepared_cards(cards: Column) -> Column:
    """The product cards of a page as structs of their plain fields."""
    return F.transform(_card_list(cards, "card"), lambda c: F.struct(
        *[v.alias(k) for k, v in flipkart_card_fields(c).items()]))


def flipkart_row(c: Column, category: Column) -> Column:
    """A listing from one prepared card (see :func:`prepared_cards`)."""
    specs = cardfn.card_specs(category, c["bullets"])
    return _row(brand=cardfn.title_brand(c["title"]), model=cardfn.title_model(c["title"]),
                processor=specs["processor"], ram=specs["ram"], storage=specs["storage"],
                price=c["price"], promotion=promotion_text(c["has_list_price"]),
                card_error=cardfn.card_error(category, c["title"], c["bullets"]))


def _card_list(cards: Column, name: str) -> Column:
    return F.filter(cards, lambda c: c["set"] == name)


def reliance_spec_map(cards: Column) -> Column:
    """Two-cell spec rows folded into a map (rows with other than two child nodes ignored;
    when a label repeats, the last row wins)."""
    rows = F.transform(
        F.filter(_card_list(cards, "spec"), lambda c: first(c["found"], "children") == "2"),
        lambda c: F.struct(strip(first(c["found"], "label")).alias("label"),
                           strip(first(c["found"], "value")).alias("value")))
    last_wins = F.filter(rows, lambda e, i: ~F.exists(
        F.slice(rows, i + 2, F.greatest(F.size(rows), F.lit(1))),
        lambda later: later["label"] == e["label"]))
    return F.map_from_entries(last_wins)


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def reliance_row(found: Column, specs: Column) -> Column:
    def spec(label: str) -> Column:
        return F.try_element_at(specs, F.lit(label))

    series, model = _non_empty(spec("Series")), _non_empty(spec("Model"))
    return _row(
        brand=spec("Brand"),
        model=F.coalesce(F.when(series.isNotNull() & model.isNotNull(),
                                F.concat(series, F.lit(" "), model)), series, model),
        processor=spec("Processor"), ram=spec("Memory (RAM)"),
        storage=F.coalesce(_non_empty(spec("Hard Drive")), _non_empty(spec("Internal Storage"))),
        price=strip(first(found, "price")),
        promotion=promotion_text(exists(found, "promotion_2") | exists(found, "promotion_3")))


def _is(site: str, kind: str) -> Column:
    return (F.col("website") == site) & (F.col("kind") == kind) & (F.col("status") == 200)


def _listing_rows(parsed: DataFrame, rows: Column, extra: list[str]) -> DataFrame:
    out = parsed.select("page_id", "run_id", "url", "website", "category", "fetched_at",
                        F.posexplode(rows).alias("card_index", "r"))
    return out.select("page_id", F.col("card_index").cast("int").alias("card_index"), "run_id",
                      "url", "r.brand", "r.model", "r.processor", "r.ram", "r.storage",
                      "r.price", "website", "category",
                      utc_date("fetched_at").alias("scraping_date"), "r.promotion", *extra)


def ebay_specs(parsed: DataFrame) -> DataFrame:
    """The five spec fields of each eBay product page."""
    return parsed.filter(_is("ebay", "product")).withColumns(ebay_spec_fields(F.col("found")))


def ebay_listings(parsed: DataFrame) -> DataFrame:
    """One raw listing per eBay product page, even when every field is missing."""
    rows = F.array(ebay_row(F.col("found")))
    return _listing_rows(parsed.filter(_is("ebay", "product")), rows, ["fetched_at"])


def flipkart_cards(parsed: DataFrame) -> DataFrame:
    """One row per product card of each Flipkart result page, in page order."""
    pages = parsed.filter(_is("flipkart", "results"))
    cards = pages.select("*", F.posexplode(_card_list(F.col("cards"), "card"))
                         .alias("card_index", "card"))
    fields = flipkart_card_fields(F.col("card"))
    return cards.select(*[c for c in pages.columns if c not in ("found", "cards")],
                        F.col("card_index").cast("int").alias("card_index"),
                        *[v.alias(k) for k, v in fields.items()])


def flipkart_listings(parsed: DataFrame) -> DataFrame:
    """One raw listing per Flipkart card, with ``card_error`` for incomplete cards."""
    pages = parsed.filter(_is("flipkart", "results")).withColumn(
        "_cards", prepared_cards(F.col("cards")))
    rows = F.transform("_cards", lambda c: flipkart_row(c, F.col("category")))
    return _listing_rows(pages, rows, ["r.card_error", "fetched_at"])


def reliance_specs(parsed: DataFrame) -> DataFrame:
    """Each Reliance Digital product page's spec rows folded into a label-to-value map."""
    return parsed.filter(_is("reliancedigital", "product")).withColumn(
        "specs", reliance_spec_map(F.col("cards")))


def reliance_listings(parsed: DataFrame) -> DataFrame:
    """One raw listing per Reliance Digital product page, from its spec map and price block."""
    pages = reliance_specs(parsed)
    rows = F.array(reliance_row(F.col("found"), F.col("specs")))
    return _listing_rows(pages, rows, ["fetched_at"])


def all_listings(parsed: DataFrame, with_card_error: bool = False,
                 with_capture_time: bool = False) -> DataFrame:
    """Listings of all three sites in one pass (``card_index`` 0 for product pages).

    Each capture yields an array of listing structs chosen by its site and
    kind, exploded once, so the pages are scanned and parsed a single time.
    """
    listing_pages = (_is("ebay", "product") | _is("reliancedigital", "product")
                     | _is("flipkart", "results"))
    pages = parsed.filter(listing_pages).withColumns({
        "_specs": F.when(_is("reliancedigital", "product"), reliance_spec_map(F.col("cards"))),
        "_cards": F.when(_is("flipkart", "results"), prepared_cards(F.col("cards")))})
    rows = (F.when(_is("ebay", "product"), F.array(ebay_row(F.col("found"))))
            .when(_is("reliancedigital", "product"),
                  F.array(reliance_row(F.col("found"), F.col("_specs"))))
            .when(_is("flipkart", "results"),
                  F.transform("_cards", lambda c: flipkart_row(c, F.col("category")))))
    extra = (["r.card_error"] if with_card_error else []) + \
        (["fetched_at"] if with_capture_time else [])
    return _listing_rows(pages, rows, extra)
