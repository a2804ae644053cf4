"""Price comparison of the same product across websites and days.

Inputs are clean listings. A product is a category, brand, model, processor,
RAM and storage, compared exactly as cleaned (null equals null); rows without a
model name no product and are left out. Offers are reduced to the lowest price
per product, website (and day) by a partially aggregated minimum before
anything else, so a product that holds much of the input does not fill a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import join_small
from pricelens.operators.stats import GROUP, exact_quantiles
from pricelens.session import materialize

PRODUCT = ["category", "brand", "model", "processor", "ram", "storage"]


def named_products(clean: DataFrame) -> DataFrame:
    """Listings whose model names a product."""
    return clean.filter(~F.col("model").isin("nan", ""))


def exceeds_times(amount: Column, factor: float, base: Column) -> Column:
    """Whether ``amount`` is more than ``factor`` times ``base``, compared as decimals.

    Amounts too large for the decimal type are compared as doubles.
    """
    def exact(c: Column) -> Column:
        return c.try_cast("decimal(20,3)")

    factor_ = F.lit(factor)
    return F.coalesce(exact(amount) > factor_.cast("decimal(10,6)") * exact(base),
                      amount > factor_ * base)


def price_gaps(clean: DataFrame) -> DataFrame:
    """Each product's lowest price on every website, the cheapest website and the gap."""
    per_site = named_products(clean).groupBy(*PRODUCT, "website").agg(F.min("price").alias("price"))
    cheapest = F.min(F.struct("price", "website"))
    gap = F.when(F.count(F.lit(1)) > 1, F.round(F.max("price") - F.min("price"), 2))
    return per_site.groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("sites"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("website", "price"))))
        .alias("prices"),
        cheapest["website"].alias("cheapest_site"), gap.alias("gap"))


def price_changes(clean: DataFrame, share: float = 0.1) -> DataFrame:
    """Days on which a product's lowest price on a website moved by more than ``share``.

    The move is measured against the previous day with a capture of the
    product on that website, however long ago.
    """
    offer = ["website", *PRODUCT]
    daily = named_products(clean).groupBy(*offer, "scraping_date").agg(
        F.min("price").alias("price"))
    by_day = Window.partitionBy(*offer).orderBy("scraping_date")
    previous = F.col("previous_price")
    moved = daily.withColumns({"previous_date": F.lag("scraping_date").over(by_day),
                               "previous_price": F.lag("price").over(by_day)})
    cents = F.round(F.abs(F.col("price") - previous), 2)
    return moved.filter(exceeds_times(cents, share, previous)).withColumn(
        "change", F.when(previous != 0, F.col("price") / previous - 1))


def latest_rival_prices(clean: DataFrame) -> DataFrame:
    """Every product's daily price on a website beside the latest one of each other website.

    The other website's price is its lowest on the last day, up to the same day,
    on which it listed the product; later days never count.
    """
    daily = named_products(clean).groupBy("website", *PRODUCT, "scraping_date").agg(
        F.min("price").alias("price"))
    sites = F.collect_set("website").over(Window.partitionBy(*PRODUCT))
    # Each row asks for every other website's price and is itself the answer for its own.
    rows = daily.withColumn("sites", sites).withColumn("other_website", F.explode("sites"))
    own = F.when(F.col("website") == F.col("other_website"),
                 F.struct(F.col("scraping_date").alias("other_date"), F.col("price").alias("other_price")))
    so_far = (Window.partitionBy(*PRODUCT, "other_website").orderBy("scraping_date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("latest", F.last(own, ignorenulls=True).over(so_far))
    return (found.filter("website <> other_website AND latest IS NOT NULL")
            .select("website", *PRODUCT, "scraping_date", "price", "other_website", "latest.*")
            .withColumn("gap", F.round(F.col("price") - F.col("other_price"), 2)))


def chained_index(clean: DataFrame) -> DataFrame:
    """Monthly price index per category and website, chained over products present in both months.

    A month is compared with the latest earlier one that has listings. ``ratio`` is
    the median price ratio of the ``matched`` products, each at its median price
    of the month; the index starts at 100 and stays where no product matches.
    """
    month = F.trunc("scraping_date", "month").alias("month")
    monthly = materialize(named_products(clean).filter("price > 0").groupBy("website", *PRODUCT, month).agg(
        F.median("price").alias("price")))
    in_order = Window.partitionBy(*GROUP).orderBy("month")
    months = monthly.select(*GROUP, "month").distinct().withColumn("before", F.lag("month").over(in_order))
    months = materialize(months)
    of_product = Window.partitionBy("website", *PRODUCT).orderBy("month")
    moved = monthly.select(*GROUP, "month", F.lag("month").over(of_product).alias("before"),
                           (F.col("price") / F.lag("price").over(of_product)).alias("ratio"))
    matched = materialize(join_small(moved, months, [*GROUP, "month", "before"]))
    counts = matched.groupBy(*GROUP, "month").agg(F.count(F.lit(1)).alias("matched"))
    median = exact_quantiles(matched, [*GROUP, "month"], "ratio", [0.5]).withColumnRenamed("q0", "ratio")
    rows = months.join(counts, [*GROUP, "month"], "left").join(median, [*GROUP, "month"], "left")
    chained = F.product(F.coalesce("ratio", F.lit(1.0))).over(in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return rows.select(*GROUP, "month", F.coalesce("matched", F.lit(0)).alias("matched"), "ratio",
                       (100 * chained).alias("index"))


def deal_shares(clean: DataFrame) -> DataFrame:
    """How often each website is cheapest when several list a product on the same day.

    ``median_excess`` is the median amount above the lowest price over the
    comparisons that a website does not win.
    """
    day = [*PRODUCT, "scraping_date"]
    per_site = named_products(clean).groupBy(*day, "website").agg(F.min("price").alias("price"))
    offers = (per_site.groupBy(*day)
              .agg(F.min("price").alias("lowest"),
                   F.collect_list(F.struct("website", "price")).alias("offers"))
              .filter(F.size("offers") > 1)
              .select("category", "lowest", F.inline("offers")))
    offers = materialize(offers.select(*GROUP, F.round(F.col("price") - F.col("lowest"), 2)
                                       .alias("excess")))
    shares = offers.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("compared"),
                                        F.count_if(F.col("excess") == 0).alias("wins"))
    median = exact_quantiles(offers.filter("excess > 0"), GROUP, "excess", [0.5])
    return shares.join(median, GROUP, "left").select(
        *GROUP, "compared", "wins", (F.col("wins") / F.col("compared")).alias("win_share"),
        F.col("q0").alias("median_excess"))


def promotion_ratios(clean: DataFrame) -> DataFrame:
    """Median price ratio of promoted to other listings of the same product and website."""
    promoted = F.coalesce(F.col("promotion") == "discount", F.lit(False))
    sums = materialize(clean.groupBy("website", *PRODUCT).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(promoted).alias("promoted"),
        F.avg(F.when(promoted, F.col("price"))).alias("with_mark"),
        F.avg(F.when(~promoted, F.col("price"))).alias("without_mark")))
    totals = sums.groupBy(*GROUP).agg(F.sum("listings").alias("listings"),
                                      F.sum("promoted").alias("promoted"))
    ratios = (named_products(sums).filter("with_mark IS NOT NULL AND without_mark > 0")
              .select(*GROUP, (F.col("with_mark") / F.col("without_mark")).alias("ratio")))
    products = ratios.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("products"))
    return (totals.join(products, GROUP, "left")
            .join(exact_quantiles(ratios, GROUP, "ratio", [0.5]), GROUP, "left")
            .select(*GROUP, "listings", "promoted",
                    F.coalesce("products", F.lit(0)).alias("products"),
                    F.col("q0").alias("median_ratio")))


def implausible_prices(clean: DataFrame, raw: DataFrame, factor: float = 3.0,
                       min_rows: int = 5) -> DataFrame:
    """Listings priced beyond ``factor`` times their product's median, or below its part.

    Only products with ``min_rows`` listings are judged. A product has at most
    one clean listing per website and day, which bounds its window. The price
    text as scraped comes from ``raw``.
    """
    product = Window.partitionBy(*PRODUCT)
    judged = named_products(clean).withColumns({
        "median": F.median("price").over(product), "_rows": F.count(F.lit(1)).over(product)})
    price, median = F.col("price"), F.col("median")
    suspects = judged.filter((F.col("_rows") >= min_rows) & (
        exceeds_times(price, factor, median) | exceeds_times(median, factor, price))).drop("_rows")
    texts = raw.select("src_order", F.col("price").alias("raw_price"))
    return suspects.join(texts, "src_order").dropDuplicates(["src_order"])
