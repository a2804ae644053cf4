"""Analysis jobs: price statistics over the clean listings.

Jobs that read the clean rows in several passes (shared bounds, then bins)
first materialise them with a checkpoint, so the cleaning run happens once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import bootstrap, stats
from pricelens.plans.cleaning import clean_listings
from pricelens.session import materialize

TREND = ["category", "website", "scraping_date"]


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and prices of the clean listings, kept for statistics that read them repeatedly."""
    return materialize(clean_listings(spark, data_dir).select(*TREND, "price"))


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of clean prices per category and website."""
    return stats.price_describe(_prices(spark, data_dir))


def price_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary with sketch-based quartiles, for very large inputs."""
    return stats.price_describe_approx(clean_listings(spark, data_dir))


def avg_price_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean price per category and website."""
    return stats.mean_price(clean_listings(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean price per category, website and capture day."""
    return stats.mean_price(clean_listings(spark, data_dir), TREND)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prices counted in 30 equal bins shared by the websites of a category."""
    return stats.price_histogram(_prices(spark, data_dir))


def price_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of clean prices, scaled to the histogram."""
    return stats.price_kde(_prices(spark, data_dir))


def avg_price_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean price per category and website with a 95% bootstrap interval."""
    return bootstrap.bootstrap_mean_ci(_prices(spark, data_dir), stats.GROUP)


def price_trend_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean clean price per category and website with a 95% bootstrap band."""
    return bootstrap.bootstrap_mean_ci(_prices(spark, data_dir), TREND)


def analyse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the per-category analysis shows, as one long table.

    ``section`` is ``summary`` (one row per statistic), ``histogram`` (one row
    per bin), ``density`` (one row per curve point), ``mean`` (the bar with its
    interval) or ``trend`` (one row per day, with its band). ``x`` is the bin
    start, curve point, or nothing; ``label`` names the statistic, bin, point
    or day; ``value`` is the plotted number.
    """
    clean = _prices(spark, data_dir)
    described = stats.price_describe(clean)
    summary = described.select(
        "category", "website", F.lit("summary").alias("section"),
        F.explode(F.create_map(*[x for name in ("n", "mean", "std", "min", "q25", "q50",
                                                "q75", "max")
                                 for x in (F.lit(name), F.col(name).cast("double"))]))
        .alias("label", "value")).select(
        "category", "website", "section", "label", F.lit(None).cast("double").alias("x"),
        "value", F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"))
    hist = stats.price_histogram(clean).select(
        "category", "website", F.lit("histogram").alias("section"),
        F.col("bin").cast("string").alias("label"), F.col("bin_start").alias("x"),
        F.col("count").cast("double").alias("value"), F.col("bin_start").alias("low"),
        F.col("bin_end").alias("high"))
    kde = stats.price_kde(clean).select(
        "category", "website", F.lit("density").alias("section"),
        F.col("point").cast("string").alias("label"), "x", F.col("curve").alias("value"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))
    bars = bootstrap.bootstrap_mean_ci(clean, stats.GROUP).select(
        "category", "website", F.lit("mean").alias("section"), F.lit("mean").alias("label"),
        F.lit(None).cast("double").alias("x"), F.col("mean").alias("value"),
        F.col("ci_low").alias("low"), F.col("ci_high").alias("high"))
    trend = bootstrap.bootstrap_mean_ci(clean, TREND).select(
        "category", "website", F.lit("trend").alias("section"),
        F.col("scraping_date").cast("string").alias("label"),
        F.lit(None).cast("double").alias("x"), F.col("mean").alias("value"),
        F.col("ci_low").alias("low"), F.col("ci_high").alias("high"))
    return summary.unionByName(hist).unionByName(kde).unionByName(bars).unionByName(trend)
