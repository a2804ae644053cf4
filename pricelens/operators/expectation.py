"""Expected prices, learned from earlier listings.

The estimate starts at the typical price of the category and moves on to ever
more specific groups: the brand, the brand's devices with the same memory, the
model, the exact product on the same website. A group with many earlier listings
pulls the estimate close to its own mean, one with few hardly moves it, and one
never seen leaves it as it is. Means are taken of logarithms, so that one
misread price counts little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

GROUPS = [["category"], ["category", "brand"], ["category", "brand", "ram", "storage"],
          ["category", "brand", "model", "ram", "storage"],
          ["category", "brand", "model", "processor", "ram", "storage", "website"]]
# So many listings of a group count as much as the estimate before it.
PRIOR = 1.0
# Logarithms are added up as whole millionths, which gives the same sum in any order.
UNIT = 1_000_000


def expected_listing_prices(clean: DataFrame, days: int = 30) -> DataFrame:
    """Listings of the last ``days`` days with the price that earlier listings suggest.

    The last day is the latest one in ``clean``. Prices of recent listings play no
    part in ``expected``, which is null only when there are no earlier listings.
    """
    clean = materialize(clean)
    latest = F.lit(clean.agg(F.max("scraping_date")).first()[0]).cast("date")
    is_recent = F.date_diff(latest, "scraping_date") < days
    logarithm = F.round(F.log(F.greatest("price", F.lit(0.01))) * UNIT).cast("long")
    earlier = clean.filter(~is_recent).withColumn("log", logarithm)
    rows = clean.filter(is_recent).withColumn("expected", F.lit(None).cast("double"))
    for columns in GROUPS:
        group = F.struct(*columns).alias("group")  # in a struct, null equals null
        means = earlier.groupBy(group).agg(F.sum("log").alias("log"), F.count("*").alias("seen"))
        moved = (F.col("log") / UNIT + PRIOR * F.col("expected")) / (F.col("seen") + PRIOR)
        alone = F.col("log") / UNIT / F.col("seen")
        rows = (rows.withColumn("group", group).join(means, "group", "left")
                .withColumn("expected", F.coalesce(moved, alone, "expected")).drop("group", "log", "seen"))
    return rows.withColumn("expected", F.exp("expected"))
