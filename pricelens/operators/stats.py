"""Price statistics per category and website: the numbers behind the charts.

Each statistic takes clean listings (``category``, ``website``, ``price``,
``scraping_date``, ``src_order``) and returns one small table. Only per-group
parameters (bounds, bandwidths) are broadcast, after their size is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import join_small
from pricelens.session import materialize
from pricelens.sources.tables import task_count

GROUP = ["category", "website"]
QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position ``p(n - 1)``.

    No group is gathered in one task, however large: values are first counted
    per ``(group, value)``; the counts are range-partitioned by
    ``(group, value)`` (a hot group spans several partitions); the number of
    rows before each distinct value is the sum of the group's counts in
    earlier partitions (one row per partition) plus a running sum inside its
    own partition. The values at the two ranks around each position are then
    picked from the counted rows and interpolated. Returns one row per group
    with one column ``q<i>`` per probability.
    """
    group = list(group)
    counted = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Kept, because the partition numbers must be the same wherever they are used.
    ranged = materialize(counted.repartitionByRange(int(parts), *group, value)
                         .withColumn("_part", F.spark_partition_id()))
    blocks = ranged.groupBy(*group, "_part").agg(F.sum("_c").alias("_block"))
    before_block = Window.partitionBy(*group).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_block_offset",
                               F.coalesce(F.sum("_block").over(before_block), F.lit(0)))
    totals = blocks.groupBy(*group).agg(F.sum("_block").alias("_n"))
    inside = Window.partitionBy(*group, "_part").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranged.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
              .join(blocks.select(*group, "_part", "_block_offset"), group + ["_part"])
              .withColumn("_before", F.col("_block_offset") + F.col("_in")))
    wanted = totals.select(*group, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)
    ])).alias("_t")).select(
        *group, "_n", "_t.q", (F.col("_t.p") * (F.col("_n") - 1)).alias("_pos"))
    wanted = wanted.withColumn("_lo", F.floor("_pos")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    ranks = wanted.select(*group, "q", "_pos", "_lo", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("_lo").alias("rank")),
        F.struct(F.lit(1).alias("side"), F.col("_hi").alias("rank")))).alias("_r"))
    hits = (join_small(ranked.select(*group, value, "_c", "_before"), ranks, group)
            .filter((F.col("_before") <= F.col("_r.rank"))
                    & (F.col("_r.rank") < F.col("_before") + F.col("_c"))))
    picked = hits.groupBy(*group, "q", "_pos", "_lo").agg(
        F.min(F.when(F.col("_r.side") == 0, F.col(value))).alias("_v0"),
        F.min(F.when(F.col("_r.side") == 1, F.col(value))).alias("_v1"))
    interpolated = picked.withColumn(
        "_v", F.col("_v0") + (F.col("_pos") - F.col("_lo")) * (F.col("_v1") - F.col("_v0")))
    return interpolated.groupBy(*group).agg(*[
        F.max(F.when(F.col("q") == i, F.col("_v"))).alias(f"q{i}") for i in range(len(probs))])


def price_describe(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per group.

    Quartiles are exact (linear interpolation between sorted prices at
    ``p(n - 1)``) and come from :func:`exact_quantiles` for groups of any size.
    ``clean`` is read twice and should be materialised.
    """
    group = list(group)
    moments = clean.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"), F.min("price").alias("min"),
        F.max("price").alias("max"))
    return moments.join(exact_quantiles(clean, group, "price", QUARTILES), group).select(
        *group, "n", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"), "max")


def price_describe_approx(clean: DataFrame, group: Sequence[str] = GROUP,
                          accuracy: int = 10_000) -> DataFrame:
    """``price_describe`` with quartiles from a fixed-size quantile sketch.

    Memory per group is bounded by ``accuracy`` instead of the number of
    distinct prices; each quartile is a price of the group whose rank is
    within ``n / accuracy`` of the exact position.
    """
    q = F.percentile_approx("price", F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
    return (clean.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
                 F.stddev_samp("price").alias("std"), F.min("price").alias("min"),
                 q.alias("_q"), F.max("price").alias("max"))
            .select(*group, "n", "mean", "std", "min",
                    *[F.col("_q")[i].cast("double").alias(name) for i, name in
                      enumerate(("q25", "q50", "q75"))], "max"))


def mean_price(clean: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Rows and mean price per group."""
    return clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                     F.avg("price").alias("mean"))


def price_bounds(clean: DataFrame, by: str = "category") -> DataFrame:
    """Shared range per category: min and max price, widened by 0.5 if they are equal."""
    b = clean.groupBy(by).agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    same = F.col("lo") == F.col("hi")
    return b.select(by, F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                    F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))


def price_histogram(clean: DataFrame, bins: int = 30) -> DataFrame:
    """Counts per category, website and bin over ``bins`` equal bins per category.

    Bin ``k`` spans ``lo + (k-1)w`` to ``lo + kw``; the maximum falls in the last
    bin. Every website of a category gets all bins, empty ones with count 0.
    """
    bounds = price_bounds(clean)
    placed = join_small(clean.select("category", "website", "price"), bounds, "category")
    k = F.least(F.floor(F.lit(bins) * (F.col("price") - F.col("lo"))
                        / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)).cast("int")
    counts = placed.groupBy("category", "website", k.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    frame = (counts.select("category", "website").distinct()
             .join(bounds, "category")
             .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    width = (F.col("hi") - F.col("lo")) / bins
    return (frame.join(counts, ["category", "website", "bin"], "left")
            .select("category", "website", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def price_kde(clean: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian density curve per category and website, scaled to the histogram.

    Bandwidth is Scott's rule ``h = s n^(-1/5)``; the curve is evaluated at
    ``points`` even points across the category's range and scaled by ``n w``
    (``w`` the histogram bin width). Groups with fewer than two rows or no
    spread give no rows. Prices are first counted per distinct value; each then
    adds to one sum per grid point in place.
    """
    bounds = price_bounds(clean)
    params = (clean.groupBy("category", "website")
              .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("price").alias("s"))
              .filter((F.col("n") >= 2) & (F.col("s") > 0))
              .join(bounds, "category")
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    distinct_prices = clean.groupBy("category", "website", "price").agg(
        F.count(F.lit(1)).alias("c")).repartition(task_count(clean.sparkSession), "price")
    priced = join_small(distinct_prices, params.select("category", "website", "lo", "hi", "h"),
                        ["category", "website"])

    def grid(point: Column) -> Column:
        return F.col("lo") + point * (F.col("hi") - F.col("lo")) / (points - 1)

    def kernel(point: int) -> Column:
        z = (grid(F.lit(point)) - F.col("price")) / F.col("h")
        return F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias(f"k{point}")

    sums = priced.groupBy("category", "website", "lo", "hi", "h").agg(*[kernel(i) for i in range(points)])
    sums = sums.select("category", "website", "lo", "hi", "h",
                       F.posexplode(F.array(*[f"k{i}" for i in range(points)])).alias("point", "k"))
    x = grid(F.col("point"))
    w = (F.col("hi") - F.col("lo")) / bins
    curve = F.col("k") * w / (F.col("h") * math.sqrt(2 * math.pi))
    return sums.select("category", "website", F.col("point").cast("int").alias("point"),
                       x.alias("x"), F.col("h").alias("bandwidth"), curve.alias("curve"))
