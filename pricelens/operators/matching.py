"""Matching of products that sellers word differently, as a set-containment join.

An offer fits another one when every word of its model also stands in the other
model. Each distinct set of words is indexed once, under its rarest word, and is
met by the sets that hold that word. Most models hold some rare word, so few sets
meet without fitting. A word under which very many sets are indexed is
split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import WS, strip
from pricelens.session import materialize

# Sets indexed under one word that meet others in one task.
PART = 1024
BLOCK = ["category", "brand", "ram", "storage"]


def model_words(model: Column | str) -> Column:
    """The distinct words of a model text, sorted."""
    return F.array_sort(F.array_distinct(F.filter(F.split(model, f"{WS}+"), lambda w: w != "")))


def typical_offers(clean: DataFrame) -> DataFrame:
    """One row per category, website, brand, RAM, storage and model, with the median price.

    ``block`` holds what must be equal for two offers to fit, ``words`` the
    model's words. Models of a single word name no product and are left out.
    """
    rows = clean.withColumn("brand", strip("brand")).groupBy(*BLOCK, "website", "model").agg(
        F.median("price").alias("price"))
    return (rows.select(F.struct(*BLOCK).alias("block"), "website", "model", "price",
                        model_words("model").alias("words"))
            .filter(F.size("words") >= 2))


def contained_sets(sets: DataFrame) -> DataFrame:
    """Pairs of word sets (``words``, ``inner``) of a block in which ``words`` has all of ``inner``.

    ``sets`` has distinct rows of ``block`` and ``words``. Every set contains itself.
    """
    spelled = sets.select("block", "words", F.explode("words").alias("word"))
    common = spelled.groupBy("block", "word").agg(F.count(F.lit(1)).alias("sets"))
    rarest = (spelled.join(common, ["block", "word"]).groupBy("block", "words")
              .agg(F.min(F.struct("sets", "word")).alias("rarest")))
    index = materialize(rarest.select("block", F.col("words").alias("inner"), F.col("rarest.word").alias("word")))
    parts = index.groupBy("block", "word").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    index = index.join(parts, ["block", "word"]).select(
        "block", "word", "inner", F.pmod(F.xxhash64("inner"), F.col("parts")).cast("int").alias("part"))
    asking = spelled.join(parts, ["block", "word"]).select(
        "block", "word", "words", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (asking.join(index, ["block", "word", "part"])
            .filter(F.size(F.array_except("inner", "words")) == 0).select("block", "words", "inner"))


def matching_offers(clean: DataFrame) -> DataFrame:
    """For every offer, the offer of each other website that fits it with the most words.

    Two offers fit when category, brand, RAM and storage are equal (null equals
    null) and the first model has every word of the second, in any order. Ties go to
    the model that comes first. ``price`` and ``other_price`` are median prices.
    """
    offers = materialize(typical_offers(clean))
    found = contained_sets(offers.select("block", "words").distinct())
    named = offers.groupBy("block", F.col("words").alias("inner"), F.col("website").alias("other_website")).agg(
        F.min(F.struct("model", "price")).alias("offer"))
    longest = F.min(F.struct((-F.size("inner")).alias("size"), "offer"))
    best = (found.join(named, ["block", "inner"]).groupBy("block", "words", "other_website")
            .agg(longest.alias("best")))
    return (offers.join(best, ["block", "words"]).filter("website <> other_website")
            .select("block.*", "website", "model", "price", "other_website",
                    F.col("best.offer.model").alias("other_model"), F.col("best.offer.price").alias("other_price")))
