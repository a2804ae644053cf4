"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import join_small


def unit_hash(key: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) for every key."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_per_group(rows: DataFrame, id_col: str, group_col: str, size: int) -> DataFrame:
    """At most ``size`` rows of every group, the same ones in every run.

    Groups are counted first. Only ids with a number so small that little more
    than ``size`` of the group have one are ranked, however large it is. The chosen
    ids, a bounded number, then filter the scan, so texts are not shuffled.
    """
    # In a struct, a null group equals itself.
    narrow = rows.select(F.col(id_col).alias("i"), F.struct(F.col(group_col).alias("v")).alias("g"))
    enough = size + 7 * size ** 0.5 + 40
    small = join_small(narrow, narrow.groupBy("g").agg(F.count("*").alias("n")), "g").filter(
        unit_hash(F.col("i")) * F.col("n") < enough)
    order = Window.partitionBy("g").orderBy(unit_hash(F.col("i")), "i")
    ids = [r[0] for r in small.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= size)
           .select("i").collect()]
    return rows.filter(F.col(id_col).isin(ids)) if ids else rows.limit(0)
