"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` (long; direction, repeats and self
    links don't matter; links with a null are ignored). Returns ``node`` and
    ``component``; nodes without a link to another node are absent.

    Alternates large-star and small-star steps: each links neighbours to the
    smallest known node, so links never grow in number and the longest path
    shrinks quickly. Minima are pre-aggregated, so a node with very many links
    doesn't gather them in one task. Every round is checkpointed.
    """
    links = materialize(_tidy(links.select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")))
                        .filter("a is not null and b is not null"))
    state = _fingerprint(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _tidy(links: DataFrame) -> DataFrame:
    return links.filter("a > b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                              F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(moved.unionByName(least.select("a", F.col("m").alias("b"))))
