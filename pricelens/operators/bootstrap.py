"""Bootstrap confidence interval of a group's mean price.

A resample drawn with replacement is approximated by the Poisson bootstrap:
every row gets, in every replicate, an independent Poisson(1) weight. Rows of
equal price are interchangeable, and the weights of ``c`` of them add up to a
Poisson(c) draw, so rows are first counted per price and one weight is drawn
per distinct price and replicate. Draws are seeded by group and price: neither
partitioning nor a rerun changes the result.

A group's prices are cut into splits of bounded size, each split is summed in
one Arrow task, and the few split sums of a group are added element-wise.
Sums are whole cents held in doubles: exact up to 2**53 cents, and merely
rounded beyond that, so a single absurd price cannot stop a job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.joins import join_small
from pricelens.session import ship_library
from pricelens.sources.tables import task_count

DEFAULT_REPLICATES = 1000
DEFAULT_SEED = 20250106
# Distinct prices summed by one task per group split.
DEFAULT_PRICES_PER_SPLIT = 10_000


# Counts up to here draw by table, larger ones from a generator each.
TABLE_COUNT = 1000
# Prices whose weights are drawn at once.
DRAWN = 512


@lru_cache(maxsize=TABLE_COUNT)
def poisson_table(count: int) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest can't be told from 0."""
    values = range(int(count + 12 * math.sqrt(count)) + 20)
    return np.cumsum([math.exp(k * math.log(count) - count - math.lgamma(k + 1)) for k in values])


def uniform_numbers(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """A pseudo-random number in [0, 1) for every key and replicate, by hashing both."""
    x = keys.view(np.uint64)[:, None] + (np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                                         ^ np.uint64(seed))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0xD6E8FEB86659FD93)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return (x >> np.uint64(11)) * 2.0 ** -53


def poisson_weights(keys: np.ndarray, counts: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Per key, the summed weights of ``counts`` equal rows in every replicate.

    Each row of the result depends on its key and count alone.
    """
    weights = uniform_numbers(keys, replicates, seed)
    for count in np.unique(counts):
        rows = np.flatnonzero(counts == count)
        if count <= TABLE_COUNT:
            weights[rows] = np.searchsorted(poisson_table(int(count)), weights[rows], "right")
        else:
            for row in rows:
                stream = np.random.Philox(key=np.array([keys[row], seed], np.int64).view(np.uint64))
                weights[row] = np.random.Generator(stream).poisson(count, replicates)
    return weights


def _split_sums(group: Sequence[str], replicates: int, seed: int):
    cols = list(group) + ["_split"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[pa.RecordBatch, np.ndarray]] = {}
        for batch in batches:
            splits, keys, counts, cents = (batch.column(c).to_numpy() for c in ("_sum", "_key", "_count", "_cents"))
            edges = np.flatnonzero(np.diff(splits)) + 1
            for a, b in zip([0, *edges], [*edges, len(splits)]):
                for at in range(a, b, DRAWN):
                    part = slice(at, min(at + DRAWN, b))
                    weights = poisson_weights(keys[part], counts[part], replicates, seed)
                    total = np.stack([cents[part], np.ones(len(weights))]) @ weights
                    names, before = sums.get(splits[a], (batch.select(cols).slice(a, 1), 0))
                    sums[splits[a]] = names, before + total
        if sums:
            names = pa.Table.from_batches([s[0] for s in sums.values()]).combine_chunks().to_batches()[0]
            arrays = [pa.array([s[1][i] for s in sums.values()], pa.list_(pa.float64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*names.columns, *arrays], names=[*cols, "s", "w"])

    return run


def bootstrap_mean_ci(clean: DataFrame, group: Sequence[str], replicates: int = DEFAULT_REPLICATES,
                      level: float = 0.95, seed: int = DEFAULT_SEED,
                      prices_per_split: int = DEFAULT_PRICES_PER_SPLIT) -> DataFrame:
    """Per group: ``n``, ``mean`` and the bootstrap interval ``ci_low``, ``ci_high``.

    The interval is the mean plus and minus the normal quantile of ``level``
    times the root mean square distance of the replicate means from it, kept
    inside the group's minimum and maximum. Groups of one row get a null interval.
    ``clean`` is read twice and should be materialised.
    """
    group = list(group)
    counted = clean.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("_count"))
    stats = counted.groupBy(*group).agg(
        F.sum("_count").alias("n"),
        (F.sum(F.col("price") * F.col("_count")) / F.sum("_count")).alias("mean"),
        F.min("price").alias("_min"), F.max("price").alias("_max"),
        F.ceil(F.count(F.lit(1)) / F.lit(prices_per_split)).cast("long").alias("_splits"))
    rows = join_small(counted, stats.select(*group, "_splits"), group).select(
        *group, F.xxhash64(*group, "price").alias("_key"), "_count",
        F.round(F.col("price") * 100).alias("_cents"), "_splits")
    rows = (rows.withColumn("_split", F.pmod("_key", "_splits")).drop("_splits")
            .withColumn("_sum", F.xxhash64(*group, "_split"))
            .repartition(task_count(clean.sparkSession), *group, "_split")
            .sortWithinPartitions("_sum", "_key"))
    sums_schema = T.StructType(
        [clean.schema[c] for c in group]
        + [T.StructField("_split", T.LongType()), T.StructField("s", T.ArrayType(T.DoubleType())),
           T.StructField("w", T.ArrayType(T.DoubleType()))])
    ship_library()
    parts = rows.mapInArrow(_split_sums(group, replicates, seed), sums_schema)
    # Splits are added in a fixed order, so rounding is the same in every run.
    replicate_means = (
        parts.groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("_split", "s", "w"))).alias("_parts"))
        .select(*group, _added("s").alias("s"), _added("w").alias("w"))
        .select(*group, F.expr("filter(zip_with(s, w, (s, w) -> if(w > 0, s / w / 100, null)), "
                               "m -> m IS NOT NULL)").alias("_m")))
    stats = stats.withColumn("mean", F.least(F.greatest("mean", "_min"), F.col("_max")))
    # Distances are taken from the joined mean: a centre computed from the replicates here
    # would be moved into the lambda and computed again for each of its elements.
    spread = F.expr("sqrt(aggregate(_m, 0D, (a, m) -> a + pow(m - mean, 2)) / greatest(size(_m), 1))")
    half = F.lit(NormalDist().inv_cdf(0.5 + level / 2)) * spread
    has_ci = F.col("n") >= 2
    return (stats.join(replicate_means, group)
            .select(*group, "n", "mean",
                    F.when(has_ci, F.greatest(F.col("mean") - half, "_min")).alias("ci_low"),
                    F.when(has_ci, F.least(F.col("mean") + half, "_max")).alias("ci_high")))


def _added(field: str):
    """Element-wise sum of one array field over the collected splits."""
    return F.expr(f"aggregate(slice(_parts, 2, size(_parts)), _parts[0].{field}, "
                  f"(a, p) -> zip_with(a, p.{field}, (x, y) -> x + y))")
