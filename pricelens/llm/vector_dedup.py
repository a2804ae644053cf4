"""Near-duplicate vectors by Euclidean p-stable hashing and an exact cosine check.

A vector is normalised and projected on random Gaussian directions; each
projection is shifted and cut into steps. Vectors that agree on all projections
of a table share a bucket there. With the defaults, two vectors at the
threshold (cosine 0.93) share a bucket in some table with a chance of 0.998,
and closer ones almost surely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.components import connected_components
from pricelens.llm.tiles import compare_in_tiles
from pricelens.llm.words import mix
from pricelens.session import materialize

TABLES = 40
PROJECTIONS = 12
STEP = 2.0
THRESHOLD = 0.93


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket of every unit vector in each table, as 32-bit numbers."""
    rng = np.random.default_rng(vectors.shape[1])
    directions = rng.standard_normal((vectors.shape[1], tables * PROJECTIONS))
    shifts = rng.uniform(0, STEP, tables * PROJECTIONS)
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64)
    steps = steps.reshape(len(vectors), tables, PROJECTIONS).view(np.uint64)
    total = np.zeros(steps.shape[:2], np.uint64)
    for k in range(PROJECTIONS):
        total = mix(total + steps[:, :, k])
    return (total >> np.uint64(32)).astype(np.uint32).view(np.int32)


@F.arrow_udf(T.StructType().add("unit", T.BinaryType()).add("buckets", T.ArrayType(T.IntegerType())))
def hashed(vectors: pa.Array) -> pa.Array:
    """Unit vector (doubles) and buckets; null for vectors that can't be compared."""
    units, found = [], []
    for vector in vectors.to_pylist():
        x = np.array([np.nan if v is None else v for v in vector or []], float)
        norm = np.sqrt((x / (top := np.abs(x).max())) @ (x / top)) * top if len(x) and x.any() else 0
        usable = np.isfinite(x).all() and np.isfinite(norm) and norm > 0
        units.append((x / norm).tobytes() if usable else None)
        found.append(buckets((x / norm)[None])[0] if usable else None)
    return pa.StructArray.from_arrays([pa.array(units, pa.binary()),
                                       pa.array(found, pa.list_(pa.int32()))], ["unit", "buckets"])


def _compare(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table | None:
    """Links of one unit: per vector the number of others, and a root it is connected to.

    A pair that shares buckets in several tables counts only in the first one.
    """
    unit = np.stack([np.frombuffer(x) for x in rows["unit_vector"].to_pylist()])
    near = unit[left] @ unit[right].T >= THRESHOLD
    if right is left:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    if not len(i):
        return None
    i, j = left[i], right[j]
    tables = np.stack(rows["buckets"].to_numpy())
    table = rows["table"].to_numpy()[0]
    counts = np.zeros(len(unit), np.int64)
    copies = rows["copies"].to_numpy()
    for a in range(0, len(i), 1 << 18):
        x, y = i[a:a + (1 << 18)], j[a:a + (1 << 18)]
        first = (tables[x] == tables[y]).argmax(1) == table
        np.add.at(counts, x[first], copies[y[first]])
        if right is not left:
            np.add.at(counts, y[first], copies[x[first]])
    root = np.arange(len(unit))
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            break
    linked = np.unique(np.concatenate([i, j]))
    ids = rows["id"].to_numpy()
    return pa.table({"id": ids[linked], "links": counts[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Links and component of every vector, comparing only within a label.

    Returns (id_col, n_links, component_id, kept), one row per input row.
    n_links counts other vectors with a cosine of at least 0.93; component_id is
    the smallest id reachable over such links; kept marks that id's row. A
    vector that is null, empty, zero or has a null or non-finite part, or whose
    label is null, has no links. Vectors of different lengths never link.

    Equal vectors are compared once. Large buckets are split into blocks, and
    links are counted where they are found, never listed.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          hashed(vector_col).alias("h")).select("id", "label", "h.*")
    rows = materialize(rows.withColumn("key", F.xxhash64("label", "unit"))
                       .withColumn("key", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(),
                                                 F.col("key"))))
    classes = rows.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes)
    distinct = (rows.dropDuplicates(["id"]).join(classes, ["key", "id"])
                .select("id", "label", "copies", F.col("unit").alias("unit_vector"), "buckets",
                        F.length("unit").alias("size")))
    members = distinct.select("id", "label", "size", F.posexplode("buckets").alias("table", "bucket"))
    members = members.select("id", F.struct("label", "size", "table", "bucket").alias("tile"))
    found = materialize(compare_in_tiles(
        members, distinct.select("id", "copies", "unit_vector", "buckets"), _compare,
        "id bigint, links bigint, root bigint", keep={"table": F.col("tile.table")}))
    comps = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "id", "left")
             .join(comps.select(F.col("node").alias("id"), "component"), "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    out = rows.select("id", "key").join(named, "key", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id"),
                      (F.coalesce("component", "id") == F.col("id")).alias("kept"))
