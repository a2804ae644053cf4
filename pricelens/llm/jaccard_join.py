"""Documents that share at least 80 % of their word shingles, linked exactly.

Sets are put into size bands, because sets of very different sizes can't be
that similar. Inside a band the hash space is cut into ranges, and the part of
a set in one range, when it equals another set's part, puts both into one tile.
Similar sets differ in few elements, so they must agree on some part: up to
127 shingles this is certain with the parts kept, beyond that the chance to
miss a pair at the threshold is below 1e-9, and it falls fast above it.
Within tiles, bitmaps bound the overlap from above; only pairs that pass are
compared exactly, by intersecting sorted arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.components import connected_components
from pricelens.llm.tiles import compare_in_tiles
from pricelens.llm.words import gram_hashes, mix, split_words, text_slices
from pricelens.session import materialize

SHINGLE_WORDS = 5
PARTS_KEPT = 40
FEATURES = (T.StructType().add("n", T.LongType()).add("s1", T.LongType()).add("s2", T.LongType())
            .add("bits", T.BinaryType()).add("tiles", T.ArrayType(T.LongType())))


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of every text (A-Z folded)."""
    for _, part in text_slices(texts):
        words = split_words(part, lower=True)
        grams = gram_hashes(words.hashes, SHINGLE_WORDS)
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield gram_hashes(words.hashes[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield grams[:0]


def parity_bits(items: np.ndarray, size: int) -> np.ndarray:
    """A bitmap in which bit k is set when an odd number of items hash to k.

    Two bitmaps differ in at most as many bits as their sets differ in items.
    """
    return np.packbits(np.bincount((items & np.uint64(size - 1)).astype(np.int64),
                                   minlength=size).astype(np.uint8) & 1)


def tile_keys(items: np.ndarray) -> list[np.ndarray]:
    """Keys of the tiles that a sorted set belongs to: its own band and, near its end, the next."""
    n = len(items)
    band = n.bit_length() - 1
    keys = []
    for b in (band, band + 1):
        if b > band and 5 * n < 4 << b:
            break
        wanted = min(n // 4 + 1, PARTS_KEPT)
        parts = items >> np.uint64(65 - b) if b >= 5 else np.arange(n, dtype=np.uint64)
        starts = np.flatnonzero(np.diff(parts, prepend=parts[0] + np.uint64(1)))
        ends = np.append(starts[1:], n)[:wanted]
        starts = starts[:wanted]
        sums = np.add.reduceat(mix(items[:ends[-1]]), starts)
        keys.append(mix(sums + np.uint64(b)))
    return keys


@F.arrow_udf(FEATURES)
def set_features(texts: pa.Array) -> pa.Array:
    rows = {"n": [], "s1": [], "s2": [], "bits": [], "tiles": []}
    for items in shingle_sets(texts):
        rows["n"].append(len(items))
        rows["s1"].append(int(np.bitwise_xor.reduce(mix(items)).view(np.int64)))
        rows["s2"].append(int(mix(items + np.uint64(1)).sum().view(np.int64)))
        size = max(64, 1 << (len(items) - 1).bit_length()) if len(items) else 64
        rows["bits"].append(parity_bits(items, size).tobytes())
        rows["tiles"].append(np.concatenate(tile_keys(items)).view(np.int64) if len(items) else [])
    kinds = {"bits": pa.binary(), "tiles": pa.list_(pa.int64())}
    return pa.StructArray.from_arrays([pa.array(v, kinds.get(k, pa.int64()))
                                       for k, v in rows.items()], list(rows))


def similar(overlap, total: int):
    """Whether an intersection of this size reaches the threshold; total: both sizes added."""
    return 100 * overlap >= 80 * (total - overlap)


def bounded_pairs(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table | None:
    """Pairs of different components whose bitmaps allow an overlap above the threshold."""
    ids, comps = rows["id"].to_numpy(), rows["component"].to_numpy()
    if (comps == comps[0]).all():
        return None
    sizes = rows["n"].to_numpy()
    width = min(map(len, bits := rows["bits"].to_pylist()))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint8).reshape(-1, width), 0)
                       for b in bits]).view(np.uint64)
    found = []
    for i in left.tolist():
        others = right[right > i] if right is left else right
        others = others[comps[others] != comps[i]]
        differ = np.bitwise_count(folded[others] ^ folded[i]).sum(1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        others = others[similar((total - differ) // 2, total)]
        found.append(np.stack([np.full(len(others), ids[i]), ids[others]]))
    a, b = np.concatenate(found, 1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


@F.arrow_udf(T.BooleanType())
def texts_similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact check: intersect the sorted shingle arrays of both texts."""
    out = []
    for x, y in zip(shingle_sets(left), shingle_sets(right)):
        small, large = (x, y) if len(x) <= len(y) else (y, x)
        at = np.minimum(np.searchsorted(large, small), max(len(large) - 1, 0))
        shared = int((large[at] == small).sum()) if len(small) else 0
        out.append(bool(shared and similar(shared, len(x) + len(y))))
    return pa.array(out, pa.bool_())


def _checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts really are similar."""
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
            .filter(texts_similar("ta", "tb")).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle count and near-duplicate component of every document.

    Returns (id_col, n_shingles, component_id), one row per input row.
    component_id is the smallest id reachable over links, the document's own
    included. Texts without words (null, empty, blank) have no shingles and no
    links; texts of one to four words are one shingle. Ids must not be null.

    Documents with equal sets count as one row from the start. Every set is
    first compared with the one it shares most tiles with; after that, pairs
    already connected need no comparison, so a group of thousands of near
    copies costs about one comparison each. Tiles that still hold unconnected
    sets are compared in full, in bounded blocks.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = materialize(texts.select("id", set_features("text").alias("f")).select("id", "f.*"))
    classes = materialize(sets.filter("n > 0").groupBy("s1", "s2").agg(F.min("id").alias("id")))
    distinct = sets.dropDuplicates(["id"]).join(classes.select("id"), "id", "left_semi")
    entries = distinct.select("id", F.explode("tiles").alias("tile"))
    shared = (entries.groupBy("tile").agg(F.min("id").alias("head"), F.max("id").alias("last"))
              .filter("head < last").select("tile", "head"))
    members = materialize(entries.join(shared, "tile"))

    nearest = (members.filter("id > head").groupBy("id", "head").agg(F.count("*").alias("n"))
               .groupBy("id").agg(F.max(F.struct("n", -F.col("head"))).alias("best"))
               .select((-F.col("best.col2")).alias("a"), F.col("id").alias("b")))
    links = materialize(_checked(nearest, texts))
    known = connected_components(links)

    placed = materialize(members.select("tile", "id")
                         .join(known.withColumnRenamed("node", "id"), "id", "left")
                         .select("tile", "id", F.coalesce("component", "id").alias("component")))
    open_tiles = (placed.groupBy("tile").agg(F.min("component").alias("x"),
                                             F.max("component").alias("y"))
                  .filter("x < y").select("tile"))
    unsettled = materialize(placed.join(open_tiles, "tile"))
    payload = (distinct.select("id", "n", "bits")
               .join(unsettled.select("id", "component").distinct(), "id"))
    pairs = compare_in_tiles(unsettled.select("tile", "id"), payload, bounded_pairs,
                             "a bigint, b bigint").distinct()
    links = links.unionByName(_checked(pairs.join(nearest, ["a", "b"], "left_anti"), texts))
    found = connected_components(links).withColumnRenamed("node", "id")
    named = (classes.join(found, "id", "left")
             .select("s1", "s2", F.coalesce("component", "id").alias("component")))
    return (sets.select("id", "n", "s1", "s2").join(named, ["s1", "s2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
