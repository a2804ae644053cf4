"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors get one more coordinate that makes all of them equally long, so the
largest inner product is the smallest distance. A bounded sample is halved again
and again into groups of equal size, whose centres name the posting lists.
Every vector goes to the list of its nearest centre, and those near a boundary to
a few more. A query walks a graph of the centres and searches the lists whose
distance is within a factor of the nearest one's. That factor is measured on the
sample, so that enough true neighbours lie in the lists searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.sampling import unit_hash
from pricelens.llm.tiles import rows_of_units
from pricelens.llm.vectors import matrix, usable_vectors
from pricelens.session import materialize

NEIGHBOURS = 20
# The centres and the factor are fitted on at most so many vectors.
SAMPLE = 16_384
ASKED = 256
# Share of the sample's true neighbours that the searched lists must hold.
RECALL = 0.97
MOST_LISTS = 1024
# A vector is copied to further lists at most this factor away from its nearest one.
BOUNDARY = 1.02
COPIES = 4
LINKS = 16
ENTRIES = 16
# A task compares at most so many vectors with so many queries at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 32_768
CHUNK = 1024
HELD = 1 << 20

PLACED = "id bigint, vector array<double>, list int, main boolean"
FOUND = pa.schema([("query", pa.int64()), ("vec", pa.int64()), ("score", pa.float64())])


class PostingLists:
    """Centres of the posting lists, the graph between them and the factor to search within."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, wanted: int):
        self.longest = longest
        self.centres = balanced_centres(self.lengthened(sample), lists)
        self.links = centre_graph(self.centres)
        # Centres spread over all groups, where every walk begins.
        self.entries = np.unique(np.linspace(0, len(self.centres) - 1, ENTRIES).astype(int))
        self.factor = self._factor(sample, wanted)

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with a last coordinate that brings all of them to the same length."""
        gap = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(gap)])

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries stretched to that length; this doesn't change the order of their inner products."""
        scale = self.longest / np.sqrt((queries ** 2).sum(1, keepdims=True))
        return np.column_stack([queries * scale, np.zeros(len(queries))])

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, whether it is the nearest): each vector's nearest list, and others about as near."""
        away = distances(self.lengthened(vectors), self.centres)
        lists = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
        away = np.take_along_axis(away, lists, 1)
        row, place = np.nonzero(away <= away[:, :1] * BOUNDARY)
        return row, lists[row, place], place == 0

    def searched(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) pairs: the lists that each query searches, found by walking the graph.

        Each step opens the nearest centre seen so far and looks at its neighbours,
        until the nearest unopened one is too far away and the opened lists, of
        the given sizes, hold ``least`` vectors.
        """
        aimed = self.aimed(queries)
        rows = np.arange(len(queries))
        seen = np.full((len(queries), len(self.centres)), np.inf)
        seen[:, self.entries] = distances(aimed, self.centres[self.entries])
        unopened, held = seen.copy(), np.zeros(len(queries), np.int64)
        while len(rows):
            nearest = unopened[rows].argmin(1)
            away = unopened[rows, nearest]
            going = ((away <= self.factor * seen[rows].min(1)) | (held[rows] < least)) & np.isfinite(away)
            rows, nearest = rows[going], nearest[going]
            unopened[rows, nearest] = np.inf
            held[rows] += sizes[nearest]
            row, place = np.nonzero(np.isinf(seen[rows[:, None], self.links[nearest]]))
            row, ahead = rows[row], self.links[nearest[row], place]
            seen[row, ahead] = unopened[row, ahead] = ((aimed[row] - self.centres[ahead]) ** 2).sum(1)
        opened = np.isfinite(seen) & np.isinf(unopened)
        near = opened & (seen <= self.factor * seen.min(1, keepdims=True))
        return np.nonzero(np.where((near @ sizes >= least)[:, None], near, opened))

    def _factor(self, sample: np.ndarray, wanted: int) -> float:
        """The factor within which vectors of the sample find the needed share of their neighbours."""
        asked = sample[:ASKED]
        near = asked @ sample.T
        np.fill_diagonal(near, -np.inf)
        best = np.argsort(-near, axis=1)[:, :min(wanted, len(sample) - 1)]
        if not best.size:
            return np.inf
        away = distances(self.aimed(asked), self.centres)
        away /= away.min(1, keepdims=True)
        needed = np.full(best.size, np.inf)
        pair, home = self.homes(sample[best.ravel()])[:2]
        np.minimum.at(needed, pair, away[pair // best.shape[1], home])
        return float(np.quantile(needed, RECALL, method="higher"))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def balanced_centres(points: np.ndarray, lists: int) -> np.ndarray:
    """Centres of groups of equal size, made by halving the largest group along its two poles."""
    groups = [np.arange(len(points))]
    while len(groups) < min(lists, len(points)):
        rows = groups.pop(0)
        poles = points[rows[[0, -1]]]
        for _ in range(8):
            side = np.argsort(points[rows] @ (poles[1] - poles[0]), kind="stable")
            halves = np.array_split(rows[side], 2)
            poles = np.stack([points[h].mean(0) for h in halves])
        groups += halves
    return np.stack([points[g].mean(0) for g in groups])


def centre_graph(centres: np.ndarray) -> np.ndarray:
    """Neighbours of every centre, in all directions.

    A centre is left out if it is nearer to a neighbour already taken, so that
    many centres close together don't take all links. The last link goes to the
    next centre, which keeps the graph in one piece.
    """
    away = distances(centres, centres)
    links = np.empty((len(centres), LINKS + 1), np.int64)
    for k, order in enumerate(np.argsort(away, axis=1, kind="stable")):
        taken, covered = [], np.full(len(centres), np.inf)
        for c in order[order != k]:
            if away[k, c] < covered[c]:
                taken.append(c)
                covered = np.minimum(covered, away[c])
                if len(taken) == LINKS:
                    break
        links[k] = (k + 1) % len(centres)
        links[k, :len(taken)] = taken
    return links


def best_of(found: pa.Table, wanted: int) -> pa.Table:
    """The best ``wanted`` candidates of every query, each candidate once."""
    query, vec, score = (found[c].to_numpy() for c in ("query", "vec", "score"))
    order = np.lexsort((vec, -score, query))
    query, vec = query[order], vec[order]
    once = np.append(True, (np.diff(query) != 0) | (np.diff(vec) != 0))[:len(query)]
    order, query = order[once], query[once]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return found.take(pa.array(order[rank < wanted]))


def search_block(vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 wanted: int) -> Iterator[pa.Table]:
    """The best candidates of a block of vectors for each query, ties to the smaller id."""
    order = np.argsort(vec_ids, kind="stable")
    vec_ids, vectors = vec_ids[order], vectors[order]
    # Of equal vectors only the first can be among the best; one more, as a query skips itself.
    same = pa.array([v.tobytes() for v in vectors], pa.binary()).dictionary_encode().indices.to_numpy()
    by = np.argsort(same, kind="stable")
    copy = np.arange(len(by)) - np.searchsorted(same[by], same[by])
    kept = np.sort(by[copy <= wanted])
    vec_ids, vectors = vec_ids[kept], vectors[kept]
    longest = np.sqrt((vectors ** 2).sum(1).max())
    for a in range(0, len(queries), CHUNK):
        asked, own = queries[a:a + CHUNK], query_ids[a:a + CHUNK]
        near = asked @ vectors.T
        near[own[:, None] == vec_ids] = -np.inf
        least = np.full(len(asked), -np.inf)
        if len(vec_ids) > wanted:
            least = np.partition(near, -wanted, axis=1)[:, -wanted]
            least = least - 1e-12 * longest * np.sqrt((asked ** 2).sum(1))
        i, j = np.nonzero((near >= least[:, None]) & (near > -np.inf))
        # Added up row by row, equal vectors get equal scores.
        score = np.concatenate([(asked[i[b:b + HELD // 8]] * vectors[j[b:b + HELD // 8]]).sum(1)
                                for b in range(0, len(i), HELD // 8)] or [np.zeros(0)])
        yield best_of(pa.table({"query": own[i], "vec": vec_ids[j], "score": score}), wanted)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                       vector_col: str = "embedding", wanted: int = NEIGHBOURS) -> DataFrame:
    """The ``wanted`` vectors with the largest inner product found for every query.

    ``queries`` has the same two columns and usually is a part of ``vectors``; a
    query never finds the vector with its own id. Returns query_id, rank (from 1),
    the candidate's id as id_col, and score, the inner product in doubles; equal
    scores rank by the smaller id. A query goes on to further lists until they hold
    ``wanted`` candidates, so it gets fewer rows only if no more exist.

    Vectors that are null, empty, zero, of an uncommon length or that hold a null
    or non-finite entry take no part. Rows that share an id count as one vector with
    the best of their scores. Every vector is indexed; only centres and the search
    factor come from a sample of at most 16,384 vectors. Large lists are cut into
    blocks, and so are their queries, so no task holds a whole list.
    """
    spark = vectors.sparkSession
    rows, size = usable_vectors(vectors, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c * c))
    rows = rows.withColumn("length", length).filter("length > 0 and length < double('infinity')")
    n, longest = rows.agg(F.count("*"), F.max("length")).first()
    schema = f"query_id bigint, rank int, {id_col} bigint, score double"
    if not n:
        return spark.createDataFrame([], schema)
    sample = rows.filter(unit_hash(F.col("id")) < 1.2 * SAMPLE / n).dropDuplicates(["vector"])
    sample = sample.orderBy(unit_hash(F.col("id")), "id").limit(SAMPLE).select("vector").toArrow()
    index = spark.sparkContext.broadcast(
        PostingLists(matrix(sample["vector"], size), longest, min(MOST_LISTS, int(np.sqrt(n)) + 1), wanted))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            row, home, main = index.value.homes(matrix(part["vector"], size))
            yield _placed(part, row, home, main)

    stored = materialize(rows.select("id", "vector").mapInArrow(store, PLACED))
    held = stored.groupBy("list").agg(F.count("*").alias("rows"), F.count_if("main").alias("main")).collect()
    stored_rows, main_rows = np.zeros((2, MOST_LISTS), np.int64)
    for r in held:
        stored_rows[r["list"]], main_rows[r["list"]] = r["rows"], r["main"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sizes = main_rows[:len(index.value.centres)]
            row, home = index.value.searched(matrix(part["vector"], size), sizes, wanted + 1)
            yield _placed(part, row, home, np.zeros(len(row), bool))

    asked, _ = usable_vectors(queries, id_col, vector_col, size)
    asked = materialize(asked.filter(F.exists("vector", lambda c: c != 0)).mapInArrow(ask, PLACED))
    asked_rows = np.zeros(MOST_LISTS, np.int64)
    for r in asked.groupBy("list").count().collect():
        asked_rows[r["list"]] = r["count"]
    blocks = {"v": -(-stored_rows // BLOCK_VECTORS), "q": -(-asked_rows // BLOCK_QUERIES)}

    def in_blocks(members: DataFrame, own: str, other: str) -> DataFrame:
        """Members of searched lists with their block, once for every block of the other side."""
        count = {k: F.array(*[F.lit(int(b)) for b in blocks[k]])[F.col("list")] for k in blocks}
        block = F.pmod(F.xxhash64("id", F.lit("block")), count[own])
        return (members.filter(count[other] > 0)
                .select("id", "vector", "list", block.cast("int").alias(own),
                        F.explode(F.sequence(F.lit(0), count[other] - 1)).alias(other))
                .select("id", "vector", F.lit(own == "q").alias("asks"), F.xxhash64("list", "v", "q").alias("unit")))

    units = in_blocks(stored, "v", "q").unionByName(in_blocks(asked, "q", "v"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = FOUND.empty_table()
        for unit in rows_of_units(batches):
            asks = unit["asks"].to_numpy()
            ids, points = unit["id"].to_numpy(), matrix(unit["vector"], size)
            for found in search_block(ids[~asks], points[~asks], ids[asks], points[asks], wanted):
                held = pa.concat_tables([held, found])
                if len(held) > HELD:
                    held = best_of(held, wanted)
                    if len(held) > HELD // 2:
                        yield from held.to_batches()
                        held = FOUND.empty_table()
        yield from best_of(held, wanted).to_batches()

    found = (units.repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(search, "query bigint, vec bigint, score double"))
    # A candidate that was found in several lists has the same score in each.
    found = found.repartition("query").groupBy("query", "vec").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= wanted)
            .select(F.col("query").alias("query_id"), "rank", F.col("vec").alias(id_col), "score"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, CHUNK):
            yield batch.slice(a, CHUNK)


def _placed(part: pa.RecordBatch, row: np.ndarray, home: np.ndarray, main: np.ndarray) -> pa.RecordBatch:
    """A row for every list that a vector or query goes to."""
    rows = part.take(pa.array(row))
    return pa.RecordBatch.from_arrays([rows["id"], rows["vector"], pa.array(home.astype(np.int32)), pa.array(main)],
                                      ["id", "vector", "list", "main"])
