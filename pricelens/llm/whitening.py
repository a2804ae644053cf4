"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

The centred rows form a tall matrix A that stays distributed. Each step
multiplies A by a new right vector and A's transpose by the left vector that
results, and makes both orthogonal to all earlier ones. A small bidiagonal
matrix remains, whose singular vectors give the principal components.

Every left vector is A times some short vector. The driver keeps those short
vectors instead of the left ones, so nothing as long as the table is stored,
and one pass over the rows per step yields all products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.vectors import matrix, usable_vectors
from pricelens.session import materialize

GRID = 256
COMPONENTS = 4
BLOCK_ROWS = 4096
# A pass sends one sum of each task to Spark's driver; more blocks share a task beyond this number.
MAX_TASKS = 1024


def add_up(blocks: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``terms`` over all blocks of rows, in the same order each time."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = terms(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "kind": [total.dtype.str]})

    parts = [np.frombuffer(r.total, r.kind) for r in blocks.mapInArrow(work, "total binary, kind string").collect()]
    return np.sum(parts, axis=0)


def leading_components(products: Callable[[np.ndarray], np.ndarray], size: int, energy: float,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a distributed matrix A, and their right vectors as columns.

    ``products(W)`` returns, joined, A'p and (AW)'p for p = A times W's last
    column; ``energy`` is the sum of A's squared entries. Steps end when the
    wanted vectors are settled and what no right vector covers yet is too small to
    hide a value as large, so equal singular values are all found.
    """
    rng = np.random.default_rng(size)
    right, short, back = (np.zeros((size, 0)) for _ in range(3))
    small = np.zeros((0, 0))
    scale, beta, rest = np.sqrt(energy), 0.0, energy

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    following = rng.standard_normal(size)
    while right.shape[1] < size and rest > 1e-14 * energy:
        if beta <= 1e-12 * scale:  # the vectors so far are closed under A: go on in a new direction
            beta, following = 0.0, orthogonal(rng.standard_normal(size))
        right = np.column_stack([right, following / np.linalg.norm(following)])
        step = right.shape[1]
        y = right[:, -1] - (beta * short[:, -1] if step > 1 else 0)
        while True:
            found = products(np.column_stack([short, y]))
            ahead, overlap, norm = found[:size], found[size:-1], np.sqrt(max(found[-1], 0))
            if norm <= 1e-12 * scale or np.linalg.norm(overlap) <= 1e-12 * norm:
                break
            y = y - short @ overlap
        alpha = norm if norm > 1e-12 * scale else 0.0
        short = np.column_stack([short, y / alpha if alpha else np.zeros(size)])
        back = np.column_stack([back, ahead / alpha if alpha else np.zeros(size)])
        small = np.pad(small, ((0, 1), (0, 1)))
        small[-1, -1] = alpha
        if step > 1:
            small[-2, -1] = beta
        rest -= alpha ** 2 + beta ** 2
        following = orthogonal(back[:, -1] - alpha * right[:, -1])
        beta = float(np.linalg.norm(following))
        left, values, turned = np.linalg.svd(small)
        if step >= wanted and rest < 0.99 * values[wanted - 1] ** 2 and (
                beta * np.abs(left[-1, :wanted]) <= 1e-15 * scale).all():
            break
    if not small.size:
        return np.zeros(0), np.zeros((size, 0))
    kept = values[:wanted] > 1e-9 * scale
    return values[:wanted][kept], (right @ turned[:wanted].T)[:, kept]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their leading principal components, each scaled to variance 1.

    Entries are first put on a grid of 1/256 (x = floor(256 c)), which makes sums
    exact. Means and covariances count each distinct x once. Returns, for every
    row and component (numbered from 1 by falling variance):

    * id_col, component, n (distinct vectors);
    * deviation: the exact sum over dimensions of (n x - sum of x) squared, decimal;
    * whitened: the projection of x minus the mean, over the component's deviation;
    * explained: the component's share of the total variance;
    * identity_error: largest entry of (covariance of whitened values minus identity).

    Rows whose vector is null, empty, of an uncommon length or has a null or
    non-finite entry are left out. Repeated rows stay repeated. Components
    without variance are left out, so equal vectors alone, and an empty table,
    give no rows. Entries may be as large as a million.
    """
    spark = vectors.sparkSession
    rows, size = usable_vectors(vectors, id_col, vector_col)
    rows = rows.select("id", F.transform("vector", lambda c: F.floor(c * GRID)).alias("x"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            for a in range(0, len(x), BLOCK_ROWS):
                part = x[a:a + BLOCK_ROWS]
                yield pa.RecordBatch.from_pydict({"n": [len(part)], "block": [part.tobytes()]})

    blocks = materialize(rows.select("x").distinct().mapInArrow(pack, "n bigint, block binary"))
    n = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, min(n // (4 * BLOCK_ROWS), MAX_TASKS))
    blocks = blocks.coalesce(tasks).persist()
    try:
        values, directions, error, total, energy = _fit(blocks, n, size, components)
    finally:
        blocks.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], size)
            z = (x - total / n) @ (directions * np.sqrt(n) / values)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array((x * x).sum(1)), pa.array((x * total).sum(1)),
                 pa.FixedSizeListArray.from_arrays(pa.array(z.ravel()), len(values)).cast(pa.list_(pa.float64()))],
                ["id", "squares", "products", "z"])

    if not len(values):
        rows = rows.limit(0)
    found = rows.mapInArrow(project, "id bigint, squares bigint, products bigint, z array<double>")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("squares", "products")}
    count, own = F.lit(n).cast("decimal(13,0)"), F.lit(str(sum(int(s) ** 2 for s in total))).cast("decimal(38,0)")
    # sum (n x - S)^2 = n (n sum x^2 - 2 sum x S) + sum S^2
    deviation = (count * (count * wide["squares"] - 2 * wide["products"]).cast("decimal(38,0)") + own).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(v ** 2 / energy)) for v in values]) if len(values) else F.array(F.lit(0.0))
    return (found.select("id", deviation.alias("deviation"), F.posexplode("z").alias("k", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("k")].alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def _fit(blocks: DataFrame, n: int, size: int, components: int) -> tuple:
    """Singular values and directions, the whitened covariance's error, sums and squared entries."""
    if not n:
        return np.zeros(0), np.zeros((size, 0)), 0.0, np.zeros(size, np.int64), 0.0
    total = add_up(blocks, size, lambda x: x.sum(0))
    mean = total / n
    energy = float(add_up(blocks, size, lambda x: ((x - mean) ** 2).sum(0)).sum())

    def products(short: np.ndarray) -> np.ndarray:
        def terms(x: np.ndarray) -> np.ndarray:
            rows = x - mean
            left = rows @ short
            return np.concatenate([rows.T @ left[:, -1], left.T @ left[:, -1]])
        return add_up(blocks, size, terms)

    values, directions = leading_components(products, size, energy, min(components, size))
    if not len(values):
        return values, directions, 0.0, total, energy
    scaled = directions * np.sqrt(n) / values

    def covariance(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ scaled
        return (z.T @ z).ravel() / n

    error = np.abs(add_up(blocks, size, covariance) - np.eye(len(values)).ravel()).max()
    return values, directions, error, total, energy
