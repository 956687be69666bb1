"""Whiten vectors: project them on their principal components, each scaled to a variance of one.

The components are eigenvectors of the vectors' covariance, found by a block Jacobi-Davidson method. It never builds the covariance. All
it needs are products of the covariance with a few directions, each a pass over the centred vectors in which every task adds up its own
share.

* The Rayleigh-Ritz step takes the best components that a small subspace holds.
* For each component that isn't exact yet, MINRES solves the correction equation, projected away from all components, in a few steps.
  The steps of all open components share their passes.
* The corrections widen the subspace. A component is locked once its residual is down to the rounding of double precision.

Only directions and their products reach the driver. Their number doesn't depend on how many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartoteka.llm.vectors import matrix, vector_blocks

COMPONENTS = 8
BLOCK_VECTORS = 4096
#: MINRES steps for each correction.
INNER_STEPS = 3
#: Directions that the subspace holds before it is reduced to the best ones, as a multiple of the components.
SUBSPACE = 8
#: A component is exact when its residual is below this share of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def summed(blocks: DataFrame, share: Callable[[np.ndarray], np.ndarray], width: int, kind: T.DataType) -> list:
    """Add up the arrays that ``share`` makes of each block's vectors, first within tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, data in zip(batch["n"].to_pylist(), batch["data"], strict=True):
                own = share(matrix(data.as_py(), n, width).astype(np.int64)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = blocks.select("n", "data").mapInArrow(run, T.StructType([T.StructField("at", T.LongType()), T.StructField("value", kind)]))
    # As many rows as one task's array has entries.
    return [r[1] for r in sorted(parts.groupBy("at").agg(F.sum("value")).collect())]


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """The vectors less their mean. The difference is exact until it is divided."""
    return (n * x - sums) / n


def covariance_product(blocks: DataFrame, sums: np.ndarray, n: int) -> Product:
    """The product of the covariance with the columns of a matrix, by one pass over the vectors."""

    def product(directions: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            own = centred(x, sums, n)
            return own.T @ (own @ directions)

        return np.array(summed(blocks, share, len(sums), T.DoubleType())).reshape(directions.shape) / n

    return product


def corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Solve the correction equation of each residual by MINRES, all at once, one product for each step.

    The equation is (I - QQ')(V - value)(I - QQ') t = -residual, where Q holds the components ``found`` so far.
    """

    def away(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    def unit(x: np.ndarray, length: np.ndarray) -> np.ndarray:
        return x / np.where(length > 0, length, 1)

    v = away(-residuals)
    length = np.linalg.norm(v, axis=0)
    v, before = unit(v, length), np.zeros_like(v)
    solution, old, older = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    left, beta = length, np.zeros_like(length)
    # The last two rotations that keep the Lanczos matrix triangular.
    c, s, c_old, s_old = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = away(product(v) - v * values)
        alpha = (v * w).sum(axis=0)
        w -= alpha * v + beta * before
        longer = np.linalg.norm(w, axis=0)
        above, middle = s_old * beta, c_old * beta
        upper, pivot = c * middle + s * alpha, c * alpha - s * middle
        diagonal = np.hypot(pivot, longer)
        direction = unit(v - upper * old - above * older, diagonal)
        c_old, s_old = c, s
        c, s = unit(pivot, diagonal), unit(longer, diagonal)
        solution += c * left * direction
        left = -s * left
        before, v, beta, old, older = v, unit(w, longer), longer, direction, old
    return away(solution)


def widened(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``, as far as there is room."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
    return new[:, : basis.shape[0] - basis.shape[1]]


def principal_components(product: Product, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns, for a symmetric ``product``."""
    start = np.random.default_rng(0).standard_normal((width, min(width, 2 * k)))
    basis = np.linalg.qr(start)[0]
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ image
        values, inside = np.linalg.eigh((small + small.T) / 2)
        values, inside = values[::-1], inside[:, ::-1]
        found = basis @ inside[:, :k]
        residuals = image @ inside[:, :k] - found * values[:k]
        unlocked = np.flatnonzero(np.linalg.norm(residuals, axis=0) > PRECISION * values[0])
        if not len(unlocked) or basis.shape[1] == width:
            return values[:k], found
        if basis.shape[1] + len(unlocked) > max(SUBSPACE * k, 4 * k):
            basis, image = basis @ inside[:, : 3 * k], image @ inside[:, : 3 * k]
        new = widened(basis, corrections(product, found, values[unlocked], residuals[:, unlocked]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"the components aren't exact after {MOST_ROUNDS} rounds")


def whiten(vectors: DataFrame, k: int = COMPONENTS, scale: float = 1024, shift: int = 100_000) -> DataFrame:
    """One row for each usable vector and component: the vector's id, ``component`` from 1 on, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` has an id and a vector, in this order. Components c count as the whole numbers floor(``scale`` * c) + ``shift``. ``n`` is
    the number of usable vectors, ``deviation`` the exact sum of squares of n times the vector less the sum of all, NULL where it doesn't fit a long.
    ``explained`` is the component's share of the variance, and ``identity_error`` the largest difference between the covariance of all
    whitened values and the identity.

    Vectors that are NULL or hold NULL or a number that isn't finite are left out; repeated rows count each. Directions without
    variance have no component, so one vector alone, or equal ones, give no rows. All vectors must have one length.
    """
    id_field = vectors.schema[0]
    schema = T.StructType([id_field, T.StructField("component", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("n", "deviation")), *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    blocks, width = vector_blocks(vectors, lambda c: np.floor(scale * c) + shift, BLOCK_VECTORS, "whitening")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if not n * width:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = np.array(summed(blocks, lambda x: x.sum(axis=0), width, T.LongType()))
    variance = summed(blocks, lambda x: np.square(centred(x, sums, n)).sum(keepdims=True), width, T.DoubleType())[0] / n
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    product = covariance_product(blocks, sums, n)
    values, found = principal_components(product, width, min(k, width))
    real = values > PRECISION * width * values[0]
    values, found = values[real], found[:, real]
    axes = found / np.sqrt(values)
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())
    shares = values / variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch["ids"], batch["data"], strict=True):
                x, m = matrix(data.as_py(), len(ids), width).astype(np.int64), len(values)
                own = n * x - sums
                deviation = np.square(own).sum(axis=1)
                small = np.square(own.astype(float)).sum(axis=1) < 2.0**62
                columns = [ids.values.take(pa.array(np.repeat(np.arange(len(x)), m))), np.tile(np.arange(1, m + 1, dtype=np.int32), len(x)), np.full(len(x) * m, n), pa.array(np.repeat(deviation, m), mask=np.repeat(~small, m)),
                           (own / n @ axes).ravel(), np.tile(shares, len(x)), np.full(len(x) * m, error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

    return blocks.select("ids", "data").mapInArrow(run, schema)


def embedding_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten a collection's embeddings."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"))
