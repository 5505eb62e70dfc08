"""Whiten vectors along their leading principal components, found without forming a covariance matrix.

The components are eigenvectors of the covariance matrix, which the tasks only
ever multiply with a few directions at a time: every product is one pass over
the distinct vectors, centred before they are multiplied.  A Jacobi-Davidson
search asks for these products:

1. A few products of random directions start a subspace.
2. Rayleigh-Ritz: the best approximations within the subspace.
3. Approximations whose residual has reached double precision are locked, the
   leading ones first.
4. For the others, MINRES solves the projected correction equation roughly.  All
   corrections share their products, and join the subspace.

When all are locked, random directions search what is left for a missed
component with a larger eigenvalue.

Vectors are rounded down to whole steps of 1/256, so sums over any number of
them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.plans.output import new_run_dir, write_table

COMPONENTS = 4
STEPS = 256.0  # whole steps per unit
LARGEST = 2.0**32  # entries of this size or more count as not finite, as their sums would not be exact
START, WIDEST = 6, 24  # blocks of directions in the first and the largest subspace
INNER_PRODUCTS = 4
MOST_STALLED = 20  # blocks without progress
BLOCK_VALUES = 1 << 19

Products = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that ``basis`` lacks, orthogonal to it and each other."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(3):  # what is left may be short, and its rounding errors point back into the basis
        new = new - basis @ (basis.T @ new)
        left, lengths, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, lengths > 1e-10]
    return new


def corrections(multiply: Products, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, products: int) -> np.ndarray:
    """MINRES steps for (1 - QQ')(V - value)(1 - QQ') t = -residual, with Q = ``found``, for every column at once."""

    def outside(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    before, now = np.zeros_like(residuals), outside(-residuals)
    beta = np.linalg.norm(now, axis=0)
    now = now / np.maximum(beta, 1e-300)
    solution, step, older = np.zeros_like(now), np.zeros_like(now), np.zeros_like(now)
    cos, sin, cos_before, sin_before, rest = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta), beta.copy()
    off = np.zeros_like(beta)
    for _ in range(products):
        image = outside(multiply(now) - now * values)
        diagonal = (now * image).sum(axis=0)
        image = outside(image - diagonal * now - off * before)
        off_next = np.linalg.norm(image, axis=0)
        # Two earlier rotations, then a new one that removes the entry below the diagonal.
        far, middle = sin_before * off, cos_before * off
        upper, pivot = cos * middle + sin * diagonal, cos * diagonal - sin * middle
        size = np.maximum(np.hypot(pivot, off_next), 1e-300)
        cos_before, sin_before, cos, sin = cos, sin, pivot / size, off_next / size
        older, step = step, (now - upper * step - far * older) / size
        solution = solution + cos * rest * step
        rest = -sin * rest
        before, now, off = now, image / np.maximum(off_next, 1e-300), off_next
        if (off_next <= 1e-14 * np.abs(values)).all():
            break
    return solution


def leading_eigenpairs(multiply: Products, dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors as columns, of a symmetric matrix that is only known by its products."""
    random = np.random.default_rng(0)
    count = min(count, dims)
    basis, images = np.zeros((dims, 0)), np.zeros((dims, 0))
    new = orthonormal(random.normal(size=(dims, min(dims, 2 * count))), basis)
    blocks, checks, least, stalled = 0, 1, np.inf, 0
    while True:
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_images = basis @ turn, images @ turn
        residuals = ritz_images[:, :count] - ritz[:, :count] * values[:count]
        errors = np.linalg.norm(residuals, axis=0)
        blocks += 1
        exact = 1e-14 * max(float(values[0]), 1e-300)
        locked = int(np.argmax(np.append(errors > exact, True)))  # leading components that need no more work
        if basis.shape[1] == dims or not new.shape[1]:
            return values[:count], ritz[:, :count]
        if blocks < START:
            new = orthonormal(ritz_images[:, : 2 * count], basis)
            continue
        stalled = stalled + 1 if errors.max() >= least else 0
        least = min(least, errors.max())
        if locked == count or stalled and errors.max() <= 1e3 * exact or stalled == MOST_STALLED:  # rounding allows no less
            if not checks:
                return values[:count], ritz[:, :count]
            checks, least, stalled = checks - 1, np.inf, 0
            wanted = random.normal(size=(dims, count))
            for _ in range(INNER_PRODUCTS):  # powers turn the random directions towards anything large that was missed
                wanted = orthonormal(multiply(orthonormal(wanted, ritz[:, :count])), ritz[:, :count])
        else:
            wanted = corrections(multiply, ritz[:, :count], values[locked:count], residuals[:, locked:], INNER_PRODUCTS)
        if basis.shape[1] + wanted.shape[1] > WIDEST * count:
            kept = slice(0, WIDEST * count // 2)
            basis, images = ritz[:, kept], ritz_images[:, kept]
        new = orthonormal(wanted, basis)


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole steps, ``x``, of every usable row, which has the most common length of all."""
    rows = embeddings.selectExpr("vec_id", "cast(embedding as array<double>) as vector")
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    rows = rows.where(F.size("vector") > 0).where(finite)
    length = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.where(F.size("vector") == (length["dims"] if length else 0)).select("vec_id", F.transform("vector", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _packed(vectors: DataFrame, dims: int) -> DataFrame:
    """Many vectors per row, as the bytes of their whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            rows = max(1, BLOCK_VALUES // dims)
            parts = [x[k : k + rows].tobytes() for k in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["block"])

    return vectors.select("x").mapInArrow(pack, "block binary")


def _summed(blocks: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``of`` makes of each block's vectors, added up by the tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = of(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"])

    parts = blocks.mapInArrow(add, "part array<double>").select(array_to_vector("part").alias("part"))
    return parts.select(Summarizer.sum(F.col("part"))).first()[0].toArray()


def _column_sums(blocks: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                x = np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, dims)
                columns = [pa.array(np.arange(-1, dims)), pa.array(np.append(len(x), x.sum(axis=0)))]
                yield pa.RecordBatch.from_arrays(columns, names=["entry", "total"])

    totals = blocks.mapInArrow(add, "entry long, total long").groupBy("entry").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    (_, n), *sums = sorted((r["entry"], int(r["total"])) for r in totals.collect())
    return n, [total for _, total in sums]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum of (n x - S)^2 over each vector's entries, exact; null where it is too large for 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if largest**2 * x.shape[1] < 1 << 63:
        return pa.array(((n * x - np.array(sums)) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def whitened_vectors(embeddings: DataFrame) -> DataFrame:
    """Per usable row of ``embeddings(vec_id, embedding)`` and leading component: the whitened coordinate, and how good the fit is.

    ``component`` counts from 1 by falling eigenvalue, up to ``COMPONENTS``;
    ``whitened`` is the centred vector's coordinate there, divided by the
    component's standard deviation.  ``n`` is the number of distinct vectors, which
    the components are fitted to, ``deviation`` the sum of ``(n x - S)^2`` over the
    vector's entries (S: their sums; null if too large for a long), ``explained``
    the component's share of the variance, and ``identity_error`` the largest
    difference between the whitened vectors' covariance and the identity.

    Vectors that are null or empty, hold null, non-finite or huge entries, or
    have another length than most have no rows.  Components without variance
    have none either, so equal vectors alone give an empty result.  Repeated
    rows are fitted once and returned as often as they occur.  Other columns are
    ignored.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "whitening")
    usable = whole_steps(embeddings)
    output = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    output = output.replace("vec_id long", f"vec_id {dict(usable.dtypes)['vec_id']}")
    one = usable.select(F.size("x")).first()
    if one is None:
        return spark.createDataFrame([], output)
    dims = one[0]
    blocks = write_table(_packed(usable.select("x").distinct(), dims), f"{folder}/blocks")
    n, sums = _column_sums(blocks, dims)
    mean = np.array([s / n for s in sums])

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        return _summed(blocks, dims, lambda x: (x - mean).T @ ((x - mean) @ directions)).reshape(dims, -1) / n

    variance = float(_summed(blocks, dims, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    values, vectors = leading_eigenpairs(covariance_times, dims, COMPONENTS)
    varied = values > 1e-12 * max(variance, 1e-300)
    if not varied.any():
        return spark.createDataFrame([], output)
    scaled = vectors[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(scaled.shape[1])).max())
    shares, count = values[varied] / variance, scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            rows = np.repeat(np.arange(len(x)), count)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                _deviations(x, n, sums).take(pa.array(rows)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, output)
