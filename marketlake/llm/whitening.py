"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The covariance matrix V is never built. A Jacobi-Davidson search finds its
leading eigenvectors from products V u alone, and each product is one pass over
the vectors in which every task multiplies its own rows:

1. Rayleigh-Ritz: the best eigenvectors that lie in the subspace searched so far.
2. Pairs whose residual has reached double precision are locked. For each
   other pair, MINRES solves the projected correction equation. All systems
   advance together, so a pass serves every open pair.
3. The corrections extend the subspace.

Vectors hold whole numbers, so their sums and their distances from the mean are
exact, and each entry loses the whole part of the mean before it is rounded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.sums import summed
from marketlake.llm.vectors import matrices, vector_length
from marketlake.session import workspace

#: Vector bytes that one task multiplies in a pass.
TASK_BYTES = 64 << 20
#: MINRES steps for one correction, and how far they reduce its residual at most.
STEPS, REDUCTION = 12, 1e-3
#: Rounds of the search before it counts as failed.
ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit columns at right angles to ``basis`` and to each other; those that depend on it are left out."""
    out = basis
    for column in (columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)).T:
        for _ in range(2):
            column = column - out @ (out.T @ column)
        length = np.linalg.norm(column)
        if length > 1e-10 and out.shape[1] < len(column):
            column = column / length
            column -= out @ (out.T @ column)
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out[:, basis.shape[1]:]


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solves (I - UU')(V - value I)(I - UU') t = -residual for each column by MINRES, U being ``found``."""
    def project(columns):
        return columns - found @ (found.T @ columns)

    def safe(x):
        return np.where(x > 0, x, 1.0)

    now = -project(residuals)
    beta = target = np.linalg.norm(now, axis=0)
    now = now / safe(beta)
    before, solution = np.zeros_like(now), np.zeros_like(now)
    way, way_before = np.zeros_like(now), np.zeros_like(now)
    left = beta
    c = c_before = np.ones(len(beta))
    s = s_before = np.zeros(len(beta))
    for _ in range(STEPS):
        image = project(product(now) - now * values)
        alpha = (now * image).sum(0)
        after = image - alpha * now - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        delta = c * alpha - c_before * s * beta
        rho = safe(np.hypot(delta, beta_after))
        way, way_before = (now - s_before * beta * way_before - (s * alpha + c_before * c * beta) * way) / rho, way
        c_before, s_before, c, s = c, s, delta / rho, beta_after / rho
        solution += c * left * way
        left = -s * left
        before, now, beta = now, after / safe(beta_after), beta_after
        if (np.abs(left) <= REDUCTION * target).all():
            break
    return project(solution)


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns. The search ends when
    all residuals are within rounding of zero and the subspace has been widened once
    more from a random start without a larger eigenvalue turning up.
    """
    draw = np.random.Generator(np.random.PCG64(11))
    basis = _orthonormal(draw.standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = product(basis)
    widened = False
    for _ in range(ROUNDS):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, best = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - found * best
        still = np.linalg.norm(residuals, axis=0) > 2 * size * np.finfo(float).eps * abs(values[0])
        full = basis.shape[1] == size
        if not still.any() and (full or widened):
            return best, found
        if full:
            basis = np.linalg.qr(basis @ turn)[0]
            images = product(basis)
            continue
        if basis.shape[1] + count > max(8 * count, 64):
            kept = turn[:, :3 * count]
            basis, images = basis @ kept, images @ kept
        if still.any():
            widened = False
            new = _corrections(product, found, best[still], residuals[:, still])
        else:
            widened = True
            new = _orthonormal(draw.standard_normal((size, count)), found)
            for _ in range(STEPS):
                new = _orthonormal(product(new), found)
        new = _orthonormal(new, basis)
        if not new.shape[1]:
            new = _orthonormal(draw.standard_normal((size, count)), basis)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise ArithmeticError(f"the eigenvectors did not settle within {ROUNDS} rounds")


def _exact_deviation(whole: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """The sum over entries of (n * whole - rest)**2 for each row; NULL where it exceeds 64 bits."""
    fits = ((n * whole.astype(float) - rest) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
    far = n * whole - rest
    return pa.array((far * far).sum(1), mask=~fits)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """The coordinates of all vectors on the leading principal components, with variance 1 each.

    ``vector`` holds arrays of whole numbers of one length, without NULLs. Mean
    and covariance are those of the distinct vectors, so copies carry no extra weight.
    Returns one row per row and component: ``key``, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times n squared, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (the largest entry of the whitened vectors' covariance minus the identity).
    Components without variance have no rows: a table with one distinct vector gives
    none at all. Other columns are ignored; rows that repeat a key each get their own.
    """
    spark = rows.sparkSession
    workspace(spark)
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    out = (f"key {rows.schema['key'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
           "whitened double, explained double, identity_error double")
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    size = vector_length(rows, "vector")
    if not size:
        return spark.createDataFrame([], out).toDF(*names)

    fit = rows.select("vector").distinct().checkpoint()
    tasks = max(spark.sparkContext.defaultParallelism, fit.count() * size * 8 // TASK_BYTES)
    fit = fit.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    def totals(batches):
        total = np.zeros(size + 1, np.int64)
        for _, found in matrices(batches, "vector", size):
            total += np.append(found.sum(0), len(found))
        return total

    *total, n = (int(x) for x in summed(fit, totals, np.int64))
    whole_mean, rest = (np.array(x) for x in zip(*(divmod(t, n) for t in total)))
    part_mean = rest / n

    def centred(found):
        return (found - whole_mean) - part_mean

    def over_fit(work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The mean over the distinct vectors of what ``work`` adds up for a matrix of them."""
        def part(batches):
            total = work(np.zeros((0, size))).astype(np.longdouble)
            for _, found in matrices(batches, "vector", size):
                total += work(centred(found))
            return total.ravel()
        return summed(fit, part) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return over_fit(lambda x: x.T @ (x @ columns)).reshape(columns.shape)

    variance = over_fit(lambda x: np.array([(x * x).sum()]))[0]
    values, axes = (leading_eigenpairs(product, size, min(components, size)) if variance > 0
                    else (np.zeros(0), np.zeros((size, 0))))
    varied = values > size * np.finfo(float).eps * variance
    values, axes = values[varied], axes[:, varied]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(values))])
    scaled = axes / np.sqrt(values)
    count = len(values)
    if not count:
        fit.unpersist()
        return spark.createDataFrame([], out).toDF(*names)
    spread = over_fit(lambda x: (x @ scaled).T @ (x @ scaled)).reshape(count, count)
    error = float(np.abs(spread - np.eye(count)).max())
    fit.unpersist()
    explained = values / variance

    def coordinates(batches):
        for batch, found in matrices(batches, "vector", size):
            each = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), n)),
                _exact_deviation(found - whole_mean, n, rest).take(pa.array(each)),
                pa.array((centred(found) @ scaled).ravel()),
                pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(len(each), error)),
            ], names=["key", *names[1:]])

    return rows.mapInArrow(coordinates, out).toDF(*names)
