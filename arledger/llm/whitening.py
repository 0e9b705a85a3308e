"""Whitening of embeddings: the leading principal components, each scaled to variance 1.

The components come from a block Jacobi-Davidson iteration. It only asks for products of
the covariance with a few vectors, which tasks add up over blocks of centred rows, so no
covariance matrix is built. Each round solves the projected problem in the search space
(Rayleigh-Ritz), locks the pairs whose residuals have come down to double precision and
widens the space by corrections, found by a few steps of MINRES for all open pairs at once.

Entries become whole numbers first, so sums and squared deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.neighbours import matrix
from arledger.llm.text import keyed
from arledger.session import checkpoint_root

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries from here on have no exact whole number.
LARGEST = 2.0**46
BLOCK_BYTES, TASK_BLOCKS = 1 << 20, 128
#: Residuals are small enough at this share of the largest eigenvalue.
PRECISION = 100 * np.finfo(float).eps
INNER_STEPS, GUARDS, ROUNDS = 6, 8, 200
LOW_BITS = 26

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + SHIFT


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """A basis of what the columns of `new` add to the orthonormal columns of `known`."""
    basis = np.hstack(known)
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(3):  # what is left after one pass can still lean on the known columns
        new = new - basis @ (basis.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10]
    return new


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """An approximate solution of apply(x) = right for each column, all side by side."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b > 0)

    beta = np.linalg.norm(right, axis=0)
    v, before = over(right, beta), np.zeros_like(right)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, link = beta, np.zeros_like(beta)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - link * before
        beta = np.linalg.norm(p, axis=0)
        turned = cos * alpha - cos_before * sin * link
        diagonal = np.hypot(turned, beta)
        second, third = sin * alpha + cos_before * cos * link, sin_before * link
        cos_before, sin_before, cos, sin = cos, sin, over(turned, diagonal), over(beta, diagonal)
        w, w_before = over(v - third * w_before - second * w, diagonal), w
        x, left = x + cos * left * w, -sin * left
        v, before, link = over(p, beta), v, beta
    return x


def leading_eigenpairs(product: Product, size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors (columns) of a
    symmetric matrix without negative eigenvalues that is known by its products alone."""
    count = min(count, size)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    space = orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, count + GUARDS))), vectors)
    image, largest = product(space), 0.0
    for _ in range(ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        largest = max(largest, *ritz, *values)
        residual = image - space * ritz
        residual -= vectors @ (vectors.T @ residual)
        wanted = min(len(ritz), count + GUARDS - len(values))
        good = np.zeros(len(ritz), bool)
        good[:wanted] = np.linalg.norm(residual[:, :wanted], axis=0) <= PRECISION * largest
        values, vectors = np.append(values, ritz[good]), np.hstack([vectors, space[:, good]])
        ritz, space, image, residual = ritz[~good], space[:, ~good], image[:, ~good], residual[:, ~good]
        order = np.argsort(-values)
        # Locked pairs are the leading ones once nothing left in the space is larger.
        if len(values) >= count and (not len(ritz) or ritz[0] <= values[order[count - 1]] + PRECISION * largest):
            signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
            return values[order[:count]], (vectors * signs)[:, order[:count]]
        open_ = min(len(ritz), max(count - len(values), 1) + GUARDS)
        if space.shape[1] > 3 * (count + GUARDS):
            ritz, space, image = ritz[:open_ + count], space[:, :open_ + count], image[:, :open_ + count]
        aside = np.hstack([vectors, space[:, :open_]])

        def projected(x: np.ndarray, shift: np.ndarray = ritz[:open_], aside: np.ndarray = aside) -> np.ndarray:
            x = x - aside @ (aside.T @ x)
            x = product(x) - shift * x
            return x - aside @ (aside.T @ x)

        residual = residual[:, :open_] - aside @ (aside.T @ residual[:, :open_])
        more = orthonormal(minres(projected, -residual, INNER_STEPS), vectors, space)
        if not more.shape[1]:
            more = orthonormal(np.random.default_rng(seed + len(values)).normal(size=(size, open_)), vectors, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)]) if more.shape[1] else image
    raise ArithmeticError(f"{count - len(values)} eigenvectors did not reach double precision in {ROUNDS} rounds")


def _summed(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array of doubles or longs over all blocks, added up in two steps."""
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sum": [total.tobytes()], "kind": [total.dtype.str], "shape": pa.array([list(total.shape)], pa.list_(pa.int32()))})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(of_block(np.frombuffer(block, np.int64).reshape(-1, size)) for b in batches for block, size in zip(b.column("block").to_pylist(), b.column("size").to_pylist()))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                yield np.frombuffer(row["sum"], row["kind"]).reshape(row["shape"])

    fields, tasks = "sum binary, kind string, shape array<int>", blocks.rdd.getNumPartitions()
    sums = blocks.mapInArrow(partial, fields)
    if tasks > 64:
        sums = sums.repartition(int(tasks**0.5)).mapInArrow(lambda batches: add(arrays(batches)), fields)
    return sum(arrays(sums.toArrow().to_batches()))


def _blocks(vectors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(matrix(batch.column("vector")))
            rows = max(1, BLOCK_BYTES // (8 * max(1, x.shape[1])))
            for at in range(0, len(x), rows):
                yield pa.RecordBatch.from_pydict({"block": [x[at:at + rows].tobytes()], "size": pa.array([x.shape[1]], pa.int32())})

    return vectors.select("vector").mapInArrow(run, "block binary, size int")


def centred(x: np.ndarray, floor: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """x less the mean, which is floor (whole) and rest (from 0 to 1): exact but for one rounding."""
    return (x - floor) - rest


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Each row's sum of (n x - S)^2, exact; null if it doesn't fit a long."""
    floor = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    apart = x - floor
    if (float(np.abs(apart).max(initial=0)) + 1) * n < (2.0**62 / max(1, x.shape[1])) ** 0.5:
        return ((n * apart - np.array(rest, np.int64)) ** 2).sum(1).tolist()
    exact = ((apart.astype(object) * n - np.array(rest, object)) ** 2).sum(1).tolist()
    return [d if d < 2**63 else None for d in exact]


def whitened(rows: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The key, component (from 1), n, deviation, whitened, explained and identity_error of every
    vector and each of the leading `components` of the covariance.

    Vectors that are null or empty, or hold null, non-finite or huge (2^46 and more) entries,
    take no part. If lengths differ, those of the commonest length do (the longer one on a tie).
    Repeated rows count again. Directions in which the vectors don't vary can't be whitened and
    give no component, so vectors that are all equal, or none, give no rows. A deviation that
    doesn't fit a long is null.
    """
    checkpoint_root(rows.sparkSession)
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    given = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    given = given.where(usable & (F.size("vector") > 0))
    lengths = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fields = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], keyed(given, fields)).withColumnRenamed("key", key)
    size, n = lengths
    given = given.where(F.size("vector") == size)
    made = _blocks(given)
    tasks = -(-n * size * 8 // (BLOCK_BYTES * TASK_BLOCKS))
    blocks = made.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism)).checkpoint()

    low = (1 << LOW_BITS) - 1
    high_low = _summed(blocks, lambda x: np.stack([(x >> LOW_BITS).sum(0), (x & low).sum(0)]))
    sums = [(int(a) << LOW_BITS) + int(b) for a, b in high_low.T]
    floor, rest = np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums])

    def product(w: np.ndarray) -> np.ndarray:
        def of_block(x: np.ndarray) -> np.ndarray:
            c = centred(x, floor, rest)
            return c.T @ (c @ w)
        return _summed(blocks, of_block) / n

    trace = float(_summed(blocks, lambda x: (centred(x, floor, rest) ** 2).sum(0)).sum()) / n
    if not trace:
        return rows.sparkSession.createDataFrame([], keyed(given, fields)).withColumnRenamed("key", key)
    values, vectors = leading_eigenpairs(product, size, components)
    kept = values > PRECISION * size * values[0]
    values, weights = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    mean = _summed(blocks, lambda x: (centred(x, floor, rest) @ weights).sum(0)) / n

    def covariance(x: np.ndarray) -> np.ndarray:
        y = centred(x, floor, rest) @ weights - mean
        return y.T @ y

    error = float(np.abs(_summed(blocks, covariance) / n - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                x = whole_numbers(matrix(batch.column("vector")))
                row = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n)),
                    pa.array(deviations(x, n, sums), pa.int64()).take(row), pa.array((centred(x, floor, rest) @ weights).ravel()),
                    pa.array(np.tile(values / trace, len(x))), pa.array(np.full(len(row), error)),
                ], names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(run, keyed(given, fields)).withColumnRenamed("key", key)
