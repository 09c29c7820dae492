"""Whiten embeddings along their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  The covariance
matrix V is never formed: one pass over the vectors multiplies it with a narrow
block Q, as the sum of (x - mean)' ((x - mean) Q) over all of them, and a
polynomial in V is a chain of such passes.  The Chebyshev polynomial stays small
over the unwanted part of the spectrum and grows fast above it, so each chain
turns the block towards the leading components.  QR and a Rayleigh-Ritz step then
separate them, until their residuals show that they are eigenvectors.

Tasks send only their part of the product to the shuffle, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import stored, whole_numbers

COMPONENTS = 4
GUARDS = 16  # further columns of the block; the more, the fewer passes
DEGREE = 12
LANCZOS_STEPS = 10
TOLERANCE = 1e-13
ROUNDS = 60
BLOCK_CELLS = 1_000_000


def _rows(batch_ids: pa.Array | None, vectors: pa.Array, size: int):
    """Parts of a batch of vectors of equal size as (ids, matrix), bounded in cells."""
    step = max(1, BLOCK_CELLS // size)
    for start in range(0, len(vectors), step):
        part = vectors.slice(start, step)
        yield (batch_ids.slice(start, step) if batch_ids is not None else None), part.flatten().to_numpy().reshape(len(part), size)


class DistinctVectors:
    """Each distinct vector once, stored in packed blocks, with count and sums."""

    def __init__(self, vectors: DataFrame, size: int):
        self.size = size

        def pack(batches):
            for batch in batches:
                for _, x in _rows(None, batch.column(0), size):
                    short = np.int32 if np.abs(x.astype(float)).max() < 2 ** 31 else np.int64
                    yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([x.astype(short).tobytes()])], ["n", "x"])

        def add_up(batches):
            for batch in batches:
                for x in _unpacked(batch, size):
                    safe = np.abs(x.astype(float)).max() * len(x) < 2 ** 62
                    sums = (x.astype(np.int64) if safe else x.astype(object)).sum(axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array([len(x)] * size),
                                                      pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))], ["dimension", "n", "total"])

        self.blocks = stored(vectors.distinct().mapInArrow(pack, "n long, x binary"), "distinct-vectors")
        sums = (self.blocks.mapInArrow(add_up, "dimension long, n long, total decimal(38,0)")
                .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow().sort_by("dimension"))
        self.n = sums["n"][0].as_py() if sums.num_rows else 0
        self.sums = [int(s) for s in sums["total"].to_pylist()]
        self.mean = np.array([s / self.n for s in self.sums])

    def covariance_times(self, q: np.ndarray) -> np.ndarray:
        """One pass: the covariance matrix (divisor n) times ``q``."""
        size, mean = self.size, self.mean

        def run(batches):
            total = np.zeros(q.shape)
            for batch in batches:
                for x in _unpacked(batch, size):
                    x = x - mean
                    total += x.T @ (x @ q)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "total"])

        found = self.blocks.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        product = np.zeros(q.size)
        product[found["cell"].to_numpy()] = found["total"].to_numpy()
        return product.reshape(q.shape) / self.n

    def variance(self) -> float:
        """The trace of the covariance matrix."""
        size, mean = self.size, self.mean

        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([float(sum(((x - mean) ** 2).sum() for x in _unpacked(batch, size)))])], ["v"])

        return (self.blocks.mapInArrow(run, "v double").agg(F.sum("v")).first()[0] or 0.0) / self.n


def _unpacked(batch: pa.RecordBatch, size: int):
    for n, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        yield np.frombuffer(data, f"i{len(data) // (n * size)}").reshape(n, size)


def spectrum_floor(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int = LANCZOS_STEPS) -> float:
    """A level that hardly any eigenvalue lies below, by a few Lanczos steps."""
    basis = [np.random.default_rng(1).normal(size=size)]
    basis[0] /= np.linalg.norm(basis[0])
    image = []
    rest = 0.0
    for _ in range(min(steps, size)):
        image.append(times(basis[-1][:, None])[:, 0])
        left = image[-1].copy()
        for _ in range(2):
            for b in basis:
                left -= (b @ left) * b
        rest = np.linalg.norm(left)
        if rest <= 1e-10 * np.linalg.norm(image[0]):
            break
        basis.append(left / rest)
    basis, image = np.array(basis[:len(image)]), np.array(image)
    inner = basis @ image.T
    return max(0.0, np.linalg.eigvalsh((inner + inner.T) / 2)[0] - rest)


def chebyshev(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, degree: int, low: float, high: float) -> np.ndarray:
    """The Chebyshev polynomial that stays within 1 from ``low`` to ``high``, of the matrix, times ``q``."""
    centre, half = (high + low) / 2, (high - low) / 2
    before, now = q, (times(q) - centre * q) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, k: int, guards: int = GUARDS,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, and unit eigenvectors as columns.

    ``times`` multiplies the matrix with a block.  Iteration ends when every
    residual is within ``tolerance`` of the largest eigenvalue, or when rounding
    keeps residuals near that from falling further.
    """
    width = min(size, k + guards)
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(size, width)))[0]
    low = spectrum_floor(times, size) if width < size else 0.0
    last = np.inf
    for _ in range(ROUNDS):
        image = times(q)
        inner = q.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        worst = np.linalg.norm(image - q * values, axis=0)[:k].max()
        top = max(values[0], 0.0)
        if worst <= tolerance * top or (worst > last / 2 and worst <= 1e4 * tolerance * top) or width == size:
            return np.maximum(values[:k], 0), q[:, :k]
        last = worst
        low, high = min(low, max(values[-1], 0.0)), max(values[-1], 1e-14 * top)
        low = low if low < high * (1 - 1e-9) else high / 2
        # A column must not drown in the leading component: growth there stays below 10^8.
        reach = (top - (high + low) / 2) / ((high - low) / 2)
        growth = np.log(max(reach + np.sqrt(max(reach ** 2 - 1, 0)), 1 + 1e-9))
        q = np.linalg.qr(chebyshev(times, q, int(np.clip(np.log(1e8) / growth, 1, DEGREE)), low, high))[0]
    raise RuntimeError(f"components are not settled after {ROUNDS} rounds: residual {worst:.3g} of {top:.3g}")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's place along the leading principal components, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; a component c counts as
    ``floor(256 * c)``, held within the range of a long.  The covariance is that of
    the distinct vectors.  Returns a row per vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (the squared distance from the mean times n squared, exact; null
    if it has over 38 digits), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (largest difference between the covariance of the
    whitened distinct vectors and the identity).

    Vectors that are null, empty or hold a null or non-finite entry are left out,
    as are those of another length than most (of equally common lengths the
    longest counts).  Where there is no variance left, ``whitened`` is null.
    Repeated rows and a null ``vec_id`` get rows like any other; an empty table
    gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_numbers("embedding").alias("x")).filter("size(x) > 0")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], result)
    size = common["size"]
    rows = rows.filter(F.size("x") == size)
    fit = DistinctVectors(rows.select("x"), size)
    values, vectors = leading_components(fit.covariance_times, size, min(components, size))
    trace = fit.variance()
    live = values > 1e-12 * max(trace, 1e-300)
    scaled = vectors[:, live] / np.sqrt(values[live])
    error = np.abs(scaled.T @ fit.covariance_times(scaled) - np.eye(live.sum())).max() if live.any() else None
    return rows.mapInArrow(_placed(size, fit.n, fit.sums, fit.mean, scaled, values, trace, error), result)


def _placed(size: int, n: int, sums: list[int], mean: np.ndarray, scaled: np.ndarray, values: np.ndarray, trace: float, error: float | None):
    k, live = len(values), scaled.shape[1]
    own = sum(s * s for s in sums)

    def run(batches):
        for batch in batches:
            for ids, x in _rows(batch.column(0), batch.column(1), size):
                most = float(np.abs(x.astype(float)).max())
                safe = most * size * max(most, *map(abs, sums)) < 2 ** 62
                whole = x if safe else x.astype(object)
                squares, products = (whole * whole).sum(axis=1), whole @ np.array(sums, np.int64 if safe else object)
                far = [n * n * int(a) - 2 * n * int(b) + own for a, b in zip(squares, products)]
                far = pa.array([Decimal(f) if f < 10 ** 38 else None for f in far], pa.decimal128(38, 0))
                at = np.repeat(np.arange(len(x)), k)
                component = np.tile(np.arange(k), len(x))
                whitened = np.full((len(x), k), np.nan)
                whitened[:, :live] = (x - mean) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(at)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(at), n)), far.take(pa.array(at)),
                     pa.array(whitened.ravel(), mask=component >= live), pa.array((values / trace)[component] if trace else [None] * len(at), pa.float64()),
                     pa.array([error] * len(at), pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four leading components; a deviation beyond a long's range is null."""
    found = whiten(Tables(spark, tables_dir).embeddings)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
