"""Inner products bounded by summaries of vector segments, and exact where the bounds leave a chance.

A vector is cut into segments and each segment described by its mean and its
deviation.  For two vectors the inner product then lies within the product of the
deviations around the product of the means, summed over the segments.  Bounds are
taken from few long segments to many short ones; only pairs that pass all of them
are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, work_path

LEVELS = (4, 16)
TILE = 128
TRIAL = 1_000_000
BLOCK_BYTES = 16_000_000
CANDIDATE_BYTES = 1_000_000


class Segmented:
    """Whole-number vectors of one length with their ids and the summaries of their segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.whole, self.x = ids, vectors, vectors.astype(float)
        self.largest = np.abs(self.x).max(initial=0)
        self.reach = np.sqrt((self.x ** 2).sum(axis=1).max(initial=0))
        self.levels = [self._summary(s) for s in LEVELS if 2 * s <= vectors.shape[1]]

    def _summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations, both times the root of the segment's length."""
        cuts = np.linspace(0, self.x.shape[1], segments + 1).astype(int)
        sizes = np.diff(cuts)
        means = np.add.reduceat(self.x, cuts[:-1], axis=1) / sizes
        rests = np.add.reduceat((self.x - np.repeat(means, sizes, axis=1)) ** 2, cuts[:-1], axis=1)
        return means * np.sqrt(sizes), np.sqrt(rests)

    def tiles(self) -> list[np.ndarray]:
        """Places in small groups of vectors that point roughly the same way."""
        order = np.lexsort((self.levels[-1][0] > 0).T) if self.levels else np.arange(len(self.ids))
        return np.split(order, range(TILE, len(order), TILE))


class Comparison:
    """Compares one set of vectors with many others, keeping count of what the bounds save."""

    def __init__(self, queries: Segmented):
        self.queries, self.tiles = queries, queries.tiles()
        self.tried, self.kept = np.zeros(len(LEVELS)), np.zeros(len(LEVELS))
        self.scored = 0

    def pairs(self, rows: Segmented, least: np.ndarray, most: np.ndarray):
        """Exact scores of pairs that may lie within ``least`` and ``most``, which are given per query.

        Yields places of queries, places of rows, their scores and which of these
        passed the bounds.  A level that hardly saves anything is left out after a trial.
        """
        slack = 1e-12 * self.queries.reach * rows.reach + 1e-6
        for tile in self.tiles:
            columns, live = np.arange(len(rows.ids)), np.ones((len(tile), len(rows.ids)), dtype=bool)
            for level, ((m1, r1), (m2, r2)) in enumerate(zip(self.queries.levels, rows.levels)):
                if self.tried[level] > TRIAL and self.kept[level] > 0.8 * self.tried[level]:
                    continue
                self.tried[level] += live.size
                middle, spread = m1[tile] @ m2[columns].T, r1[tile] @ r2[columns].T + slack
                live &= (middle + spread >= least[tile, None]) & (middle - spread <= most[tile, None])
                some = live.any(axis=0)
                columns, live = columns[some], live[:, some]
                self.kept[level] += live.size
            if len(columns):
                self.scored += live.size
                yield tile, columns, self._products(rows, tile, columns), live

    def _products(self, rows: Segmented, tile: np.ndarray, columns: np.ndarray) -> np.ndarray:
        if self.queries.largest * rows.largest * rows.x.shape[1] < 2.0 ** 53:  # exact in floating point
            return self.queries.x[tile] @ rows.x[columns].T
        return self.queries.whole[tile].astype(object) @ rows.whole[columns].astype(object).T


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest scores of each group, ties by smaller id; and which of them are a group's k-th."""
    falling = -np.unique(score, return_inverse=True)[1] if score.dtype == object else -score
    order = np.lexsort((ids, falling, group))
    rank = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[rank < k], (rank == k - 1)[rank < k]


def exact(score: np.ndarray) -> pa.Array:
    """Whole numbers of any size up to 38 digits as decimals."""
    kind = pa.decimal128(38, 0)
    return pa.array([Decimal(int(s)) for s in score], kind) if score.dtype == object else pa.array(score).cast(kind)


def floor_of(score: np.ndarray) -> np.ndarray:
    """A float no higher than each whole number, however large."""
    return np.nextafter(score.astype(float), -np.inf)


def answered(asked: DataFrame, answer: Callable[[pa.RecordBatch], DataFrame], schema: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What ``answer`` returns for the rows of ``asked`` (``vec_id``, ``v`` and others), sent out in blocks of bounded size.

    The answer to each block is stored before the next block is fetched.
    """
    spark = asked.sparkSession
    asked = stored(asked.withColumn("place", F.xxhash64("vec_id")), "queries")
    blocks = (asked.agg(F.sum(8 * F.size("v"))).first()[0] or 0) // block_bytes + 1
    folder, written = work_path(spark, "answers"), []
    for block in range(blocks):
        for part in asked.filter(F.pmod("place", F.lit(blocks)) == block).drop("place").toArrow().combine_chunks().to_batches():
            written.append(f"{folder}/{len(written)}")
            answer(part).write.parquet(written[-1])
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def by_length(batch: pa.RecordBatch, most_bytes: int = CANDIDATE_BYTES):
    """Parts of a batch whose vectors (column ``v``) have one length: that length, the part and its vectors as a matrix."""
    lengths = np.asarray(batch["v"].value_lengths())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, most_bytes // (8 * int(length)))
        for start in range(0, len(at), step):
            part = batch.take(pa.array(at[start:start + step]))
            yield int(length), part, part["v"].flatten().to_numpy().reshape(part.num_rows, int(length))
