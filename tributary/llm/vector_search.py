"""Exact top-k search by inner product, pruned by statistics of vector segments.

Bounds from segment means and deviations (``segments.py``) are taken from coarse
to fine; a candidate is dropped as soon as its bound falls below a query's k-th
best score, and the rest are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import Tables
from .common import whole_numbers
from .segments import BLOCK_BYTES, CANDIDATE_BYTES, Comparison, Segmented, answered, best, by_length, exact, floor_of

TOP = 5


class Searcher:
    """Keeps the k best candidates seen so far for each of a block of queries of one length."""

    def __init__(self, queries: Segmented, k: int):
        self.comparison, self.k = Comparison(queries), k
        self.ids = queries.ids
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.least = np.full(len(self.ids), -np.inf)

    def add(self, rows: Segmented) -> None:
        found = [self.best]
        for tile, columns, scores, live in self.comparison.pairs(rows, self.least, np.full(len(self.ids), np.inf)):
            live = live & (self.ids[tile, None] != rows.ids[columns]) & (scores >= self.least[tile, None])
            query, at = np.nonzero(live)
            score = scores[query, at]
            found.append((tile[query], score if score.dtype == object else score.astype(np.int64), rows.ids[columns[at]]))
        query, score, ids = (np.concatenate(c) for c in zip(*found))
        kept, last = best(query, score, ids, self.k)
        self.best = query[kept], score[kept], ids[kept]
        self.least[query[kept][last]] = floor_of(score[kept][last])


def top_products(vectors: DataFrame, queries: Column, k: int = TOP, within: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; components are compared as
    ``floor(256 * x)`` in whole numbers.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  With ``within``,
    a column of whole numbers, only rows that are equal in it meet, and null meets nothing.

    A row is no partner of a query with its own id.  Rows with a null id, a null
    vector or a component that is null or not finite take no part, and only vectors
    of equal length meet.  A repeated query is answered once, different vectors
    under one id together; repeated candidates each count.  With fewer candidates
    than ``k`` all are returned.  Scores are exact; one beyond the range of a long
    that would be returned is an error.

    Queries are sent out in blocks of about ``block_bytes``, and the hits of each
    block are stored before the next one; every task passes on its k best for each
    query of the block, so no pair table arises.
    """
    group = F.col(within) if within else F.lit(0)
    rows = (vectors.filter(F.col(within).isNotNull() if within else F.lit(True))
            .select(F.col("vec_id").cast("long"), whole_numbers("embedding").alias("v"), group.cast("long").alias("group"), queries.alias("asked"))
            .filter("vec_id is not null and size(v) > 0"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answer(block: pa.RecordBatch) -> DataFrame:
        hits = rows.select("vec_id", "v", "group").mapInArrow(_searching(block, k), "query_id long, vec_id long, score decimal(38,0)")
        return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", F.col("score").cast("long")))

    return answered(rows.filter("asked").select("vec_id", "v", "group").distinct(), answer,
                    "query_id long, rank int, vec_id long, score long", block_bytes)


def _grouped(batch: pa.RecordBatch, most_bytes: int):
    """Vectors by length and group."""
    for length, part, vectors in by_length(batch, most_bytes):
        ids, groups = part["vec_id"].to_numpy(), part["group"].to_numpy()
        for group in np.unique(groups):
            yield (length, int(group)), Segmented(ids[groups == group], vectors[groups == group])


def _searching(queries: pa.RecordBatch, k: int):
    def run(batches):
        searchers = {key: Searcher(own, k) for key, own in _grouped(queries, 2 * queries.nbytes)}
        for batch in batches:
            for key, rows in _grouped(batch, CANDIDATE_BYTES):
                if key in searchers:
                    searchers[key].add(rows)
        for s in searchers.values():
            query, score, ids = s.best
            yield pa.RecordBatch.from_arrays([pa.array(s.ids[query]), pa.array(ids), exact(score)],
                                             ["query_id", "vec_id", "score"])

    return run


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    return top_products(Tables(spark, tables_dir).embeddings, F.col("vec_id") % 50 == 0)
