"""Mine hard negatives: for an anchor and a positive, the best rows of other labels that score clearly below the positive.

A negative that scores above the positive is likely mislabelled, and one far below
teaches nothing, so only a window below the positive's score is searched.  Bounds
from segment means and deviations (``segments.py``), refined from coarse to fine,
rule out rows on both sides of the window before any exact score is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, whole_numbers
from .segments import BLOCK_BYTES, CANDIDATE_BYTES, Comparison, Segmented, answered, best, by_length, floor_of
from .vector_search import top_products

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95


class Miner:
    """Keeps the best negatives seen so far in each window of each anchor."""

    def __init__(self, anchors: Segmented, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        """``low`` and ``high`` hold the windows of an anchor as whole numbers; a window with low above high is empty."""
        self.comparison, self.labels, self.low, self.high, self.k = Comparison(anchors), labels, low, high, k
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        used = low <= high
        self.least = np.where(used, floor_of(low), np.inf)
        self.most = np.where(used, -floor_of(-high), -np.inf)

    def add(self, rows: Segmented, labels: np.ndarray) -> None:
        found = [self.best]
        windows = self.low.shape[1]
        for tile, columns, scores, live in self.comparison.pairs(rows, self.least.min(axis=1), self.most.max(axis=1)):
            live = live & (self.labels[tile, None] != labels[columns])
            for w in range(windows):
                anchor, at = np.nonzero(live & (scores >= self.least[tile, w, None]) & (scores <= self.most[tile, w, None]))
                score = scores[anchor, at]
                score = score if score.dtype == object else score.astype(np.int64)
                inside = (score >= self.low[tile[anchor], w]) & (score <= self.high[tile[anchor], w])
                found.append((tile[anchor][inside] * windows + w, score[inside], rows.ids[columns[at]][inside]))
        window, score, ids = (np.concatenate(c) for c in zip(*found))
        kept, last = best(window, score, ids, self.k)
        self.best = window[kept], score[kept], ids[kept]
        self.least.reshape(-1)[window[kept][last]] = floor_of(score[kept][last])


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window of scores.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; ``anchors``
    selects rows of it.  The score of two rows is the inner product of their
    components as ``floor(256 * x)``; higher scores come first, ties by smaller
    ``vec_id``.  The positives of an anchor are its first rows of the same label, and
    the negatives of a positive the first rows of another label that score from
    ``least_percent`` to ``most_percent`` of the positive's score.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite
    component take no part; only vectors of equal length meet.  A positive that
    scores below zero has an empty window.  An anchor without positives, or a
    positive without negatives, has no row.  Rows that repeat an id each count as a
    candidate, and as anchors they share their positives and negatives.
    """
    usable = vectors.filter("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"), anchors.alias("anchor"))
    pairs = stored(top_products(usable, F.col("anchor"), positives, "label", block_bytes).distinct()
                   .select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    rows = usable.select("vec_id", whole_numbers("embedding").alias("v"), "label", "anchor").filter("size(v) > 0")
    windows = pairs.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("goals"))
    asked = (rows.filter("anchor").select("vec_id", "v", "label").distinct()
             .join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")

    def answer(block: pa.RecordBatch) -> DataFrame:
        hits = rows.select("vec_id", "v", "label").mapInArrow(
            _mining(block, negatives, least_percent, most_percent),
            "anchor_id long, positive_score long, negative_id long, negative_score long")
        return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)

    found = answered(asked, answer, "anchor_id long, positive_score long, negative_id long, negative_score long, rank int", block_bytes)
    return (pairs.join(found, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _mining(anchors: pa.RecordBatch, k: int, least_percent: int, most_percent: int):
    def run(batches):
        miners, goals = {}, {}
        for length, part, vectors in by_length(anchors, 2 * anchors.nbytes):
            listed = part["goals"].to_pylist()
            width = max(map(len, listed))
            goal = np.array([each + each[-1:] * (width - len(each)) for each in listed], dtype=object)
            low, high = -(-least_percent * goal // 100), most_percent * goal // 100
            for i, each in enumerate(listed):  # fill-in windows are empty
                low[i, len(each):], high[i, len(each):] = 1, 0
            miners[length] = Miner(Segmented(part["vec_id"].to_numpy(), vectors), part["label"].to_numpy(),
                                   low.astype(np.int64), high.astype(np.int64), k)
            goals[length] = goal.astype(np.int64).ravel()
        for batch in batches:
            for length, part, vectors in by_length(batch, CANDIDATE_BYTES):
                if length in miners:
                    miners[length].add(Segmented(part["vec_id"].to_numpy(), vectors), part["label"].to_numpy())
        for length, miner in miners.items():
            window, score, ids = miner.best
            anchor = miner.comparison.queries.ids[window // miner.low.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(goals[length][window]), pa.array(ids), pa.array(score, pa.int64())],
                                             ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return run
