"""Document quality by regularised quadratic discriminant analysis.

A document is described by a dozen statistics of its text, transformed so that
each is roughly bell-shaped.  Every class (0 poor, 1 good) is a Gaussian over
them whose covariance is shrunk towards the common diagonal.  The score is the
posterior probability of class 1, from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import id_bucket, stored

TEST_BUCKETS, TEST_BUCKET = 4, 2
GOOD_SCORE = 0.7
SHRINKAGE = 0.05
FEATURES = ("words", "word length", "capitals", "symbols", "digits", "bars", "distinct words", "repeated neighbours",
            "sentence ends", "line length", "distinct lines", "decorated words")

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _CAPITAL | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_STOP = np.isin(_CODES, [33, 46, 63])
_PLAIN = np.isin(_CODES, [33, 39, 44, 45, 46, 58, 59, 63])
_KINDS = np.stack([_LETTER, _CAPITAL, _DIGIT, ~(_LETTER | _DIGIT | _SPACE | _PLAIN), _CODES == 124, _STOP]).astype(float).T


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics named in FEATURES, over the whole text (null: empty)."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    n = len(words)
    letters, capitals, digits, symbols, bars, stops = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS
    size = letters + digits + symbols + 1
    share = lambda part, whole: np.log((part + 0.5) / (whole - min(part, whole) + 0.5))
    return np.array([
        np.log1p(n), np.log((letters + 1) / (n + 1)), share(capitals, letters), share(symbols, size), share(digits, size),
        share(bars, n), np.log((len(set(words)) + 1) / (n + 1) ** 0.8), share(sum(map(eq, words, words[1:])), n),
        share(stops, n), np.log((n + 1) / len(lines)), share(len(set(lines)), len(lines)),
        share(data.count(b"!!") + data.count(b"$$") + data.count(b"##") + data.count(b"**"), n)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the array of statistics, for every row."""
    def run(batches):
        for batch in batches:
            rows = [statistics(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Two Gaussians with cached whitening factors; ``log_prior`` holds offset terms per class."""
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for every row of ``x``."""
        logs = [o - 0.5 * (((x - m) @ f) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from rows with the array ``x`` and a ``label`` of 0 or 1.

    Counts, sums and cross products are summed by Spark over all labelled rows;
    only those few hundred figures reach the driver program.  A class with no
    rows takes the mean and spread of all rows, so the score then follows the
    class frequencies alone.
    """
    d = len(FEATURES)

    def sums(batches):
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, d)
            x = np.hstack([np.ones((len(x), 1)), x])
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

    total = np.zeros(2 * (d + 1) ** 2)
    rows = labelled.select(F.col("label").cast("int"), "x").mapInArrow(sums, "i int, v double")
    for i, v in rows.groupBy("i").agg(F.sum("v")).collect():
        total[i] = v
    total = total.reshape(2, d + 1, d + 1)

    def moments(m):
        n = max(m[0, 0], 1)
        mean = m[0, 1:] / n
        return mean, m[1:, 1:] / n - np.outer(mean, mean)

    common_mean, common = moments(total.sum(axis=0))
    ridge = np.diag(np.maximum(np.diag(common), 1e-3))
    means, factors, offsets = [], [], []
    for k in (0, 1):
        n = total[k, 0, 0]
        mean, own = moments(total[k]) if n else (common_mean, common)
        weight = min(1.0, shrinkage + d / (n + d))
        lower = np.linalg.cholesky((1 - weight) * own + weight * ridge)
        means.append(mean)
        factors.append(np.linalg.inv(lower).T)
        offsets.append(np.log((n + 1) / (total[:, 0, 0].sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def taught_rows(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the labels that may teach: 0 or 1, and not held out."""
    return (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
            .filter("label in (0, 1)").filter(id_bucket("doc_id", TEST_BUCKETS) != TEST_BUCKET))


def good_texts(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """The rows of ``docs`` whose text scores as good, with all their columns.

    Every row is judged by its own text, whether its id is null, repeated or
    unknown to ``labels``; the scores are those of :func:`quality_scores`.
    """
    # Statistics are taken before the labels are joined, so that no text is shuffled.
    known = docs.select(F.col("doc_id").cast("long"), "text").filter(id_bucket("doc_id", TEST_BUCKETS) != TEST_BUCKET)
    found = document_statistics(known)
    model = fit(found.join(taught_rows(labels), "doc_id").select("label", "x"), shrinkage)

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES))) >= GOOD_SCORE)

    return docs.filter(F.pandas_udf(run, "boolean")(F.col("text").cast("string")))


def quality_scores(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Labels (``doc_id``, ``quality``) teach only where the id's CRC-32 modulo 4 is
    not 2; the other documents are held out.  Labels that are null or neither 0
    nor 1 are left aside; a repeated label counts as often as it appears.  Null
    texts count as empty, repeated rows are scored each, and an empty table
    gives an empty result.  No other column is read.
    """
    found = stored(document_statistics(docs), "document-statistics")
    model = fit(found.join(taught_rows(labels), "doc_id").select("label", "x"), shrinkage)

    def run(batches):
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return (found.mapInArrow(run, "doc_id long, score double")
            .select("doc_id", (id_bucket("doc_id", TEST_BUCKETS) == TEST_BUCKET).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels table."""
    tables = Tables(spark, tables_dir)
    return quality_scores(tables.documents, tables.labels)
