"""Score texts with a word bigram model smoothed by deleted interpolation.

The probability of a word mixes three estimates: its share after the word before
it, its share of all words, and an equal share for every word.  How they mix
depends on how often the word before was seen; the weights are learnt by
expectation-maximisation on a fold whose own counts are taken out of the model.

Counts are exact and cover the whole corpus.  Documents are worked on in batches:
a batch asks for the counts of its distinct words and pairs, each shard of keys
adds up what all batches report and answers them, and the batch scores its texts
with the answers.  A word found everywhere is therefore one key per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import id_bucket, shuffle_partitions, stored

FOLDS, TEST_FOLD, TUNING_FOLD = 7, 2, 3
BATCH_BYTES = 5_000_000
SHARD_BYTES = 16_000_000
STEPS = 8  # cells per doubling when held-out probabilities are tallied
ROUNDS = 60
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
_ASK = "shard int, batch int, kind int, keys binary, train binary, tuning binary"
_ANSWER = "batch int, kind int, shard int, train binary, tuning binary"


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words (A-Z lower-cased, split at ASCII white space), then the end mark."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), END)


class Batch:
    """The tokens of several texts in a row, with the distinct words and pairs among them."""

    def __init__(self, texts: list[str | None]):
        each = [tokens(t) for t in texts]
        self.sizes = np.array([len(e) for e in each])
        self.owner = np.repeat(np.arange(len(each)), self.sizes)
        word = np.concatenate(each)
        before = np.append(END, word[:-1])  # every text ends with the mark, so the next one starts after it
        pair = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
        pair ^= pair >> np.uint64(29)
        self.words, self.word = np.unique(word, return_inverse=True)
        self.pairs, self.pair = np.unique(pair, return_inverse=True)
        self.before = np.append(np.searchsorted(self.words, END), self.word[:-1])

    def keys(self):
        return ((0, self.words, self.word), (1, self.pairs, self.pair))


def _shards(keys: np.ndarray, n: int) -> list[slice]:
    """Where the keys of each shard stand; keys are in order, and a shard is a range of them."""
    shard = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    ends = np.searchsorted(shard, np.arange(n + 1))
    return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane; planes of high bytes are nearly all zero and compress away."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _numbers(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Keys in order, as the steps between them: shorter numbers than the keys."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _ask(shards: int):
    def run(table: pa.Table) -> pa.Table:
        batch = Batch(table["text"].to_pylist())
        fold = table["fold"].to_numpy()[batch.owner]
        number = table["batch"][0].as_py()
        rows = []
        for kind, keys, at in batch.keys():
            train = np.bincount(at, weights=fold != TEST_FOLD, minlength=len(keys)).astype(np.uint32)
            tuning = np.bincount(at, weights=fold == TUNING_FOLD, minlength=len(keys)).astype(np.uint32)
            rows += [(s, number, kind, _steps(keys[p]), _planes(train[p]), _planes(tuning[p]))
                     for s, p in enumerate(_shards(keys, shards)) if p.stop > p.start]
        kinds = [pa.int32()] * 3 + [pa.binary()] * 3
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                    ["shard", "batch", "kind", "keys", "train", "tuning"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of each key and send every batch the totals of its keys; batch -1 gets sums over all words."""
    rows = []
    shard, kinds = table["shard"][0].as_py(), table["kind"].to_numpy()
    for kind in np.unique(kinds):
        part = table.filter(pa.array(kinds == kind))
        keys = [np.cumsum(_numbers(b, np.uint64), dtype=np.uint64) for b in part["keys"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = [np.bincount(at, weights=np.concatenate([_numbers(b, np.uint32) for b in part[c].to_pylist()]), minlength=len(distinct))
                  .astype(np.uint32) for c in ("train", "tuning")]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        rows += [(b, int(kind), shard, _planes(x[a]), _planes(y[a])) for b, a, x, y in
                 ((b, a, *totals) for b, a in zip(part["batch"].to_pylist(), np.split(at, ends)))]
        if kind == 0:
            sums = np.array([totals[0].sum(), totals[1].sum(), np.count_nonzero(totals[0])], dtype=np.uint64)
            rows.append((-1, 0, shard, sums.tobytes(), b""))
    types = [pa.int32()] * 3 + [pa.binary()] * 2
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), types)],
                                ["batch", "kind", "shard", "train", "tuning"])


def _counts(batch: Batch, answers: pa.Table, shards: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training and tuning counts of the batch's distinct words, then of its pairs."""
    found = []
    by = {(k, s): (x, y) for k, s, x, y in zip(*(answers[c].to_pylist() for c in ("kind", "shard", "train", "tuning")))}
    for kind, keys, _ in batch.keys():
        train, tuning = np.zeros(len(keys)), np.zeros(len(keys))
        for s, places in enumerate(_shards(keys, shards)):
            if places.stop > places.start:
                train[places], tuning[places] = (_numbers(data, np.uint32) for data in by[kind, s])
        found.append((train, tuning))
    return found


def _estimates(batch: Batch, word: np.ndarray, pair: np.ndarray, total: float):
    """Per token: the bucket of the word before, and the pair and word estimates."""
    context = word[batch.before]
    bucket = np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int64)
    return bucket, pair[batch.pair] / np.maximum(context, 1), word[batch.word] / max(total, 1)


def _tally(shards: int, total: float, flat: float):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        cells, weights = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        if docs.num_rows:
            batch = Batch(docs["text"].to_pylist())
            (word, word_own), (pair, pair_own) = _counts(batch, answers, shards)
            bucket, p2, p1 = _estimates(batch, word - word_own, pair - pair_own, total)
            grade = lambda p: np.where(p > 0, np.rint(np.log2(np.maximum(p, 1e-300) / flat) * STEPS), -9999).astype(np.int64)
            cells, weights = np.unique(np.stack([bucket, grade(p2), grade(p1)], axis=1), axis=0, return_counts=True)
        return pa.Table.from_arrays([pa.array(c) for c in (*cells.T, weights)], ["bucket", "pair", "word", "n"])

    return run


def mixture_weights(cells: np.ndarray) -> np.ndarray:
    """Weights (pair, word, equal share) per bucket by expectation-maximisation.

    ``cells`` has bucket, graded pair and word estimates relative to the equal
    share, and the number of held-out tokens there.  A bucket without tokens
    keeps even weights; an unseen context has no pair estimate to weigh.
    """
    weights = np.tile([1 / 3] * 3, (66, 1))
    weights[0] = [0, 0.5, 0.5]
    for bucket in np.unique(cells[:, 0]):
        _, pair, word, n = cells[cells[:, 0] == bucket].T
        likely = np.stack([np.where(pair > -9999, 2.0 ** (pair / STEPS), 0), np.where(word > -9999, 2.0 ** (word / STEPS), 0),
                           np.ones(len(n))], axis=1)
        for _ in range(ROUNDS):
            share = likely * weights[bucket]
            share *= (n / share.sum(axis=1))[:, None]
            weights[bucket] = (share.sum(axis=0) + [0.01 * (bucket > 0), 0.01, 0.01]) / (n.sum() + 0.02 + 0.01 * (bucket > 0))
    return weights


def _score(shards: int, total: float, vocabulary: float, weights: np.ndarray):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["doc_id", "fold", "n_tokens", "n_known", "base_score", "score"]
        if not docs.num_rows:
            return pa.Table.from_arrays([pa.array([], t) for t in [pa.int64()] * 4 + [pa.float64()] * 2], names)
        batch = Batch(docs["text"].to_pylist())
        (word, _), (pair, _) = _counts(batch, answers, shards)
        bucket, p2, p1 = _estimates(batch, word, pair, total)
        mix = weights[bucket]
        p = mix[:, 0] * p2 + mix[:, 1] * p1 + mix[:, 2] / (vocabulary + 1)
        count = word[batch.word]
        add = lambda x: np.bincount(batch.owner, weights=x)
        return pa.Table.from_arrays(
            [docs["doc_id"], docs["fold"], pa.array(batch.sizes), pa.array(add(count > 0).astype(np.int64)),
             pa.array(add(np.log10((count + 1) / (total + vocabulary + 1)))), pa.array(add(np.log10(p)))], names)

    return run


def text_scores(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Model and baseline log10 probabilities of every text.

    The model learns from documents whose id's CRC-32 modulo 7 is not 2; the
    others are ``held_out``.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single
    words, one added to every count) and ``score``.  A null or empty text is one
    end mark.  Repeated rows count and are scored each; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), id_bucket("doc_id", FOLDS).alias("fold"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(size // batch_bytes) + 1, shuffle_partitions(spark))
    shards = max(int(size // SHARD_BYTES) + 1, shuffle_partitions(spark))
    spread = F.xxhash64("doc_id", "text")
    # Tuning documents have batches of their own, which come after the others.
    rows = rows.withColumn("batch", F.when(F.col("fold") == TUNING_FOLD, n + F.pmod(spread, F.lit(n // FOLDS + 1)))
                           .otherwise(F.pmod(spread, F.lit(n))).cast("int"))
    answers = stored(rows.groupBy("batch").applyInArrow(_ask(shards), _ASK).groupBy("shard").applyInArrow(_answer, _ANSWER), "counts")
    total, own, vocabulary = 0, 0, 0
    for row in answers.filter("batch = -1").select("train").toLocalIterator():
        sums = np.frombuffer(row[0], np.uint64)
        total, own, vocabulary = total + int(sums[0]), own + int(sums[1]), vocabulary + int(sums[2])
    cells = (rows.filter(F.col("batch") >= n).groupBy("batch").cogroup(answers.filter(F.col("batch") >= n).groupBy("batch"))
             .applyInArrow(_tally(shards, total - own, 1 / (vocabulary + 1)), "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n")).toArrow())
    weights = mixture_weights(np.stack([c.to_numpy() for c in cells.columns], axis=1).astype(np.int64).reshape(-1, 4))
    scored = (rows.groupBy("batch").cogroup(answers.filter("batch >= 0").groupBy("batch"))
              .applyInArrow(_score(shards, total, vocabulary, weights),
                            "doc_id long, fold long, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", (F.col("fold") == TEST_FOLD).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return text_scores(Tables(spark, tables_dir).documents)
