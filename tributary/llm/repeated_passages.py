"""Remove passages that an earlier document already holds.

A window is ``width`` consecutive words of one document.  Every word under a
window that also starts in a document with a smaller id is removed.

Windows are compared by hash: each task packs the windows of its documents by
shard of the hash, the shard finds each window's smallest document, and the
places of later ones go back to their documents.  A passage that many documents
share is settled within each task first, so a shard gets it once per task and
not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import shuffle_partitions

WIDTH = 13
SHARD_BYTES = 12_000_000
PART_CHARS = 6_000_000
KEY_BYTES = 7
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_PACKED = "keys binary, docs binary, runs binary, places binary"


def window_hashes(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every run of ``width`` words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found = []
    for factor in _FACTORS:
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total = total * factor + one[k:k + n]
        total = (total ^ (total >> np.uint64(32))) * factor
        found.append(total ^ (total >> np.uint64(29)))
    return found[0], found[1]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane: the planes of high bytes are nearly all zero and compress away."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _numbers(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack(shard: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple:
    """A row of windows in order of document; without keys they are known to repeat.

    Places rise within a run, so each copy of a repeated row has a run of its own.
    """
    fresh = (docs[1:] != docs[:-1]) | (places[1:] < places[:-1])
    starts = np.flatnonzero(np.append(True, fresh)) if len(docs) else np.zeros(0, np.int64)
    steps = np.diff(places, prepend=0)
    steps[starts] = places[starts]
    data = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes() if len(keys) else b""
    return (shard, data, _planes(docs[starts]), _planes(np.diff(np.append(starts, len(docs))).astype(np.uint32)),
            _planes(steps.astype(np.uint32)))


def _unpack(data: bytes, docs: bytes, runs: bytes, places: bytes):
    keys = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BYTES)
    ids, counts, steps = _numbers(docs, np.int64), _numbers(runs, np.uint32).astype(np.int64), _numbers(places, np.uint32).astype(np.int64)
    sums = np.cumsum(steps)
    starts = np.cumsum(counts) - counts
    base = np.where(starts > 0, sums[np.maximum(starts - 1, 0)], 0)
    return keys.view(np.uint64).ravel(), np.repeat(ids, counts), sums - np.repeat(base, counts)


def _packed_windows(ids: list[int], texts: list[str | None], width: int, shards: int):
    """Rows for a few documents: windows to look up by shard, and places already known to repeat."""
    keys, others, docs, places = [], [], [], []
    for i in np.argsort(ids, kind="stable"):
        a, b = window_hashes((texts[i] or "").encode("utf-8", "replace").split(), width)
        keys.append(a)
        others.append(b)
        docs.append(np.full(len(a), ids[i], dtype=np.int64))
        places.append(np.arange(len(a)))
    keys, others, docs, places = map(np.concatenate, (keys, others, docs, places))
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    first = np.append(True, keys[order][1:] != keys[order][:-1])
    holder = docs[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = np.zeros(len(keys), dtype=bool)
    later[order] = docs[order] > holder
    known = np.flatnonzero(later)
    if len(known):
        yield _pack(int(docs[known[0]] % shards), np.zeros(0, np.uint64), docs[known], places[known])
    asked = np.flatnonzero(~later)
    shard = (others[asked] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(asked[order], cuts):
        yield _pack(int(others[part[0]] % np.uint64(shards)), keys[part], docs[part], places[part])


def _bucket(doc_id, buckets: int):
    """Column: the group in which a document is finished."""
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def _buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The same for an array of ids."""
    data = ids.astype(np.int64).tobytes()
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[i:i + 8], 42) for i in range(0, len(data), 8)), np.uint64, len(ids))
    return hashes.view(np.int64) % buckets


def _repeats(buckets: int):
    """Documents and places of the windows in a shard that an earlier document holds, packed by bucket."""
    def run(table: pa.Table) -> pa.Table:
        keys, docs, places, known = [], [], [], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for row in zip(*(table[c].to_pylist() for c in ("keys", "docs", "runs", "places"))):
            key, doc, place = _unpack(*row)
            if len(key):
                keys.append(key)
                docs.append(doc)
                places.append(place)
            else:
                known.append((doc, place))
        if keys:
            keys, docs, places = map(np.concatenate, (keys, docs, places))
            order = np.lexsort((docs, keys))
            keys, docs, places = keys[order], docs[order], places[order]
            first = np.append(True, keys[1:] != keys[:-1])
            later = docs > docs[np.maximum.accumulate(np.where(first, np.arange(len(docs)), 0))]
            known.append((docs[later], places[later]))
        docs, places = (np.concatenate(c) for c in zip(*known))
        ids, at = np.unique(docs, return_inverse=True)
        bucket = _buckets(ids, buckets)[at]
        order = np.lexsort((places, docs, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [_pack(int(bucket[p[0]]), np.zeros(0, np.uint64), docs[p], places[p]) for p in np.split(order, cuts) if len(p)]
        return _table(rows, "bucket")

    return run


def _table(rows: list[tuple], first: str) -> pa.Table:
    columns = zip(*rows) if rows else [()] * 5
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int32()] + [pa.binary()] * 4)],
                                [first, "keys", "docs", "runs", "places"])


def repeated_windows(docs: DataFrame, shards: int, width: int = WIDTH) -> DataFrame:
    """Places of the windows that start in a document with a smaller id, packed by ``bucket`` of documents."""
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            part = np.cumsum([len(t or "") for t in texts]) // PART_CHARS
            for places in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(part)) + 1):
                if len(places):
                    rows = _packed_windows([ids[i] for i in places], [texts[i] for i in places], width, shards)
                    yield from _table(list(rows), "shard").to_batches()

    return (docs.filter("doc_id is not null").mapInArrow(run, f"shard int, {_PACKED}")
            .groupBy("shard").applyInArrow(_repeats(shards), f"bucket int, {_PACKED}"))


def _without(width: int):
    """Texts of a bucket of documents without the words under the given windows."""
    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        places: dict[int, list[np.ndarray]] = {}
        for row in zip(*(repeats[c].to_pylist() for c in ("keys", "docs", "runs", "places"))):
            _, ids, at = _unpack(*row)
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            for doc, part in zip(ids[starts].tolist(), np.split(at, starts[1:])):
                places.setdefault(doc, []).append(part)
        found = []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if doc in places:
                at = np.concatenate(places[doc])
                size = len(words) + 1
                gone = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + width, minlength=size)).tolist()
                kept = [w for w, g in zip(words, gone) if not g]
            found.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*found) if found else [()] * 3
        return pa.Table.from_arrays([docs["doc_id"], *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                    ["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeats(docs: DataFrame, width: int = WIDTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by single spaces.

    Words are split at ASCII white space and compared as they are.  Windows are
    judged on the input, not on what is left.  A null text has no words; texts
    shorter than a window, and rows with a null id, keep all words.  Repeated
    rows do not remove each other.  There is a shard for about every
    ``shard_bytes`` of text, so tasks stay the same size as the corpus grows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(size // shard_bytes) + 1, shuffle_partitions(docs.sparkSession))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (rows.withColumn("bucket", _bucket("doc_id", shards)).groupBy("bucket")
            .cogroup(repeated_windows(rows, shards, width).groupBy("bucket"))
            .applyInArrow(_without(width), "doc_id long, n_words long, n_removed long, text string"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, with a digest of what is left."""
    return (without_repeats(Tables(spark, tables_dir).documents)
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
