"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
within ``max_bits`` of each other are linked, and linked documents form a group
named by its smallest id.

Two fingerprints that differ in at most 3 bits agree in full on at least two of
five blocks of bits, so each distinct fingerprint is filed under every pair of
its blocks and only fingerprints in one file are compared.  Large files are
split into cells of bounded size such that every two members still meet in one
cell.  A cell reports links that connect its members, not every close pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import stored
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
CELL_ROWS = 512
_SLICE = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype=np.uint64, count=n)
    seen = np.zeros(2048, dtype=np.int64)
    for start in range(0, n, _SLICE):
        octets = hashes[start:start + _SLICE].view(np.uint8).reshape(-1, 8)
        seen += np.bincount((octets + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a (signed) long, for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def block_keys(fp, max_bits: int):
    """Array column: one key for every choice of blocks that a close fingerprint may share.

    With ``max_bits + 2`` blocks at least two stay untouched by ``max_bits``
    changes; the key holds the choice and the bits of both blocks.
    """
    n = max_bits + 2
    cuts = [round(64 * i / n) for i in range(n + 1)]
    keys = []
    for choice, blocks in enumerate(combinations(range(n), 2)):
        mask = sum(((1 << (cuts[b + 1] - cuts[b])) - 1) << cuts[b] for b in blocks)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(choice), fp.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def _connect(cell: np.ndarray, fp: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that join up the close fingerprints of each cell; ``cell`` is sorted."""
    parent = np.arange(len(fp))
    links: tuple[list, list] = ([], [])

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    at, step = np.arange(len(fp)), 0
    while len(at):
        step += 1
        at = at[at + step < len(fp)]
        at = at[cell[at] == cell[at + step]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        for i in near[parent[near] != parent[near + step]]:
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links[0].append(int(node[i]))
                links[1].append(int(node[i + step]))
        if len(near):
            while (up := parent[parent]).tobytes() != parent.tobytes():
                parent[:] = up
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints ``fp`` with a node id ``node``.
    """
    filed = prints.select("fp", "node", F.explode(block_keys(F.col("fp"), max_bits)).alias("block"))
    sizes = filed.groupBy("block").count().filter("count > 1")
    parts = F.ceil(F.col("count") / F.lit(cell_rows)).cast("int")
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("parts")).cast("int")
    cells = (filed.join(sizes, "block").withColumn("parts", parts).withColumn("own", own)
             .select("fp", "node", "block", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("parts") - 1),
                 lambda other: F.least(other, F.col("own")) * F.col("parts") + F.greatest(other, F.col("own")))).alias("part"))
             .select("fp", "node", F.xxhash64("block", "part").alias("cell")))

    def run(batches):
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            full = int(np.searchsorted(rows[2], rows[2][-1])) if rows.shape[1] else 0
            rest, rows = rows[:, full:], rows[:, :full]
            yield _as_batch(_connect(rows[2], rows[0].view(np.uint64), rows[1], max_bits))
        if rest is not None:
            yield _as_batch(_connect(rest[2], np.ascontiguousarray(rest[0]).view(np.uint64), rest[1], max_bits))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def _as_batch(links):
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  A null or empty text has fingerprint zero and is linked like any
    other.  Repeated rows each get a row.  A row with a null id takes the
    smallest id of its group (null if no member has one).  An empty table gives
    an empty result; other columns are ignored.
    """
    if not 0 <= max_bits <= 30:
        raise ValueError("max_bits must lie between 0 and 30")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct.filter("node is not null"), max_bits))
    named = stored(distinct.join(groups, "node", "left")
                   .select("fp", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return (prints.join(named, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for every group of near-duplicates: that with the smallest id, with all its columns.

    Rows without an id take part; one stays only where no row of its group has
    an id.  Where different texts share an id, each is judged by its own
    fingerprint.
    """
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    # Here every fingerprint is its own node: ids may be missing or shared.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("fp").alias("_fp")))
    distinct = stored(fingerprints(docs, shingle_words).groupBy("fp").agg(first.alias("first")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct.select("fp", F.col("fp").alias("node")), max_bits))
    heads = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
             .groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select("first.*"))
    keys = ["_no_id", "_id", "_fp"]
    return (docs.withColumn("_no_id", F.col("doc_id").isNull()).withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
            .withColumn("_fp", F.pandas_udf(run, "long")(F.col("text").cast("string")))
            .join(heads, keys, "left_semi").dropDuplicates(keys).select(docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(Tables(spark, tables_dir).documents)
