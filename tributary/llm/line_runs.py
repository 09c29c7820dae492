"""Drop lines that many documents repeat, with an index that grows batch by batch.

The index holds sorted runs: for each line key, in how many documents a batch had
it and the largest of their ids.  A new batch is first anti-joined with the runs,
which takes out the lines that are settled already (common enough, and held by a
later document); what is left becomes a run of its own.  When a level has several
runs they are merged into one run of the next level, so a key never stands in more
than a few of them.

Batches go from the largest ids down.  A common line then meets the document that
keeps it early, and its further copies stay out of the runs.  The result does not
depend on the batches: only documents, not batches, decide which lines go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables
from .common import work_path

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
RUNS_PER_LEVEL = 2
SPACE = " \t\n\r\x0b\x0c"
KEY = ["line", "check"]  # both halves of a 128-bit hash


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """The key of every line of a text, None for lines shorter than ``least_chars``."""
    lines = [line.strip(SPACE) for line in (text or "").split("\n")]
    return [xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()) if len(line) >= least_chars else None for line in lines]


def long_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``line``, ``check`` and ``doc_id``: every key once per row of ``docs`` that holds it."""
    def run(batches):
        for batch in batches:
            keys = [set(line_keys(t, least_chars)) - {None} for t in batch.column(1).to_pylist()]
            halves = np.frombuffer(b"".join(k for each in keys for k in each), np.int64).reshape(-1, 2)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k in keys]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids)], [*KEY, "doc_id"])

    return (docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "line long, check long, doc_id long"))


class LineRuns:
    """Sorted runs of line keys in levels, under a folder that all executors reach.

    Every document may come in one batch only; repeated rows in it count once.
    """

    SCHEMA = "line long, check long, documents long, keeper long"

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.folder = spark, folder
        self.least_documents, self.runs_per_level = least_documents, runs_per_level
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``line``, ``check`` and ``doc_id``."""
        fresh = lines.distinct()
        if self.levels:
            known = self.common_lines().alias("known")
            settled = [F.col(f"known.{k}") == F.col(f"new.{k}") for k in KEY] + [F.col("new.doc_id") < F.col("known.keeper")]
            fresh = fresh.alias("new").join(known, settled, "left_anti")
        run = fresh.groupBy(KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        self._place(run, 0)

    def common_lines(self) -> DataFrame:
        """Lines found in enough documents, each with the largest id that holds it (``keeper``)."""
        return self._merged([path for level in self.levels for path in level]).filter(F.col("documents") >= self.least_documents)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema(self.SCHEMA).parquet(*paths)
        if len(paths) == 1:
            return runs
        return runs.groupBy(KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _place(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions(KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)


def _without(least_chars: int):
    """Texts without the lines whose keys are listed beside them."""
    def run(batches):
        for batch in batches:
            found = []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if gone:
                    gone = {half.to_bytes(8, "little", signed=True) for half in gone}
                    kept = [line for line, key in zip(lines, line_keys(text, least_chars)) if key is None or key[:8] not in gone]
                found.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
            columns = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                             ["doc_id", "n_lines", "n_dropped", "text"])

    return run


def without_common_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS,
                         batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text``, the lines that stay.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased.  Those of at least ``least_chars`` code points that
    ``least_documents`` documents hold stay only in the document with the largest
    id, there as often as it has them.  A null or empty text is one empty line.
    Rows with a null id keep all lines and do not count; rows that repeat an id
    are one document.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cuts = docs.select(F.percentile_approx(F.col("doc_id").cast("long"), [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    folder = work_path(spark, "line-runs")
    batch = sum((F.when(F.col("doc_id") <= c, 1).otherwise(0) for c in cuts), F.lit(0))  # 0 has the largest ids
    long_lines(docs, least_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("line long, check long, doc_id long, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder, least_documents)
    for number in range(len(cuts) + 1):
        runs.add(lines.filter(F.col("batch") == number).drop("batch"))
    # Half a key is enough to tell the lines of one document apart.
    gone = (lines.join(runs.common_lines(), KEY).filter("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone")))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(gone, "doc_id", "left")
            .mapInArrow(_without(least_chars), "doc_id long, n_lines long, n_dropped long, text string"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are repeats kept elsewhere, with a digest of what is left."""
    return (without_common_lines(Tables(spark, tables_dir).documents)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
