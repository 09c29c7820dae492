"""Prepare a training corpus: from raw documents to sampled token sequences.

Each stage reads what the stage before it wrote.  Stages only remove documents or
rewrite texts, so the columns stay those of ``documents`` up to the last stage,
which returns piece ids.  Every row is judged by its own text: rows without an id are
treated like all others, and different texts may share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontaminate, pseudonyms, quality, segmentations, simhash
from tributary.llm.common import work_path
from tributary.tables import Tables


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_texts(docs, Tables(spark, tables_dir).labels)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates; of repeated rows one stays."""
    return simhash.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, Tables(spark, tables_dir).benchmark)


def hide_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms under the session's key; ``n_chars`` follows the new text."""
    hidden = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled segmentations of every text."""
    return segmentations.segment(docs, segmentations.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("private data", hide_private_data),
    ("segmentation", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored as Parquet under the shared folder and read again."""
    docs = Tables(spark, tables_dir).documents
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
