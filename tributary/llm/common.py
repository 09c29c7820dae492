"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def work_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder; the writer that uses it creates it."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it read back.

    This cuts the lineage: if an executor is lost later on, its tasks read the
    files again instead of repeating everything before them.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_bucket(doc_id: str, buckets: int):
    """Column: CRC-32 of the id written as text, modulo ``buckets`` (null id: as if empty)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % F.lit(buckets)


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every entry as a long (held within a long's range); null if one is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(parts, lambda x: F.floor(x * scale)))
