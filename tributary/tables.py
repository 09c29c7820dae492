"""Access to the input tables: one Parquet folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ship_package, use_utc


class Tables:
    """Reads input tables named ``<name>.parquet`` under one base folder.

    Reads are lazy; column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        use_utc(spark)
        ship_package(spark)

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
