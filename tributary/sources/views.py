"""Stored results that stay as computed until refreshed in full."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .store import TableStore


class MaterializedResult:
    """A query result stored as a table.

    Reads return the stored rows, however the sources have changed since;
    :meth:`refresh` recomputes the query over the current sources and stores
    the new result as the next snapshot (readers of the old one are not
    disturbed).
    """

    def __init__(self, spark: SparkSession, root: str, name: str, compute: Callable[[], DataFrame]):
        self.store = TableStore(spark, root)
        self.name = name
        self.compute = compute

    def refresh(self) -> DataFrame:
        return self.store.commit(self.name, self.compute())

    def read(self) -> DataFrame:
        stored = self.store.read(self.name)
        return stored if stored is not None else self.refresh()


def named_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Register ``df`` under ``name`` for SQL; with ``cache`` the view's rows are kept after first use.

    The view is a named query: without caching every read recomputes it from
    its sources, like a database view.
    """
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.sql(f"CACHE LAZY TABLE `{name}`")
    return df.sparkSession.table(name)


def table_sink(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace catalog table ``name`` from ``df``, stored as Parquet at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
