"""Warehouse tables kept as Parquet snapshot folders.

Parquet offers no in-place MERGE, UPDATE or DELETE, so each change of a
table writes its complete next state to a new snapshot folder
(``<root>/<table>/v=<n>``) and readers take the newest complete one.  A job
therefore never overwrites the files it is reading, and a failed write leaves
the previous snapshot current.  Tables that change little from run to run are
written in part only: dimensions by buckets of their key (a snapshot then holds
the changed buckets and points to older folders for the others), and large tables
by month (``<root>/<table>/month=<yyyyMM>``).
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_work_dir

_DONE = "_SUCCESS"
_BUCKET = "key_bucket"


def row_signature(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row in which nulls count by their place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self, name: str) -> list[int]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            base = status.getPath().getName()
            if base.startswith("v="):
                done = fs.exists(status.getPath().suffix(f"/{_DONE}"))
                if done:
                    found.append(int(base[2:]))
        return sorted(found)

    def location(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:06d}"

    def read(self, name: str) -> DataFrame | None:
        """The table's current rows (of its newest complete snapshot), or None when it does not exist yet."""
        found = self.versions(name)
        if not found:
            fs, p = self._fs_path(f"{self.root}/{name}")
            by_month = fs.exists(p) and any(s.getPath().getName().startswith("month=") for s in fs.listStatus(p))
            return self.spark.read.parquet(f"{self.root}/{name}").drop("month") if by_month else None
        state = self._bucket_state(name, found[-1])
        return self._read_buckets(name, state) if state else self.spark.read.parquet(self.location(name, found[-1]))

    def _next_location(self, name: str) -> str:
        """The folder after all others, those of broken-off runs included."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        taken = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return self.location(name, max([int(n[2:]) for n in taken if n.startswith("v=")], default=0) + 1)

    def _bucket_state(self, name: str, version: int) -> dict | None:
        """Where the buckets of a snapshot lie; None for a snapshot written as a whole."""
        fs, p = self._fs_path(f"{self.location(name, version)}/{_DONE}")
        if not fs.getFileStatus(p).getLen():
            return None
        source = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return json.loads(text)

    def _read_buckets(self, name: str, state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self.root}/{name}/{folder}" for folder in state["folders"].values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit_changes(self, name: str, df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
        """Make ``df`` the table's next state, writing only the buckets of ``key`` whose rows changed.

        Buckets are compared by their row counts and summed row hashes.  If all
        are equal, nothing is written.  ``buckets`` is fixed by the first write
        (default: the shuffle partition count).  ``df`` may read the table
        itself, as no stored file is touched; it is computed twice, once to
        compare and once to write the changed buckets, so it must be
        deterministic.
        """
        found = self.versions(name)
        state = self._bucket_state(name, found[-1]) if found else None
        count = state["buckets"] if state else buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        schema = df.schema.jsonValue()
        bucketed = lambda rows: rows.withColumn(_BUCKET, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
        rows, folders = bucketed(df), {}
        if state and [(f["name"], f["type"]) for f in state["schema"]["fields"]] == [(f["name"], f["type"]) for f in schema["fields"]]:
            sums = lambda side: bucketed(side).groupBy(_BUCKET).agg(
                F.count("*").alias("n"), F.sum(row_signature(df.columns).cast("decimal(38,0)")).alias("sum"))
            old, new = (sums(side).alias(x) for x, side in (("old", self._read_buckets(name, state)), ("new", df)))
            same = F.col("old.n").eqNullSafe(F.col("new.n")) & F.col("old.sum").eqNullSafe(F.col("new.sum"))
            changed = [r[0] for r in old.join(new, _BUCKET, "full").where(~same).select(_BUCKET).collect()]
            if not changed:
                return self._read_buckets(name, state)
            rows = rows.where(F.col(_BUCKET).isin(changed))
            folders = {b: f for b, f in state["folders"].items() if int(b) not in changed}
        path = self._next_location(name)
        rows.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/rows")
        fs, written = self._fs_path(f"{path}/rows")
        for status in fs.listStatus(written):
            folder = status.getPath().getName()
            if folder.startswith(f"{_BUCKET}="):
                folders[folder.partition("=")[2]] = f"{path.rpartition('/')[2]}/rows/{folder}"
        state = {"buckets": count, "schema": schema, "folders": folders}
        # The snapshot is complete once this file has its final name.
        _, draft = self._fs_path(f"{path}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        fs.rename(draft, self._fs_path(f"{path}/{_DONE}")[1])
        return self._read_buckets(name, state)

    def commit(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back."""
        path = self._next_location(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, name: str, rows: DataFrame, keys: list[str], time: str, hash_col: str = "row_hash") -> DataFrame:
        """Merge ``rows`` (one per key) into a table kept by the month of ``time``.

        New keys are added and rows with another hash replaced; nothing is
        deleted.  Rows that are stored already touch no file.
        """
        stored = self.read(name)
        if stored is not None:
            rows = rows.join(stored.select(*keys, hash_col), [*keys, hash_col], "left_anti").select(*rows.columns)
        dated = rows.withColumn("month", F.date_format(time, "yyyyMM").cast("int"))
        return upsert_partitions(self.spark, f"{self.root}/{name}", dated, keys, "month",
                                 new_work_dir(self.spark, f"{name}-staging")).drop("month")

    def latest_value(self, name: str, column: str):
        """The largest value of ``column`` in an append-only table, or None."""
        path = f"{self.root}/{name}"
        fs, p = self._fs_path(path)
        return self.spark.read.parquet(path).agg(F.max(column)).first()[0] if fs.exists(p) else None

    def append(self, name: str, df: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """Append rows to an append-only table (a folder of Parquet parts).

        With ``keys``, only rows whose keys the table does not hold yet, so that a
        second run with the same rows adds nothing.
        """
        path = f"{self.root}/{name}"
        fs, p = self._fs_path(path)
        if keys and fs.exists(p):
            df = df.join(self.spark.read.parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)


def upsert_partitions(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], partition_col: str,
                      staging: str) -> DataFrame:
    """Upsert ``rows`` by ``keys`` into a table partitioned by ``partition_col``, rewriting only touched partitions.

    Touched partitions are those the new rows fall in plus those where a key
    lived before (a row that moved to another date leaves its old partition).
    The new rows are computed once, into ``staging``; so is the next state of
    the touched partitions (stored rows not replaced, plus the new rows), which
    is then swapped in with dynamic partition overwrite.  A partition that loses
    all its rows is overwritten with an empty file afterwards.  Other partitions
    keep their files, and so do those whose new rows are stored already; running
    again with the same rows gives the same content, also after a run that broke
    off half way.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    # A key stored twice was left behind by a run that broke off; its row is written again.
    known = (stored.groupBy(*keys).agg(F.count("*").alias("_rows"), F.min(row_signature(rows.columns)).alias("_signature"))
             .where("_rows = 1"))
    (rows.withColumn("_signature", row_signature(rows.columns)).join(known, [*keys, "_signature"], "left_anti")
     .select(*rows.columns).write.mode("overwrite").parquet(f"{staging}/rows"))
    rows = spark.read.schema(rows.schema).parquet(f"{staging}/rows")
    moved_from = stored.join(rows.select(*keys), keys, "left_semi").select(partition_col)
    touched = rows.select(partition_col).union(moved_from).select(F.col(partition_col).alias("_touched")).distinct()
    is_touched = F.col(partition_col).eqNullSafe(F.col("_touched"))
    kept = stored.join(touched, is_touched, "left_semi").join(rows.select(*keys), keys, "left_anti")
    (kept.unionByName(rows).hint("rebalance", partition_col)
     .write.mode("overwrite").partitionBy(partition_col).parquet(f"{staging}/next"))
    ready = spark.read.schema(rows.schema).parquet(f"{staging}/next")
    emptied = touched.join(ready.select(partition_col).distinct(), is_touched, "left_anti")
    folders = (stored.withColumn("_folder", F.regexp_replace("_metadata.file_path", "/[^/]*$", ""))
               .join(emptied, is_touched, "left_semi").select("_folder").distinct().collect())
    (ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    for folder in folders:
        ready.drop(partition_col).limit(0).write.mode("overwrite").parquet(unquote(folder["_folder"]))
    return spark.read.schema(rows.schema).parquet(path)
