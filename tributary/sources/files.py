"""File readers and writers: declared-schema text, JSON folders, inventories, layouts and copies."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import bucket_search

# CSV settings that keep values exactly as written: no trimming, and
# timestamps to the microsecond.
EXACT_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def delimited_scan(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ";",
                   header: bool = False) -> DataFrame:
    """Text rows split on ``sep`` with declared types (no inference pass, no quoting)."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("quote", "").option("mode", "PERMISSIVE").options(**EXACT_CSV).csv(path))


def split_last(spark: SparkSession, path: str, sep: str, schema: str | T.StructType) -> DataFrame:
    """Two-field text lines split at the last ``sep``, typed to a declared two-column schema.

    The first field keeps everything before the last separator (blanks and
    any earlier separators included); a value that does not convert to its
    declared type is null, and a line without the separator is skipped.
    """
    fields = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields
    first, second = fields
    line = F.col("value")
    tail = F.substring_index(line, sep, -1)
    head = F.expr(f"substring(value, 1, length(value) - length(substring_index(value, '{sep}', -1)) - {len(sep)})")
    return spark.read.text(path).where(F.instr(line, sep) > 0).select(
        head.try_cast(first.dataType).alias(first.name), tail.try_cast(second.dataType).alias(second.name))


def csv_scan(spark: SparkSession, paths: str | Sequence[str], schema: str | T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Headered CSV, plain or compressed; declared types when given, else all text."""
    reader = spark.read.option("header", str(header).lower()).options(**EXACT_CSV)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


# A text that any tool may have quoted: quotes are doubled, and values may hold line breaks.
QUOTED_CSV = {**EXACT_CSV, "header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "dateFormat": "yyyy-MM-dd"}
# For reading: only a field without quotes gets this mark, so empty text is not taken for null.
_NOTHING = {"nullValue": "\0null"}
# Texts that a number or truth value gives back as they were; 007, +5 and 5d are codes.
_PLAIN = r"^(-?(0|[1-9]\d*)(\.\d+(E-?\d+)?)?|true|false)$"


def inferred_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with types found in its content; no value changes by it.

    A column of codes that only look like numbers, such as ``007``, stays text.
    An unquoted empty field is null, a quoted one is empty text.
    """
    options = {**QUOTED_CSV, **_NOTHING}
    schema = spark.read.options(**options, inferSchema="true").csv(path).schema
    doubtful = [f for f in schema if not isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType))]
    if doubtful:
        texts = spark.read.options(**options).schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema])).csv(path)
        codes = texts.agg(*[F.count_if(~F.col(f"`{f.name}`").rlike(_PLAIN)).alias(f"c{i}") for i, f in enumerate(doubtful)]).first()
        for f, count in zip(doubtful, codes):
            f.dataType = T.StringType() if count else f.dataType
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", str(header).lower()).options(**EXACT_CSV).csv(path)


def with_lineage(df: DataFrame, as_of: str) -> DataFrame:
    """Add the base name of the file each row came from and the load time."""
    return df.select("*", F.col("_metadata.file_name").alias("source_file"),
                     F.lit(as_of).cast("timestamp").alias("loaded_at"))


def consolidate(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Append Parquet extracts by column name; a column missing from a file is null.

    One multi-path scan with schema merging instead of a chain of unions.
    Duplicates are kept.  An empty list is an error, not an empty table.
    """
    if not paths:
        raise ValueError("no extracts to consolidate")
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.select(*columns) if columns else df


def json_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Each matching file's whole text parsed as JSON: ``file_name``, ``doc`` (variant, null if unreadable).

    Every file is opened once.  Syntax is checked by Spark's strict JSON
    reader; the variant parser alone accepts some malformed text, such as raw
    line breaks inside strings.
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
             .where("length > 0").select(F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("value")))
    objects = F.from_json("value", "array<struct<_probe string>>")
    sound = F.is_valid_utf8("value") & F.forall(objects, lambda o: o.isNotNull())
    return found.select("file_name", F.when(sound, F.try_parse_json("value")).alias("doc"))


def json_objects(files: DataFrame) -> DataFrame:
    """One row per object: a file holding one object gives it, a file holding an array gives its members."""
    kind = F.schema_of_variant("doc")
    as_list = F.when(kind.startswith("ARRAY"), F.try_variant_get("doc", "$", "array<variant>")) \
        .when(kind.startswith("OBJECT"), F.array("doc"))
    return files.where(F.col("doc").isNotNull()).select("file_name", F.explode(as_list).alias("obj"))


def file_inventory(spark: SparkSession, prefix: str, glob: str = "*") -> DataFrame:
    """Files under ``prefix`` (recursively) whose base name matches ``glob``: path, size, modification time.

    Only file metadata is selected, so file contents are never read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(prefix))
    return listing.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def write_partitioned_by(df: DataFrame, path: str, col: str) -> None:
    """Write one folder per value of ``col``.

    A rebalance hint on ``col`` lets adaptive execution gather each value's
    rows into few files and split a very busy value over several tasks,
    instead of every task writing a small file per value.
    """
    df.hint("rebalance", col).write.mode("overwrite").partitionBy(col).parquet(path)


def write_clustered(df: DataFrame, path: str, key: str, spread: Sequence[str] = (),
                    row_group_bytes: int = 8 * 1024 * 1024) -> None:
    """Write rows ordered and grouped by ``key`` with small row groups.

    Parquet keeps min and max per row group, so an equality filter on ``key``
    skips every row group whose range excludes the value; ``spread`` columns
    split a very common key over several files.
    """
    (df.repartitionByRange(key, *spread).sortWithinPartitions(key, *spread)
     .write.mode("overwrite").option("parquet.block.size", row_group_bytes).parquet(path))


def write_interleaved(df: DataFrame, path: str, keys: Sequence[str], row_group_bytes: int = 8 * 1024 * 1024,
                      rows_per_cell: int = 50_000) -> None:
    """Write one copy of a table in which lookups by any one of ``keys`` read little.

    Each key's range is cut into equally busy parts (from a bounded sample), and rows
    are ordered by the interleaved bits of their part numbers (a Z-order).  A row
    group then covers a narrow range of every key, so Parquet's minima and maxima
    rule most of them out for a value of any key; Bloom filters help with the rest.
    """
    count = df.count()
    bits = max(1, math.ceil(math.log2(max(count / rows_per_cell, 1)) / len(keys)))
    sample = df.select(*keys).sample(min(1.0, 100 * 2 ** bits / max(count, 1)), seed=11).collect()
    place = F.lit(0)
    for i, key in enumerate(keys):
        values = sorted(r[key] for r in sample if r[key] is not None)
        cuts = sorted({values[len(values) * n // 2 ** bits] for n in range(1, 2 ** bits)}) if values else []
        part = F.when(F.col(key).isNull(), 0).otherwise(bucket_search(F.col(key), [F.lit(c) for c in cuts], 0, len(cuts)))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(keys) + i)
    writer = (df.withColumn("_place", place).repartitionByRange("_place", *keys).sortWithinPartitions("_place", *keys).drop("_place")
              .write.option("parquet.block.size", row_group_bytes).option("parquet.bloom.filter.max.bytes", 128 * 1024))
    for key in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.parquet(path)


def copy_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target_dir: str,
                parallel: int = 4) -> DataFrame:
    """Copy tables unchanged (replacing earlier copies) and count the rows read back from each copy.

    The copies run as concurrent Spark jobs; the Spark driver only schedules
    them and receives one count per table.
    """
    def copy(item):
        name, df = item
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(copy, tables.items()))
    return spark.createDataFrame(counts, "table_name string, loaded_rows bigint")


def high_watermark_append(spark: SparkSession, target_path: str, source: DataFrame, ts: str) -> DataFrame:
    """Append source rows strictly newer than the target's latest ``ts``; all rows when the target is empty.

    The maximum is one aggregate over the target and reaches the source scan
    as a literal filter.  Loaded rows are never rewritten.
    """
    try:
        target = spark.read.schema(source.schema).parquet(target_path)
        latest = target.agg(F.max(ts)).collect()[0][0]
    except Exception as err:  # a missing target folder is an empty target
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        latest = None
    new_rows = source if latest is None else source.where(F.col(ts) > F.lit(latest))
    new_rows.write.mode("append").parquet(target_path)
    return spark.read.schema(source.schema).parquet(target_path)
