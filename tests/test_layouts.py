import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tributary.sources.files import write_interleaved


def row_groups(folder, column, value):
    """How many row groups a lookup has to read by their minima and maxima, and how many there are."""
    read = total = 0
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.to_arrow_schema().names.index(column)
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(at).statistics
            total += 1
            read += stats.min <= value <= stats.max
    return read, total


def test_lookups_by_either_key_skip_most_row_groups(spark, tmp_path):
    """Made-up sales in random order; product 7 holds a tenth of the rows."""
    sales = spark.range(120_000).select(
        F.concat(F.lit("c"), F.lpad(F.pmod(F.xxhash64("id"), F.lit(9000)).cast("string"), 5, "0")).alias("buyer"),
        F.when(F.col("id") % 10 == 0, "p0007").otherwise(
            F.concat(F.lit("p"), F.lpad(F.pmod(F.hash("id"), F.lit(3000)).cast("string"), 4, "0"))).alias("product"), "id")
    path = f"{tmp_path}/sales"
    write_interleaved(sales, path, ["buyer", "product"], row_group_bytes=32_000, rows_per_cell=1000)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(sales).count() == 0 and stored.count() == 120_000
    for column, value in (("buyer", "c04321"), ("product", "p2222")):
        read, total = row_groups(path, column, value)
        assert total >= 50 and read <= 0.3 * total
        assert stored.where(F.col(column) == value).count() == sales.where(F.col(column) == value).count()


def test_odd_tables(spark, tmp_path):
    df = spark.createDataFrame([(None, "a"), (None, None), ("b", None)], "x string, y string")
    for name, rows in (("some", df), ("none", df.limit(0))):
        write_interleaved(rows, f"{tmp_path}/{name}", ["x", "y"])
        assert spark.read.schema(df.schema).parquet(f"{tmp_path}/{name}").count() == rows.count()
