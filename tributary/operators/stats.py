"""Descriptive statistics as single-pass aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import ratio
from .ranking import global_positions


def value_counts(df: DataFrame, col: str, count_col: str = "count", share_col: str = "share") -> DataFrame:
    """Rows and share of rows per non-null value of ``col``.

    The total is a one-row aggregate joined back by broadcast.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(count_col))
    total = counts.agg(F.sum(count_col).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, count_col, ratio(F.col(count_col), F.col("_total")).alias(share_col))


def hour_histogram(df: DataFrame, ts: str, hour_col: str = "hour", count_col: str = "count") -> DataFrame:
    """Rows per hour of day (session time zone), every hour 0-23 present."""
    spark = df.sparkSession
    counts = df.groupBy(F.hour(ts).alias(hour_col)).agg(F.count("*").alias(count_col))
    hours = spark.range(24).select(F.col("id").cast("int").alias(hour_col))
    return hours.join(counts, hour_col, "left").select(
        hour_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                    pieces: int | None = None) -> dict[float, float | None]:
    """Linear-interpolated quantiles of the non-null values of ``col``, exactly.

    Values are counted per distinct value (combined map-side), the distinct
    values get cumulative counts from the distributed positions, and only the
    rows holding the wanted positions reach the Spark driver, at most two per
    quantile.  Memory never holds a column's distinct values in one task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("_v")) \
        .agg(F.count("*").alias("_c"))
    cum = global_positions(counts, [("_v", False)], row_number_col="_cum", weight="_c", buckets=pieces)
    n = counts.agg(F.sum("_c")).collect()[0][0] or 0
    if n == 0:
        return {q: None for q in qs}
    wanted = sorted({int(math.floor((n - 1) * q)) for q in qs} | {int(math.ceil((n - 1) * q)) for q in qs})
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("_cum") - F.col("_c") <= k) & (F.lit(k) < F.col("_cum")))
    spans = [(r["_cum"] - r["_c"], r["_cum"], r["_v"]) for r in cum.where(hit).collect()]

    def value_at(k: int) -> float:
        return next(v for lo, hi, v in spans if lo <= k < hi)

    out = {}
    for q in qs:
        p = (n - 1) * q
        lo, hi = int(math.floor(p)), int(math.ceil(p))
        out[q] = value_at(lo) + (value_at(hi) - value_at(lo)) * (p - lo)
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max per column.

    One aggregate pass computes the moments of every column; the quartiles
    come from :func:`exact_quantiles`, which stays distributed however many
    distinct values a column has.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = df.agg(*aggs)
    quartiles = {c: exact_quantiles(df, c, [0.25, 0.5, 0.75]) for c in cols}
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                     F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                     F.col(f"min{i}").alias("min"),
                     *[F.lit(quartiles[c][q]).cast("double").alias(name)
                       for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))],
                     F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def minmax_scale(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """``(x - min) / (max - min)`` as a double; null for every row when max = min."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return df.crossJoin(F.broadcast(bounds)).withColumn(
        out_col, ratio(F.col(col) - F.col("_lo"), F.col("_hi") - F.col("_lo"))).drop("_lo", "_hi")
