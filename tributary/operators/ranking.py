"""Ordering operators that stay distributed at any table size.

A window with an ORDER BY but no PARTITION BY runs in a single task.  The
operators here give the same answers without that: rows are cut into range
buckets of the sort key (boundaries from a bounded sample), numbered inside
each bucket by a partitioned window, and shifted by the sizes of the earlier
buckets.  The only data that reaches the Spark driver is the sample of sort
keys (a fixed number per bucket), and the only broadcast is one row per
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir

# How many sort keys the boundary sample draws per bucket.
SAMPLE_PER_BUCKET = 40

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _ascending_parts(df: DataFrame, order: Sequence[tuple[str, bool]]) -> list[Column]:
    """One ascending column per order key; descending numbers are negated."""
    parts = []
    for name, descending in order:
        dtype = df.schema[name].dataType
        if descending:
            if not isinstance(dtype, _NUMERIC):
                raise TypeError(f"descending order on {name} needs a numeric column")
            parts.append(-F.col(name))
        else:
            parts.append(F.col(name))
    return parts


def bucket_count(df: DataFrame) -> int:
    """Buckets for ordering ``df``: as many as the session has shuffle partitions, each sorted by one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _boundaries(keyed: DataFrame, names: list[str], n_rows: int, buckets: int) -> list[tuple]:
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / max(n_rows, 1))
    sample = sorted(tuple(r) for r in keyed.select(*names).sample(fraction=fraction, seed=17).collect()
                    if all(v is not None for v in r))
    if not sample:
        return []
    step = len(sample) / buckets
    picked = [sample[min(len(sample) - 1, int(round(step * i)))] for i in range(1, buckets)]
    return sorted(set(picked))


def global_positions(df: DataFrame, order: Sequence[tuple[str, bool]],
                     rank_on: Sequence[str] | None = None,
                     buckets: int | None = None,
                     row_number_col: str = "row_number",
                     rank_col: str | None = None,
                     weight: str | None = None) -> DataFrame:
    """Number all rows 1..n in a total order, without a single-task window.

    ``order`` is a list of ``(column, descending)``; it must be a total order
    (add a unique tie-breaker) and its values non-null.  When ``rank_on`` (a
    prefix of the order's columns) and ``rank_col`` are given, ``rank_col`` is
    SQL ``RANK()`` on that prefix: 1 + the number of rows strictly before in
    it, shared by ties even when a tie group spans buckets.  With ``weight``,
    ``row_number_col`` is instead the running sum of that column up to and
    including the row (a cumulative count when the weight is a row count).
    """
    names = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(_ascending_parts(df, order), names)])
    if buckets is None:
        buckets = bucket_count(keyed)
    # Stored once, so that boundaries, sizes and positions come from the same rows.
    path = f"{new_work_dir(df.sparkSession, 'ordered')}/rows"
    keyed.write.parquet(path)
    keyed = df.sparkSession.read.schema(keyed.schema).parquet(path)
    n_rows = keyed.count()
    bounds = _boundaries(keyed, names, n_rows, buckets) if buckets > 1 else []
    if bounds:
        key = F.struct(*[F.col(n) for n in names])
        fields = keyed.select(key.alias("k")).schema["k"].dataType.fields
        literals = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, fields)])
                    for b in bounds]
        bucket = bucket_search(key, literals, 0, len(literals))
    else:
        bucket = F.lit(0)
    keyed = keyed.withColumn("_b", bucket.cast("int"))
    in_bucket = Window.partitionBy("_b").orderBy(*names)
    if weight is None:
        local = keyed.withColumn("_rn", F.row_number().over(in_bucket))
        sizes = local.groupBy("_b").agg(F.max("_rn").alias("_n"))
    else:
        running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = keyed.withColumn("_rn", F.sum(weight).over(running))
        sizes = local.groupBy("_b").agg(F.sum(weight).alias("_n"))
    # One row per bucket: the running size of the earlier buckets.
    offsets = sizes.select("_b", (F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    out = (local.join(F.broadcast(offsets), "_b")
           .withColumn(row_number_col, (F.col("_off") + F.col("_rn")).cast("long")))
    if rank_on and rank_col:
        prefix = names[:len(rank_on)]
        group = F.struct(*[F.col(n) for n in prefix])
        tie_first = Window.partitionBy("_b").orderBy(*prefix)
        out = out.withColumn("_g", group).withColumn("_gr", F.rank().over(tie_first))
        # Per bucket: its first tie group (starting at the bucket's first
        # position) and its last tie group with that group's start.
        firsts = out.where(F.col("_rn") == 1).select(
            "_b", "_g", (F.col("_off") + 1).alias("_start"))
        lasts = out.groupBy("_b").agg(F.max(F.struct("_rn", "_g", "_gr", "_off")).alias("_l")).select(
            "_b", F.col("_l._g").alias("_g"), (F.col("_l._off") + F.col("_l._gr")).alias("_start"))
        # A tie group starts at its smallest position over the buckets it spans.
        group_start = firsts.unionByName(lasts).groupBy("_g").agg(F.min("_start").alias("_gstart"))
        bucket_head = (firsts.select("_b", F.col("_g").alias("_fg"))
                       .join(group_start.withColumnRenamed("_g", "_fg"), "_fg"))
        out = (out.join(F.broadcast(bucket_head), "_b")
               .withColumn(rank_col, F.when(F.col("_g") == F.col("_fg"), F.col("_gstart"))
                           .otherwise(F.col("_off") + F.col("_gr")).cast("long"))
               .drop("_g", "_gr", "_fg", "_gstart"))
    return out.drop("_b", "_rn", "_off", *names)


def bucket_search(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Bucket of ``key`` among sorted boundaries: the number of boundaries <= key.

    A balanced tree of comparisons, so a row costs about log2(buckets)
    comparisons; bucket i + 1 starts at boundary i.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], bucket_search(key, bounds, lo, mid)) \
        .otherwise(bucket_search(key, bounds, mid + 1, hi))


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """SQL ``NTILE(n)`` from a 1-based position and the row count.

    Groups are as equal as possible; the first ``total % n`` groups hold one
    extra row.
    """
    base = F.floor(total / n)
    extra = total % n
    big = (base + 1) * extra  # rows held by the larger groups
    return F.when(position <= big, F.ceil(position / (base + 1))) \
        .otherwise(extra + F.ceil((position - big) / F.when(base == 0, 1).otherwise(base))) \
        .cast("int")


def with_ntile(df: DataFrame, order: Sequence[tuple[str, bool]], n: int, col: str,
               pieces: int | None = None) -> DataFrame:
    """Add ``NTILE(n)`` over a total order as column ``col``, distributed.

    Positions come from :func:`global_positions` and the row count from their
    maximum.
    """
    numbered = global_positions(df, order, row_number_col="_pos", buckets=pieces)
    total = numbered.groupBy().agg(F.max("_pos").alias("_total"))
    return (numbered.crossJoin(F.broadcast(total))
            .withColumn(col, ntile_from_position(F.col("_pos"), F.col("_total"), n))
            .drop("_pos", "_total"))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "posicao") -> DataFrame:
    """Rows whose ``value`` is at least the k-th largest (repeats counted).

    ``rank_col`` is 1 + the number of rows with a strictly larger value.  The
    k-th value comes from a distributed top-k; at most k distinct values can be
    at or above it, so their count table is bounded by k and safe to broadcast.
    """
    kth = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    threshold = kth.agg(F.min(value).alias("_t"), F.count("*").alias("_c"))
    kept = df.crossJoin(F.broadcast(threshold)).where(F.col(value) >= F.col("_t")).drop("_t", "_c")
    counts = kept.groupBy(value).agg(F.count("*").alias("_n"))
    above = counts.select(
        value,
        (F.coalesce(F.sum("_n").over(Window.orderBy(F.col(value).desc())
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias(rank_col))
    return kept.join(F.broadcast(above), value)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (SQL ``DISTINCT ON``).

    Catalyst plans the ``row_number() = 1`` filter as a group limit, so each
    task keeps only the running best row per key before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def newest_per_key(df: DataFrame, keys: Sequence[str], preference: Sequence[str]) -> DataFrame:
    """One row per key: the row largest in ``preference``, each column descending, nulls last.

    Written as ``max(struct(preference..., row...))`` so it aggregates
    map-side: a key holding a third of all rows is reduced in every task
    before the shuffle instead of being sorted by one task.  Remaining
    columns act as final tie-breakers, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in preference]
    packed = F.struct(*[F.col(c).alias(f"_p{i}") for i, c in enumerate(preference)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p{i}").alias(c) for i, c in enumerate(preference)],
                       *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
