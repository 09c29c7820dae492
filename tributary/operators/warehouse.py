"""Incremental warehouse operators: look-back, upserts, surrogate keys, type-2 history.

Each operator is a function from DataFrames to the next state of a table.
Writing that state is the caller's step (see ``sources.store``), so a table is
never overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import global_positions

OPEN_END = "9999-12-31 00:00:00"
UNKNOWN_START = "1900-01-01 00:00:00"


def lookback_start(as_of: str, days: int) -> Column:
    """Midnight of ``as_of`` minus ``days`` days, as a timestamp."""
    return F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), days).cast("timestamp")


def lookback(df: DataFrame, ts: str | Column, days: int, as_of: str, keep_null: bool = False) -> DataFrame:
    """Keep rows with ``ts >= midnight(as_of - days)``; rows with a null time are dropped unless kept."""
    value = F.col(ts) if isinstance(ts, str) else ts
    cond = value >= lookback_start(as_of, days)
    if keep_null:
        cond = cond | value.isNull()
    return df.where(cond)


def hash_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                hash_col: str = "row_hash") -> DataFrame:
    """Next state of ``target`` after merging ``source`` on ``keys``.

    New keys are inserted; a stored row is replaced when its hash is null or
    differs from the source's; nothing is deleted.  Merging the same source
    twice changes nothing.  The source must hold one row per key.
    """
    if target is None:
        return source
    cols = source.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s_here"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_t_here"))
    cond = [F.col(f"_s_{k}") == F.col(f"_t_{k}") for k in keys]
    joined = t.join(s, cond, "full")
    take_source = F.col("_s_here").isNotNull() & (
        F.col("_t_here").isNull() | F.col(f"_t_{hash_col}").isNull()
        | (F.col(f"_t_{hash_col}") != F.col(f"_s_{hash_col}")))
    return joined.select(*[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
                           for c in cols])


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose keys the target lacks are appended."""
    return target.unionByName(source.join(target.select(*keys), list(keys), "left_anti"))


def assign_surrogate_keys(rows: DataFrame, key_col: str, order: Sequence[tuple[str, bool]],
                          start_after: Column | int = 0) -> DataFrame:
    """Give each row a new key ``start_after + position`` in a deterministic order.

    Positions come from :func:`global_positions`, so numbering is exact and
    spread over all tasks; a retried task recomputes the same keys.
    """
    numbered = global_positions(rows, order, row_number_col="_pos")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(key_col, (base + F.col("_pos")).cast("long")).drop("_pos")


def max_key(df: DataFrame | None, key_col: str) -> DataFrame:
    """One-row frame holding the largest existing key (0 when there is none)."""
    if df is None:
        raise ValueError("no table")
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("_max_key"))


def scd2_apply(history: DataFrame | None, changes: DataFrame, key: str, hash_col: str,
               change_time: str, attrs: Sequence[str], sk_col: str = "customer_sk") -> DataFrame:
    """Apply one batch of changes (one row per key) to a type-2 history.

    A key without a current version gets one that starts at its change time.
    A current version whose hash differs from the change, and which started
    before the change time, ends at the change time and a new current version
    opens; otherwise nothing changes (older or equal-time changes are ignored).
    Expiry and insertion come out as one new state.  Surrogate keys of stored
    versions never change; new versions take keys above the largest one.
    """
    out_cols = [sk_col, key, *attrs, hash_col, "effective_start", "effective_end", "is_current"]
    open_end = F.lit(OPEN_END).cast("timestamp")
    if history is None:
        history = changes.select(
            F.lit(0).cast("long").alias(sk_col), key, *attrs, hash_col,
            F.col(change_time).alias("effective_start"), F.col(change_time).alias("effective_end"),
            F.lit(True).alias("is_current")).where(F.lit(False))
    current = history.where("is_current").select(
        key, F.col(hash_col).alias("_cur_hash"), F.col("effective_start").alias("_cur_start"))
    decided = changes.join(current, key, "left").withColumn(
        "_action",
        F.when(F.col("_cur_start").isNull(), "open")
        .when(((F.col("_cur_hash").isNull()) | (F.col("_cur_hash") != F.col(hash_col)))
              & (F.col(change_time) > F.col("_cur_start")), "replace"))
    acting = decided.where(F.col("_action").isNotNull())
    closing = acting.where(F.col("_action") == "replace").select(
        key, F.col(change_time).alias("_close_at"))
    kept = history.join(closing, key, "left").select(
        *[c for c in history.columns if c not in ("effective_end", "is_current")],
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("effective_end")).alias("effective_end"),
        (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"))
    opened = acting.select(key, *attrs, hash_col, F.col(change_time).alias("effective_start"),
                           open_end.alias("effective_end"), F.lit(True).alias("is_current"))
    keyed = assign_surrogate_keys(opened, sk_col, [(key, False)])
    top = max_key(history, sk_col)
    new_versions = (keyed.crossJoin(F.broadcast(top))
                    .withColumn(sk_col, F.col(sk_col) + F.col("_max_key")).drop("_max_key"))
    return kept.select(*out_cols).unionByName(new_versions.select(*out_cols))


def unknown_member(df: DataFrame, sk_col: str, key_col: str,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row shaped like ``df``: surrogate key 0, natural key '0', other columns null."""
    values = {sk_col: F.lit(0).cast("long"), key_col: F.lit("0"), **(extra or {})}
    row = df.sparkSession.range(1).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return row


def with_unknown_member(df: DataFrame, sk_col: str, key_col: str,
                        extra: dict[str, Column] | None = None) -> DataFrame:
    """Add the unknown member once (it is not added again when present)."""
    return insert_missing(df, unknown_member(df, sk_col, key_col, extra), [sk_col])


def insert_rows(target: DataFrame, rows: DataFrame, key: str, prefix: str, width: int,
                stamp_col: str, as_of: str) -> DataFrame:
    """Append rows with generated ids and creation time; existing rows stay unchanged.

    New ids are ``prefix`` plus a zero-padded number above the largest
    existing one, numbered in a deterministic distributed order, so they are
    unique and never collide with stored ids.
    """
    number = F.expr(f"try_cast(substring({key}, {len(prefix) + 1}) AS bigint)")
    top = target.agg(F.coalesce(F.max(number), F.lit(0)).alias("_max_key"))
    hashed = rows.withColumn("_h", F.xxhash64(*rows.columns))
    numbered = global_positions(hashed, [("_h", False)], row_number_col="_pos")
    digits = (F.col("_max_key") + F.col("_pos")).cast("string")
    fresh = numbered.crossJoin(F.broadcast(top)).withColumn(
        key, F.concat(F.lit(prefix), F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")))
    ).withColumn(stamp_col, F.lit(as_of).cast("timestamp"))
    return target.unionByName(fresh.select(*target.columns))


def apply_patches(target: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Non-null patch fields overwrite; null fields keep the value; unknown keys change nothing."""
    fields = [c for c in patches.columns if c != key and c in target.columns]
    p = patches.select(key, *[F.col(c).alias(f"_p_{c}") for c in fields])
    joined = target.join(p, key, "left")
    return joined.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c)
                           if c in fields else F.col(c) for c in target.columns])
