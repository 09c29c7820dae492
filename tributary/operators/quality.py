"""Data contracts and quality checks, each a single aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def infer_contract(df: DataFrame) -> DataFrame:
    """Per column: declared type, whether any null occurs, numeric bounds, and the row count."""
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs += [F.min(F.col(f.name).cast("double")).alias(f"_lo{i}"),
                     F.max(F.col(f.name).cast("double")).alias(f"_hi{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"_lo{i}"), F.lit(None).cast("double").alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     (F.col(f"_n{i}") > 0).alias("nullable"), F.col(f"_lo{i}").alias("min_value"),
                     F.col(f"_hi{i}").alias("max_value"), F.col("_rows").alias("row_count"))
            for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


@dataclass
class Contract:
    """Declared columns with types, required columns, inclusive ranges and value rules.

    ``rules`` maps a rule name to a condition (a Column or SQL text) that is
    true when a row FAILS the rule.  ``strict`` rejects columns outside the declaration.
    """

    columns: Mapping[str, str]
    required: Sequence[str] = ()
    ranges: Mapping[str, tuple[float | None, float | None]] = field(default_factory=dict)
    rules: Mapping[str, Column | str] = field(default_factory=dict)
    strict: bool = True

    @classmethod
    def from_inferred(cls, inferred_rows: Sequence) -> "Contract":
        """Build a contract from the rows of :func:`infer_contract`."""
        return cls(columns={r["column_name"]: r["data_type"] for r in inferred_rows},
                   required=[r["column_name"] for r in inferred_rows if not r["nullable"]],
                   ranges={r["column_name"]: (r["min_value"], r["max_value"]) for r in inferred_rows
                           if r["min_value"] is not None})


def _row_checks(df: DataFrame, contract: Contract) -> list[tuple[str, Column]]:
    """Rule names with a Column that is true where a row fails the rule."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    checks: list[tuple[str, Column]] = []
    for name, dtype in contract.columns.items():
        if name in present and present[name] != dtype:
            checks.append((f"{name}_type", F.col(name).isNotNull()
                           & F.expr(f"try_cast(`{name}` AS {dtype})").isNull()))
    for name in contract.required:
        if name in present:
            checks.append((f"null_{name}", F.col(name).isNull()))
    for name, (lo, hi) in contract.ranges.items():
        if name in present:
            v = F.expr(f"try_cast(`{name}` AS double)")
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (v < lo)
            if hi is not None:
                bad = bad | (v > hi)
            checks.append((f"{name}_range", F.coalesce(bad, F.lit(False))))
    return checks + [(n, F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False))) for n, c in contract.rules.items()]


def failed_rules(df: DataFrame, contract: Contract) -> Column:
    """Array column: the names of the value rules that a row fails."""
    names = [F.when(bad, F.lit(name)) for name, bad in _row_checks(df, contract)]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Every rule with its failing-row count in one pass: ``rule, failures, passed``.

    Schema rules (missing and extra columns, declared types) are counted from
    the schema; value rules from one aggregate over the rows.  Types are
    coerced with ``try_cast``: a value that does not convert fails its type rule.
    """
    missing = [c for c in contract.columns if c not in df.columns]
    extra = [c for c in df.columns if c not in contract.columns] if contract.strict else []
    schema_rows = [("missing_columns", len(missing)), ("extra_columns", len(extra))]
    checks = _row_checks(df, contract)
    spark = df.sparkSession
    schema_df = spark.createDataFrame(schema_rows, "rule string, failures bigint")
    if not checks:
        out = schema_df
    else:
        wide = df.agg(*[F.count_if(c).alias(f"_c{i}") for i, (_, c) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_c{i}").cast("long").alias("failures"))
                         for i, (n, _) in enumerate(checks)])
        out = schema_df.unionByName(wide.select(F.explode(rows).alias("r")).select("r.*"))
    return out.withColumn("passed", F.col("failures") == 0)


class ContractViolation(RuntimeError):
    """Raised by :func:`guard` when a contract check fails."""


def guard(df: DataFrame, contract: Contract) -> DataFrame:
    """Stop the step when any rule fails; all failing rules are reported together."""
    report = check_contract(df, contract).where(~F.col("passed")).collect()
    if report:
        raise ContractViolation("; ".join(f"{r['rule']}: {r['failures']}" for r in report))
    return df
