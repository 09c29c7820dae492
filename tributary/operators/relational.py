"""Small relational building blocks over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by(df: DataFrame, cols: Sequence[str], values: Sequence) -> DataFrame:
    """Rows equal to ``values`` on ``cols``, all conditions applied together.

    Lists of unequal length are an error.
    """
    if len(cols) != len(values):
        raise ValueError(f"{len(cols)} columns but {len(values)} values")
    cond = F.lit(True)
    for c, v in zip(cols, values):
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None, blank_is_missing: bool = True) -> DataFrame:
    """Drop rows with a missing value in ``cols`` (all columns by default); blank text counts as missing."""
    cols = list(cols or df.columns)
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if blank_is_missing and df.schema[c].dataType.simpleString() == "string":
            present = present & (F.trim(F.col(c)) != "")
        cond = cond & present
    return df.where(cond)
