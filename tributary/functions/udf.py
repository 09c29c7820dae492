"""A caller's Python function applied per value, on Arrow batches.

Use only where no built-in function fits: values cross to Python workers in
Arrow batches through a pandas UDF, never one row at a time.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_function(col: str | Column, fn: Callable, return_type: T.DataType | str) -> Column:
    """``fn`` applied to every non-null value of ``col``; nulls stay null.

    ``fn`` is called once for each distinct value of an Arrow batch.
    """
    @F.pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(values)  # missing values get code -1
        results = pd.Series([*(fn(v) for v in distinct), None], dtype=object)
        return pd.Series(results.to_numpy()[codes], index=values.index)

    return run(F.col(col) if isinstance(col, str) else col)


def safe_name(text: str) -> str:
    """A name for columns and files: no accents, '_' for spaces, then only ASCII letters, digits and '_', in lower case."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return re.sub("[^A-Za-z0-9_]", "", plain.replace(" ", "_")).lower()
